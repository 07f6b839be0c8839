SELECT day::DATE AS "Date",
       year(day)::INT AS "Year",
       month(day)::INT AS "MonthNo",
       strftime(day, '%b') AS "Month",
       strftime(day, '%Y-%m') AS "YearMonth",
       'Q' || quarter(day) AS "Quarter"
FROM (
    SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY)) AS day FROM silver_orders
)
