WITH spellings_used AS (
    SELECT state, city, count(*) AS rows,
           [trim(regexp_replace(strip_accents(lower(name)), ' +', ' ', 'g'), ' ') FOR name IN [state, city]] AS place
    FROM (
        SELECT customer_state AS state, customer_city AS city FROM raw_customers
        UNION ALL SELECT seller_state, seller_city FROM raw_sellers
        UNION ALL SELECT geolocation_state, geolocation_city FROM raw_geolocation
    )
    WHERE state IS NOT NULL AND city IS NOT NULL
    GROUP BY state, city
)
SELECT state, city, rows, first(state) OVER ranking AS usual_state, first(city) OVER ranking AS usual_city,
       sum(rows) OVER (PARTITION BY place)::BIGINT AS place_rows
FROM spellings_used
WINDOW ranking AS (PARTITION BY place ORDER BY rows DESC, state, city)
QUALIFY row_number() OVER ranking > 1
