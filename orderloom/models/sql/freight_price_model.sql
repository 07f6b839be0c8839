WITH items AS (
    SELECT seller_state, freight_value, km, product_weight_g / 1000 AS kg
    FROM item_distances
    JOIN silver_products USING (product_id)
    WHERE seller_state IS NOT NULL AND freight_value IS NOT NULL AND km IS NOT NULL AND kg IS NOT NULL
), rates AS (
    -- Each rate is the slope of freight on what the other predictor leaves unexplained of this one.
    SELECT seller_state, count(*) AS items,
           min(km) < max(km) AND min(kg) < max(kg) AND pow(corr(km, kg), 2) <= 0.9999 AS is_solvable,
           if(is_solvable, regr_slope(freight_value, own_km), NULL) AS per_km,
           if(is_solvable, regr_slope(freight_value, own_kg), NULL) AS per_kg,
           avg(freight_value) - per_km * avg(km) - per_kg * avg(kg) AS base_fee
    FROM (
        SELECT *, km - kg * regr_slope(km, kg) OVER state AS own_km, kg - km * regr_slope(kg, km) OVER state AS own_kg
        FROM items
        WINDOW state AS (PARTITION BY seller_state)
    )
    GROUP BY seller_state
    HAVING count(*) >= 30
)
SELECT seller_state, rates.items, base_fee, per_km, per_kg,
       sqrt(avg(pow(freight_value - base_fee - per_km * km - per_kg * kg, 2))) AS rmse
FROM rates
JOIN items USING (seller_state)
GROUP BY ALL
