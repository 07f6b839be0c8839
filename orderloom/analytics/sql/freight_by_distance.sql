SELECT (floor(km / 100) * 100)::INT AS band_km, count(*) AS items, avg(km) AS avg_km,
       avg(freight_value) AS avg_freight, avg(delivery_days) AS avg_delivery_days
FROM item_distances
LEFT JOIN silver_orders USING (order_id)
GROUP BY ALL
