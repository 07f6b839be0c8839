SELECT zip_prefix, customers, count(*) FILTER (km <= 50) AS sellers_within_50km, min(km) AS nearest_seller_km
FROM (
    SELECT a.zip_prefix, customers,
           2 * 6371 * asin(sqrt(
               pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lng - a.lng) / 2), 2)
           )) AS km
    FROM (SELECT zip_prefix, lat, lng, count(*) AS customers FROM locations WHERE party = 'customer' GROUP BY ALL) AS a
    LEFT JOIN locations AS b ON b.party = 'seller'
)
GROUP BY ALL
