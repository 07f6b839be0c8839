SELECT zip_prefix, count(*) AS point_count, median(lat) AS lat, median(lng) AS lng
FROM (
    SELECT DISTINCT repeat('0', 5 - length(geolocation_zip_code_prefix)) || geolocation_zip_code_prefix AS zip_prefix,
           geolocation_lat AS lat, geolocation_lng AS lng
    FROM raw_geolocation
)
WHERE zip_prefix IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0)
GROUP BY zip_prefix
