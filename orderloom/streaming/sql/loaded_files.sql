SELECT body.source_name, body.file_name AS source_file, count(*) AS row_count,
       count(DISTINCT body.fields[list_position(header.fields, 'order_id')]) AS order_count
FROM landed_records AS header
JOIN landed_records AS body ON body.file_name = header.file_name AND body.record > 1
WHERE header.record = 1
GROUP BY ALL
