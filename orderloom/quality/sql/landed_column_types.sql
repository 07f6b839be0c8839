WITH cells AS (
    SELECT header.source_name, header.column_name, body.fields[header.position] AS value
    FROM (
        SELECT file_name, source_name, unnest(fields) AS column_name, generate_subscripts(fields, 1) AS position
        FROM landed_records
        WHERE record = 1
    ) AS header
    LEFT JOIN landed_records AS body ON body.file_name = header.file_name AND body.record > 1
    WHERE column_name IS NOT NULL
)
SELECT source_name, column_name,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN count(value) = count_if(regexp_full_match(value, whole_text) AND try_cast(value AS INT) IS NOT NULL)
                THEN 'int'
            WHEN count(value) = count_if(regexp_full_match(value, whole_text) AND try_cast(value AS BIGINT) IS NOT NULL)
                THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, number_text)) THEN 'double'
            WHEN count(value)
                 = count_if(regexp_full_match(value, time_text) AND try_cast(trim(value) AS TIMESTAMP) IS NOT NULL)
                THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(value) AS value_count
FROM cells JOIN spellings ON true
GROUP BY source_name, column_name
