WITH expected AS (
    SELECT table_name[5:] AS source_name, list(column_name ORDER BY ordinal_position) AS names
    FROM information_schema.columns
    WHERE starts_with(table_name, 'raw_')
    GROUP BY table_name
), measured AS (
    SELECT header.file_name, header.fields AS header, count(body.record) AS record_count,
           count(*) FILTER (len(body.fields) < len(header.fields)) AS short_records,
           count(*) FILTER (len(body.fields) > len(header.fields)) AS long_records
    FROM landed_records AS header
    LEFT JOIN landed_records AS body ON body.file_name = header.file_name AND body.record > 1
    WHERE header.record = 1
    GROUP BY ALL
    UNION ALL
    SELECT file_name, [], 0, 0, 0 FROM landing_files WHERE regexp_full_match(content, '\x{FEFF}?(\r?\n)*')
), checked AS (
    SELECT *,
           CASE WHEN header IS NOT NULL
                THEN nullif(array_to_string([name FOR name IN names IF NOT list_contains(header, name)], ','), '')
           END AS missing_columns
    FROM landing_files
    LEFT JOIN measured USING (file_name)
    LEFT JOIN expected USING (source_name)
)
SELECT file_name, source_name,
       CASE WHEN header IS NULL THEN 'broken'
            WHEN missing_columns IS NOT NULL THEN 'missing_columns'
            WHEN short_records + long_records > 0 THEN 'ragged'
            WHEN record_count = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       record_count, short_records, long_records, missing_columns,
       nullif(first(file_name) OVER (PARTITION BY source_name, content ORDER BY landed_at, file_name), file_name)
           AS copy_of
FROM checked
