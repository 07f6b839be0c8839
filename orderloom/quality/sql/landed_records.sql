-- One row per record of every unbroken landed file; record 1 is the header.
WITH files AS (
    SELECT file_name, source_name, replace(regexp_replace(content, '^\x{FEFF}', ''), E'\r\n', E'\n') AS text
    FROM landing_files
), tokens AS (
    -- A token is a field with the comma or line break that ends it.
    SELECT file_name, source_name, unnest(parts) AS token, generate_subscripts(parts, 1) AS position
    FROM (SELECT *, regexp_extract_all(text || E'\n', '("([^"]|"")*"|[^",\n]*)[,\n]') AS parts FROM files)
    WHERE array_to_string(parts, '') = text || E'\n'
), lines AS (
    SELECT file_name, source_name, line, list(token[:-2] ORDER BY position) AS written
    FROM (
        SELECT *, count(*) FILTER (ends_with(token, E'\n')) OVER (
            PARTITION BY file_name ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line
        FROM tokens
    )
    GROUP BY ALL
)
SELECT file_name, source_name, row_number() OVER (PARTITION BY file_name ORDER BY line) AS record,
       [nullif(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN written] AS fields
FROM lines
WHERE written != ['']
