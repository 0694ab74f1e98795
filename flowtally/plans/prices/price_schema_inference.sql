WITH columns AS (
    SELECT file_name, unnest(range(1, 9)) AS position,
           unnest(['Date', 'Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume', 'Name'])
               AS column_name
    FROM (SELECT DISTINCT file_name FROM price_file_lines WHERE file_name LIKE '%.csv')
),
filled AS (
    SELECT *, regexp_full_match(cell, '[+-]?\d+') AS is_whole
    FROM (
        SELECT file_name, generate_subscripts(cells, 1) AS position, unnest(cells) AS cell
        FROM price_cells
    )
    WHERE cell IS NOT NULL
)
SELECT file_name, column_name,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN bool_and(is_whole AND try_cast(cell AS INTEGER) IS NOT NULL) THEN 'int'
            WHEN bool_and(is_whole AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '[-+.\deE]+')
                          AND try_cast(cell AS DOUBLE) IS NOT NULL) THEN 'double'
            WHEN bool_and(regexp_full_match(cell, '\d{4}-\d\d-\d\d')
                          AND try_cast(cell AS DATE) IS NOT NULL) THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(cell) AS filled_cells
FROM columns
LEFT JOIN filled USING (file_name, position)
GROUP BY ALL
