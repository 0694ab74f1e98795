WITH batches AS (
    SELECT file_name,
           floor((row_number() OVER (ORDER BY file_name) - 1) / ceil(count(*) OVER () / 4))::INTEGER
               AS batch_no
    FROM price_file_lines
    WHERE file_name LIKE '%.csv'
    GROUP BY file_name
)
SELECT file_name, batch_no, count(*) AS data_lines, max(price_date) AS last_date
FROM price_lines
JOIN batches USING (file_name)
GROUP BY ALL
