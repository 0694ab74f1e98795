WITH runs AS (
    SELECT file_name, (ntile(2) OVER (ORDER BY file_name))::INTEGER AS run_no
    FROM invoice_file_lines
    GROUP BY file_name
)
SELECT file_name, run_no, count(*) AS item_rows, sum(total_value) AS total_value
FROM decoded_items
JOIN runs USING (file_name)
GROUP BY ALL
