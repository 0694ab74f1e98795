WITH files AS (
    SELECT invoice_number, count(*) AS records, last(total_amount ORDER BY line_id) AS amount
    FROM decoded_invoices
    WHERE channel = 'files' AND invoice_number IS NOT NULL
    GROUP BY invoice_number
)
SELECT invoice_number,
       coalesce(records, 0) AS file_records,
       coalesce(deliveries, 0) AS topic_records,
       amount AS file_amount,
       total_amount AS topic_amount,
       CASE WHEN deliveries IS NULL THEN 'files_only'
            WHEN records IS NULL THEN 'topic_only'
            WHEN coalesce(amount, total_amount) IS NULL OR abs(amount - total_amount) <= 0.01
            THEN 'agreed'
            ELSE 'differs' END AS match_status
FROM files
FULL JOIN latest_invoices USING (invoice_number)
