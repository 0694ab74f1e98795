WITH starts AS (
    SELECT msg_partition, min(msg_offset) AS start_offset
    FROM invoice_messages
    WHERE msg_time >= TIMESTAMP '2024-03-18'
    GROUP BY msg_partition
)
SELECT msg_partition, start_offset, max(msg_offset) + 1 AS next_offset, count(*) AS messages,
       coalesce(sum(len(items)), 0)::BIGINT AS item_rows
FROM decoded_invoices
JOIN starts USING (msg_partition)
WHERE msg_offset >= start_offset
GROUP BY ALL
