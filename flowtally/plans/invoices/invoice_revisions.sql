SELECT invoice_number, msg_partition, msg_offset,
       lag(msg_time) OVER in_order AS previous_time,
       msg_time AS revised_time,
       lag(total_amount) OVER in_order AS previous_amount,
       total_amount AS revised_amount
FROM decoded_invoices
WHERE channel = 'topic' AND invoice_number IS NOT NULL
WINDOW in_order AS (PARTITION BY invoice_number ORDER BY msg_time, msg_partition, msg_offset)
QUALIFY previous_time IS NOT NULL AND previous_amount IS DISTINCT FROM revised_amount
