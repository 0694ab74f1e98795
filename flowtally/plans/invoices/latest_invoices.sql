-- The last message of each invoice number in the topic.
SELECT *, count(*) OVER (PARTITION BY invoice_number) AS deliveries
FROM decoded_invoices
WHERE channel = 'topic' AND invoice_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY invoice_number ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC
) = 1
