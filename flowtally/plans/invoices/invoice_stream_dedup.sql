SELECT DISTINCT ON (msg_value)
       invoice_number, created_time, store_id, customer_card_no, total_amount
FROM decoded_invoices
WHERE channel = 'topic' AND NOT malformed
