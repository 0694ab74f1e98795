-- One row per line item of the decoded invoices of either channel.
SELECT channel, file_name, invoice_number, created_time, store_id, pos_id, customer_type,
       payment_method, delivery_type, city, state, pin_code, unnest(items, max_depth := 2)
FROM decoded_invoices
