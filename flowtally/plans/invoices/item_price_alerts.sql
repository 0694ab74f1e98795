WITH usual AS (
    SELECT item_code, item_price AS usual_price
    FROM (SELECT unnest(invoice_line_items, max_depth := 2) FROM invoices)
    WHERE item_price > 0
    GROUP BY item_code, item_price
    QUALIFY row_number() OVER (PARTITION BY item_code ORDER BY count(*) DESC, item_price) = 1
)
SELECT msg_partition, msg_offset, invoice_number, store_id, item_code, item_price, usual_price
FROM (
    SELECT msg_partition, msg_offset, invoice_number, store_id, unnest(items, max_depth := 2)
    FROM decoded_invoices
    WHERE channel = 'topic'
)
JOIN usual USING (item_code)
WHERE item_price / usual_price NOT BETWEEN 1 / 3 AND 3
