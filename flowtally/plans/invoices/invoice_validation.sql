SELECT invoice_number, store_id, rule_name
FROM (
    SELECT invoice_number, store_id, unnest([
        CASE WHEN invoice_number IS NULL OR created_time IS NULL OR store_id IS NULL
                  OR total_amount IS NULL
             THEN 'missing_field' END,
        CASE WHEN coalesce(len(items), 0) = 0 THEN 'no_items' END,
        CASE WHEN len(items) > 0 AND number_of_items <> list_count(items) THEN 'item_count' END,
        CASE WHEN list_max([abs(i.total_value - i.item_price * i.item_qty) FOR i IN items]) > 0.01
             THEN 'line_total' END,
        CASE WHEN abs(total_amount - list_sum([i.total_value FOR i IN items])) > 0.01
             THEN 'invoice_total' END,
        CASE WHEN abs(cgst - 0.025 * total_amount) > 0.01 OR abs(sgst - 0.025 * total_amount) > 0.01
                  OR abs(cess - 0.00125 * total_amount) > 0.01
             THEN 'tax' END,
        CASE WHEN delivery_type = 'HOME-DELIVERY' AND delivery_address IS NULL THEN 'no_address' END
    ]) AS rule_name
    FROM (SELECT *, invoice_line_items AS items FROM invoices)
)
WHERE rule_name IS NOT NULL
