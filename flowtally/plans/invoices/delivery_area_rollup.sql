SELECT CASE grouping(state, city, pin_code)
           WHEN 0 THEN 'pin' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'all' END AS area_level,
       state, city, pin_code,
       count(*) AS item_rows,
       coalesce(sum(item.item_qty), 0)::BIGINT AS units,
       coalesce(sum(item.total_value), 0) AS revenue,
       count(DISTINCT invoice_number) AS invoice_count
FROM (
    SELECT invoice_number, delivery_address.*, unnest(invoice_line_items) AS item
    FROM invoices
    WHERE delivery_type = 'HOME-DELIVERY'
)
WHERE item IS NOT NULL
GROUP BY ROLLUP (state, city, pin_code)
HAVING count(*) > 0
