WITH sales AS (
    SELECT store_id, date_trunc('month', epoch_ms(created_time))::DATE AS sale_month, item_code,
           sum(item_qty)::BIGINT AS units, coalesce(sum(total_value), 0) AS revenue
    FROM (SELECT store_id, created_time, unnest(invoice_line_items, max_depth := 2) FROM invoices)
    WHERE store_id IS NOT NULL AND created_time IS NOT NULL
      AND item_code IS NOT NULL AND item_qty IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, sale_month,
       (row_number() OVER (
           PARTITION BY store_id, sale_month ORDER BY units DESC, item_code
       ))::INTEGER AS item_rank,
       item_code, units, revenue
FROM sales
WHERE units > 0
QUALIFY item_rank <= 5
