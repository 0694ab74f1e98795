WITH sales AS (
    SELECT created_time, unnest(invoice_line_items, max_depth := 2) FROM invoices
    UNION ALL BY NAME
    SELECT created_time, item_code, item_price FROM decoded_items WHERE channel = 'topic'
),
bounds AS (
    SELECT item_code, year(epoch_ms(created_time))::INTEGER AS price_year,
           min(item_price)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS lowest,
           max(item_price)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS highest
    FROM sales
    WHERE item_code IS NOT NULL AND item_price > 0 AND created_time IS NOT NULL
    GROUP BY ALL
)
SELECT *, round((highest / nullif(lowest, 0) - 1) * 100) AS percent_change FROM bounds
