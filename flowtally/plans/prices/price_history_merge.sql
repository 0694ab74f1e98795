WITH source AS (
    SELECT ticker, price_date, open_price, high_price, low_price, close_price, adj_close, volume
    FROM price_lines
    WHERE ticker IS NOT NULL AND price_date IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY ticker, price_date)
),
differing AS (SELECT * FROM source EXCEPT SELECT * FROM current_prices)
SELECT *, 'kept' AS merge_action FROM current_prices ANTI JOIN source USING (ticker, price_date)
UNION ALL
SELECT *, 'unchanged' FROM (SELECT * FROM source INTERSECT SELECT * FROM current_prices)
UNION ALL
SELECT *, 'updated' FROM differing SEMI JOIN current_prices USING (ticker, price_date)
UNION ALL
SELECT *, 'inserted' FROM differing ANTI JOIN current_prices USING (ticker, price_date)
