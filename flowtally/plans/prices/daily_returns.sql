-- The days with a usable adjusted close, numbered, with the change since the one before.
SELECT ticker, price_date, adj_close,
       row_number() OVER in_order AS day_number,
       adj_close / lag(adj_close) OVER in_order - 1 AS daily_return
FROM current_prices
WHERE adj_close > 0
WINDOW in_order AS (PARTITION BY ticker ORDER BY price_date)
