-- The price history with only the last load of each ticker and day.
SELECT * EXCLUDE (load_id)
FROM daily_prices
WHERE ticker IS NOT NULL AND price_date IS NOT NULL
QUALIFY load_id = max(load_id) OVER (PARTITION BY ticker, price_date)
