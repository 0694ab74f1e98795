SELECT ticker, price_date,
       min(low_price) OVER span AS lowest,
       max(high_price) OVER span AS highest,
       count(*) OVER span AS trading_days,
       (highest / lowest - 1) * 100 AS spread_percent,
       coalesce(high_price > max(high_price) OVER earlier, false) AS new_high
FROM current_prices
WHERE low_price > 0 AND high_price > 0
WINDOW span AS (PARTITION BY ticker ORDER BY price_date RANGE INTERVAL 363 DAY PRECEDING),
       earlier AS (
           PARTITION BY ticker ORDER BY price_date
           RANGE BETWEEN INTERVAL 363 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
       )
