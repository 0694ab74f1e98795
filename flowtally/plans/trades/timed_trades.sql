-- The trades with a valid time, with their 15-minute window and what they add to either side.
SELECT *,
       time_bucket(INTERVAL 15 MINUTE, trade_time) AS window_start,
       CASE WHEN trade_type = 'BUY' THEN amount ELSE 0 END AS bought,
       CASE WHEN trade_type = 'SELL' THEN amount ELSE 0 END AS sold
FROM decoded_trades
WHERE trade_time IS NOT NULL
