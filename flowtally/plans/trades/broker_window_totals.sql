SELECT broker_code, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       sum(bought)::BIGINT AS buy, sum(sold)::BIGINT AS sell, count(*) AS trades
FROM timed_trades
GROUP BY broker_code, window_start
