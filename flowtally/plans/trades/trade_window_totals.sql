SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       sum(bought)::BIGINT AS buy, sum(sold)::BIGINT AS sell
FROM timed_trades
GROUP BY window_start
