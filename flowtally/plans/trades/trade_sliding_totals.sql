SELECT start AS window_start, start + INTERVAL 60 MINUTE AS window_end,
       sum(bought)::BIGINT AS buy, sum(sold)::BIGINT AS sell, count(*) AS trades
FROM (
    SELECT bought, sold,
           time_bucket(INTERVAL 5 MINUTE, trade_time) - to_minutes(unnest(range(0, 60, 5))) AS start
    FROM timed_trades
)
GROUP BY start
