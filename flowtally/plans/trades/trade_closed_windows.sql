WITH accepted AS (
    SELECT * FROM timed_trades WHERE msg_time BETWEEN trade_time AND trade_time + INTERVAL 1 HOUR
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       sum(bought)::BIGINT AS buy, sum(sold)::BIGINT AS sell, count(*) AS trades
FROM accepted
WHERE window_start + INTERVAL 75 MINUTE <= (SELECT max(trade_time) FROM accepted)
GROUP BY window_start
