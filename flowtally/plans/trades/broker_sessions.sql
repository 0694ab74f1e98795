WITH pauses AS (
    SELECT *, trade_time > lag(trade_time) OVER in_order + INTERVAL 15 MINUTE AS after_pause
    FROM timed_trades
    WHERE broker_code IS NOT NULL
    WINDOW in_order AS (PARTITION BY broker_code ORDER BY trade_time)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER in_order AS session
    FROM pauses
    WINDOW in_order AS (PARTITION BY broker_code ORDER BY trade_time)
)
SELECT broker_code, min(trade_time) AS first_trade, max(trade_time) AS last_trade,
       count(*) AS trades, sum(bought)::BIGINT AS buy, sum(sold)::BIGINT AS sell
FROM numbered
GROUP BY broker_code, session
