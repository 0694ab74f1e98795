WITH lags AS (
    SELECT amount, window_start,
           date_diff('second', trade_time,
                     max(trade_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset)) AS lag
    FROM timed_trades
    WHERE trade_time <= msg_time
)
SELECT delay_minutes,
       count(lag) AS late_trades,
       coalesce(sum(amount), 0)::BIGINT AS late_amount,
       count(DISTINCT window_start) AS windows_affected,
       count(lag) / nullif((SELECT count(*) FROM lags), 0) AS late_share
FROM (SELECT unnest([0, 1, 5, 15, 60, 240, 1440]) AS delay_minutes)
LEFT JOIN lags ON lag > 60 * delay_minutes
GROUP BY delay_minutes
