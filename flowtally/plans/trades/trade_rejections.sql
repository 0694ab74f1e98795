SELECT CASE WHEN msg_time < trade_time THEN 'ahead' ELSE 'late' END AS verdict,
       count(*) AS trades,
       coalesce(sum(bought), 0)::BIGINT AS buy,
       coalesce(sum(sold), 0)::BIGINT AS sell,
       count(DISTINCT window_start) AS windows_affected
FROM timed_trades
WHERE msg_time NOT BETWEEN trade_time AND trade_time + INTERVAL 1 HOUR
GROUP BY verdict
