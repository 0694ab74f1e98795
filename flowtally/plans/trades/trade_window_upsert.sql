SELECT batch_week, window_start,
       (sum(sum(bought)) OVER so_far)::BIGINT AS buy,
       (sum(sum(sold)) OVER so_far)::BIGINT AS sell,
       lead(batch_week) OVER so_far IS NULL AS is_current
FROM (SELECT *, date_trunc('week', msg_time)::DATE AS batch_week FROM timed_trades)
GROUP BY batch_week, window_start
WINDOW so_far AS (PARTITION BY window_start ORDER BY batch_week)
