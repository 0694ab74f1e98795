SELECT window_start,
       (row_number() OVER (
           PARTITION BY window_start ORDER BY sum(amount) DESC, broker_code
       ))::INTEGER AS broker_rank,
       broker_code,
       sum(amount)::BIGINT AS turnover,
       sum(amount) / sum(sum(amount)) OVER (PARTITION BY window_start) AS turnover_share
FROM timed_trades
WHERE broker_code IS NOT NULL AND trade_type IN ('BUY', 'SELL') AND amount > 0
GROUP BY window_start, broker_code
QUALIFY broker_rank <= 3
