SELECT msg_partition, msg_offset, broker_code, trade_time::DATE AS trade_date,
       (sum(bought::BIGINT - sold) OVER so_far)::BIGINT AS net
FROM timed_trades
WHERE broker_code IS NOT NULL AND amount IS NOT NULL AND trade_type IN ('BUY', 'SELL')
WINDOW so_far AS (
    PARTITION BY broker_code, trade_time::DATE ORDER BY msg_time, msg_partition, msg_offset
)
QUALIFY abs(net) > 10000 AND abs(net - bought + sold) <= 10000
