SELECT msg_partition, msg_offset, malformed, created_text, trade_time, trade_type, amount,
       broker_code
FROM decoded_trades
