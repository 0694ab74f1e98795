SELECT buy.msg_partition, buy.msg_offset, broker_code, amount, buy.trade_time AS buy_time,
       min(sell.trade_time) AS first_sell_time, count(*) AS sells
FROM timed_trades AS buy
JOIN timed_trades AS sell USING (broker_code, amount)
WHERE buy.trade_type = 'BUY' AND sell.trade_type = 'SELL' AND amount > 0
  AND sell.trade_time BETWEEN buy.trade_time AND buy.trade_time + INTERVAL 60 SECOND
GROUP BY ALL
