SELECT *,
       (sum(buy) OVER so_far)::BIGINT AS running_buy,
       (sum(sell) OVER so_far)::BIGINT AS running_sell,
       running_buy - running_sell AS net
FROM trade_window_totals
WINDOW so_far AS (ORDER BY window_start)
