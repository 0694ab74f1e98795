SELECT broker_code, window_start,
       (sum(buy) OVER so_far)::BIGINT AS running_buy,
       (sum(sell) OVER so_far)::BIGINT AS running_sell,
       running_buy - running_sell AS net
FROM broker_window_totals
WINDOW so_far AS (PARTITION BY broker_code ORDER BY window_start)
