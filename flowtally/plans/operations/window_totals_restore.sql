SELECT window_start, window_end,
       sum(buy)::BIGINT AS buy, sum(sell)::BIGINT AS sell, sum(trades)::BIGINT AS trades
FROM broker_window_totals
GROUP BY window_start, window_end
