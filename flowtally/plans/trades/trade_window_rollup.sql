SELECT grain, broker_code, date_trunc(grain, window_start)::TIMESTAMP AS period_start,
       sum(buy)::BIGINT AS buy, sum(sell)::BIGINT AS sell,
       count(*) AS active_windows, max(trades) AS peak_trades
FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM broker_window_totals)
GROUP BY ALL
