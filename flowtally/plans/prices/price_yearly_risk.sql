SELECT ticker, year(price_date)::INTEGER AS price_year,
       count(*) AS trading_days,
       arg_max(adj_close, price_date) / arg_min(adj_close, price_date) - 1 AS year_return,
       stddev_samp(daily_return) AS volatility,
       max(1 - adj_close / peak) AS max_drawdown
FROM (
    SELECT *, max(adj_close) OVER (PARTITION BY ticker, year(price_date) ORDER BY price_date) AS peak
    FROM daily_returns
)
GROUP BY ALL
