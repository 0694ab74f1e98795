SELECT ticker, date_trunc('month', price_date)::DATE AS price_month,
       arg_min(open_price, price_date) AS open_price,
       max(high_price) AS high_price,
       min(low_price) AS low_price,
       arg_max(close_price, price_date) AS close_price,
       sum(volume)::BIGINT AS volume,
       count(*) AS trading_days
FROM current_prices
GROUP BY ALL
