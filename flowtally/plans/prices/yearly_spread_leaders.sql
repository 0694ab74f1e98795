WITH bounds AS (
    SELECT year(price_date)::INTEGER AS price_year, ticker,
           min(low_price)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS lowest,
           max(high_price)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS highest,
           first(price_date ORDER BY low_price, price_date) AS low_date,
           first(price_date ORDER BY high_price DESC, price_date) AS high_date
    FROM current_prices
    WHERE low_price >= 0.01 AND high_price >= 0.01
    GROUP BY ALL
),
spreads AS (SELECT *, round((highest / lowest - 1) * 100) AS percent_change FROM bounds)
SELECT price_year,
       (row_number() OVER (PARTITION BY price_year ORDER BY percent_change DESC, ticker))::INTEGER
           AS ticker_rank,
       * EXCLUDE (price_year)
FROM spreads
QUALIFY ticker_rank <= 10
