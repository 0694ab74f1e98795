WITH tickers AS (
    SELECT ticker, count(*) AS row_count,
           min(price_date) AS first_date, max(price_date) AS last_date,
           count(price_date) - count(DISTINCT price_date) AS reloaded_rows,
           count(*) FILTER (
               price_date IS NULL
               OR volume + open_price + high_price + low_price + close_price + adj_close IS NULL
           ) AS incomplete_rows,
           count(*) FILTER (least(open_price, high_price, low_price, close_price, adj_close) <= 0)
               AS non_positive_rows,
           count(*) FILTER (
               low_price > high_price OR open_price < low_price OR open_price > high_price
               OR close_price < low_price OR close_price > high_price
           ) AS out_of_range_rows,
           count(DISTINCT price_date) AS own_days
    FROM daily_prices
    GROUP BY ticker
)
SELECT * EXCLUDE (own_days),
       (
           SELECT count(*)
           FROM (SELECT DISTINCT price_date FROM daily_prices)
           WHERE price_date BETWEEN first_date AND last_date
       ) - own_days AS missing_days
FROM tickers
