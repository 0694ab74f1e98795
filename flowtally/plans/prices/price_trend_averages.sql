WITH RECURSIVE averages AS (
    SELECT ticker, price_date, adj_close, adj_close AS fast_average, adj_close AS slow_average,
           day_number
    FROM daily_returns
    WHERE day_number = 1
    UNION ALL
    SELECT day.ticker, day.price_date, day.adj_close,
           2 / 13 * day.adj_close + (1 - 2 / 13) * fast_average,
           2 / 27 * day.adj_close + (1 - 2 / 27) * slow_average,
           day.day_number
    FROM averages
    JOIN daily_returns AS day
      ON day.ticker = averages.ticker AND day.day_number = averages.day_number + 1
)
SELECT * EXCLUDE (day_number) FROM averages
