SELECT ticker, count(*) AS return_days,
       CASE WHEN min(market) < max(market) THEN regr_slope(own, market) END AS beta,
       CASE WHEN min(market) < max(market) THEN regr_intercept(own, market) END AS alpha,
       CASE WHEN min(market) < max(market) AND min(own) < max(own)
            THEN regr_r2(own, market) END AS r_squared
FROM (
    SELECT ticker, daily_return AS own, avg(daily_return) OVER (PARTITION BY price_date) AS market
    FROM daily_returns
    WHERE daily_return IS NOT NULL
)
GROUP BY ticker
HAVING count(*) >= 20
