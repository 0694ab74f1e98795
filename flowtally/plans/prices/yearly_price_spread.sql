WITH bounds AS (
    SELECT ticker, year(price_date)::INTEGER AS price_year,
           min(low_price)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS lowest,
           max(high_price)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS highest
    FROM price_lines
    GROUP BY ALL
)
SELECT *, round((highest / nullif(lowest, 0) - 1) * 100) AS percent_change,
       row_number() OVER (ORDER BY ticker DESC NULLS LAST, price_year DESC NULLS LAST)
           AS sort_position
FROM bounds
