WITH windows AS (
    SELECT window_start, count(*) AS trades,
           (window_start::TIME, isodow(window_start) > 5) AS peers
    FROM timed_trades
    GROUP BY window_start
),
usual AS (SELECT *, median(trades) OVER (PARTITION BY peers) AS usual_trades FROM windows)
SELECT window_start, trades, usual_trades,
       median(abs(trades - usual_trades)) OVER (PARTITION BY peers) AS usual_deviation,
       trades > usual_trades + 6 * greatest(usual_deviation, 1) AS is_burst
FROM usual
