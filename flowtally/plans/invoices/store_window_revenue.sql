SELECT store_id,
       time_bucket(INTERVAL 15 MINUTE, epoch_ms(created_time)) AS window_start,
       window_start + INTERVAL 15 MINUTE AS window_end,
       count(*) AS invoice_count,
       coalesce(sum(total_amount) FILTER (payment_method = 'CASH'), 0) AS cash_amount,
       coalesce(sum(total_amount) FILTER (payment_method = 'CARD'), 0) AS card_amount,
       coalesce(sum(total_amount) FILTER (coalesce(payment_method, '') NOT IN ('CASH', 'CARD')), 0)
           AS other_amount
FROM decoded_invoices
WHERE channel = 'topic' AND created_time IS NOT NULL
GROUP BY store_id, window_start
