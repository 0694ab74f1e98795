SELECT *,
       try_cast(round(total_amount * 0.2) AS INTEGER) AS loyalty_points,
       (sum(coalesce(loyalty_points, 0)) OVER (
           PARTITION BY customer_card_no ORDER BY created_time, invoice_number, total_amount
       ))::BIGINT AS balance
FROM (SELECT DISTINCT customer_card_no, created_time, invoice_number, total_amount FROM invoices)
WHERE COLUMNS(*) IS NOT NULL
