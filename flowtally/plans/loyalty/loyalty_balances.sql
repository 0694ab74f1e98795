SELECT customer_card_no, count(*) AS invoice_count, count(*) - count(points) AS unscored_invoices,
       coalesce(sum(points), 0)::BIGINT AS balance
FROM (SELECT *, try_cast(round(total_amount * 0.2) AS INTEGER) AS points FROM latest_invoices)
WHERE customer_card_no IS NOT NULL
GROUP BY customer_card_no
