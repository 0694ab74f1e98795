SELECT msg_time::DATE AS log_date,
       coalesce(sum(len(items)), 0)::BIGINT AS item_rows,
       count(*) FILTER (NOT malformed) AS notifications,
       count(*) FILTER (malformed) AS quarantined,
       coalesce(sum(try_cast(round(total_amount * 0.2) AS INTEGER)), 0)::BIGINT AS loyalty_points
FROM decoded_invoices
WHERE channel = 'topic'
GROUP BY log_date
