SELECT store_id, epoch_ms(created_time)::DATE AS sale_date,
       count(*) AS invoice_count,
       count(*) FILTER (total_amount < 0) AS refunds,
       count(*) FILTER (cgst + sgst + cess IS NULL) AS untaxed_invoices,
       coalesce(sum(total_amount), 0) AS total_amount,
       coalesce(sum(cgst), 0) AS cgst,
       coalesce(sum(sgst), 0) AS sgst,
       coalesce(sum(cess), 0) AS cess
FROM (SELECT DISTINCT * FROM invoices)
GROUP BY store_id, sale_date
