SELECT invoice_number, msg_partition, msg_offset, store_id, total_amount,
       coalesce(len(items), 0) AS item_rows,
       coalesce(list_sum([item.item_qty FOR item IN items]), 0)::BIGINT AS item_units,
       deliveries
FROM latest_invoices
