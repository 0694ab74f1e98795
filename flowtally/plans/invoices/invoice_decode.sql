SELECT * EXCLUDE (channel, msg_time, msg_value, file_name, line_id, doc, items),
       len(items)::INTEGER AS item_count
FROM decoded_invoices
WHERE channel = 'topic'
