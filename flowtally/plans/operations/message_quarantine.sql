WITH invoice_values AS (
    SELECT *,
           json_extract_string(doc, ['$.CreatedTime', '$.TotalAmount', '$.NumberOfItems',
                                     '$.CGST', '$.SGST', '$.CESS'])
               || json_extract_string(doc, '$.InvoiceLineItems[*].ItemPrice')
               || json_extract_string(doc, '$.InvoiceLineItems[*].ItemQty')
               || json_extract_string(doc, '$.InvoiceLineItems[*].TotalValue') AS stated,
           [created_time, total_amount, number_of_items, cgst, sgst, cess] || coalesce(
               flatten([[i.item_price, i.item_qty, i.total_value] FOR i IN items]), []
           ) AS fitting
    FROM decoded_invoices
    WHERE channel = 'topic'
),
messages AS (
    SELECT 'invoices' AS source_topic, msg_partition, msg_offset, msg_value, malformed,
           list_count(stated) > list_count(fitting)
               OR json_type(doc, '$.DeliveryAddress') NOT IN ('OBJECT', 'NULL')
               OR json_type(doc, '$.InvoiceLineItems') NOT IN ('ARRAY', 'NULL')
               OR NOT list_has_all(['OBJECT', 'NULL'], json_type(doc, '$.InvoiceLineItems[*]'))
               AS mistyped,
           false AS untimed
    FROM invoice_values
    UNION ALL
    SELECT 'trades', msg_partition, msg_offset, msg_value, malformed, mistyped, trade_time IS NULL
    FROM decoded_trades
)
SELECT source_topic, msg_partition, msg_offset,
       CASE WHEN msg_value IS NULL OR regexp_full_match(hex(msg_value), '(20|09|0A|0D)*')
            THEN 'empty'
            WHEN malformed THEN 'malformed'
            WHEN mistyped THEN 'wrong_type'
            WHEN untimed THEN 'bad_time' END AS reason,
       octet_length(msg_value)::INTEGER AS value_bytes
FROM messages
WHERE reason IS NOT NULL
