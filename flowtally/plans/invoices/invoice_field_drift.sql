SELECT field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(field.type)
            ELSE 'number' END AS value_kind,
       count(*) AS occurrences, min(msg_time) AS first_seen, max(msg_time) AS last_seen,
       field_name IN (
           'InvoiceNumber', 'CreatedTime', 'StoreID', 'PosID', 'CashierID', 'CustomerType',
           'CustomerCardNo', 'TotalAmount', 'NumberOfItems', 'PaymentMethod', 'CGST', 'SGST',
           'CESS', 'DeliveryType', 'DeliveryAddress', 'InvoiceLineItems'
       ) AS declared
FROM decoded_invoices, json_each(doc) AS field
WHERE channel = 'topic'
GROUP BY field_name, value_kind
