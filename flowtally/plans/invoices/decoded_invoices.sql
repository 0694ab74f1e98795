-- Every invoice message and every line of the invoice files, with its fields.
-- Numbers are cast from their JSON spelling, in which text is quoted and so gives null.
WITH texts AS (
    SELECT 'topic' AS channel, *, try(decode(msg_value)) AS text FROM invoice_messages
    UNION ALL BY NAME
    SELECT 'files' AS channel, file_name, line_id, line_text AS text FROM invoice_file_lines
),
objects AS (SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS doc FROM texts)
SELECT channel, msg_partition, msg_offset, msg_time, msg_value, file_name, line_id, doc,
       doc IS NULL AS malformed,
       doc ->> '$.InvoiceNumber' AS invoice_number,
       CASE WHEN json_type(doc, '$.CreatedTime') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.CreatedTime' AS BIGINT) END AS created_time,
       doc ->> '$.StoreID' AS store_id,
       doc ->> '$.PosID' AS pos_id,
       doc ->> '$.CashierID' AS cashier_id,
       doc ->> '$.CustomerType' AS customer_type,
       doc ->> '$.CustomerCardNo' AS customer_card_no,
       try_cast((doc -> '$.TotalAmount')::VARCHAR AS DOUBLE) AS total_amount,
       CASE WHEN json_type(doc, '$.NumberOfItems') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.NumberOfItems' AS INTEGER) END AS number_of_items,
       doc ->> '$.PaymentMethod' AS payment_method,
       try_cast((doc -> '$.CGST')::VARCHAR AS DOUBLE) AS cgst,
       try_cast((doc -> '$.SGST')::VARCHAR AS DOUBLE) AS sgst,
       try_cast((doc -> '$.CESS')::VARCHAR AS DOUBLE) AS cess,
       doc ->> '$.DeliveryType' AS delivery_type,
       doc ->> '$.DeliveryAddress.AddressLine' AS address_line,
       doc ->> '$.DeliveryAddress.City' AS city,
       doc ->> '$.DeliveryAddress.State' AS state,
       doc ->> '$.DeliveryAddress.PinCode' AS pin_code,
       doc ->> '$.DeliveryAddress.ContactNumber' AS contact_number,
       CASE WHEN json_type(doc, '$.InvoiceLineItems') = 'ARRAY' THEN list_transform(
           json_extract(doc, '$.InvoiceLineItems[*]'),
           lambda item: {
               item_code: item ->> '$.ItemCode',
               item_description: item ->> '$.ItemDescription',
               item_price: try_cast(json_extract(item, '$.ItemPrice')::VARCHAR AS DOUBLE),
               item_qty: CASE WHEN json_type(item, '$.ItemQty') LIKE '%BIGINT'
                              THEN try_cast(item ->> '$.ItemQty' AS INTEGER) END,
               total_value: try_cast(json_extract(item, '$.TotalValue')::VARCHAR AS DOUBLE)
           }
       ) END AS items
FROM objects
