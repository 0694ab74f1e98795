-- Every trade message with its fields. A field is null where its value does not fit.
WITH objects AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS doc
    FROM (SELECT *, try(decode(msg_value)) AS text FROM trade_messages)
)
SELECT msg_partition, msg_offset, msg_time, msg_value,
       doc IS NULL AS malformed,
       doc ->> '$.CreatedTime' AS created_text,
       CASE WHEN strftime(try_strptime(created_text, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                 = created_text
            THEN try_strptime(created_text, '%Y-%m-%d %H:%M:%S') END AS trade_time,
       doc ->> '$.Type' AS trade_type,
       CASE WHEN json_type(doc, '$.Amount') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.Amount' AS INTEGER) END AS amount,
       doc ->> '$.BrokerCode' AS broker_code,
       amount IS NULL AND (doc ->> '$.Amount') IS NOT NULL AS mistyped
FROM objects
