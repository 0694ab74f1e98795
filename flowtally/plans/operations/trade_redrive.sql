WITH readings AS (
    SELECT *,
           try_strptime(
               created_text, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%SZ', '%d/%m/%Y %H:%M:%S']
           ) AS reading
    FROM decoded_trades
    WHERE NOT mistyped
)
SELECT msg_partition AS source_partition, msg_offset AS source_offset, reading AS trade_time,
       trade_type, amount, broker_code
FROM readings
WHERE reading IS NOT NULL
