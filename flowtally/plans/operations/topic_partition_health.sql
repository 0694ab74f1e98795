WITH logged AS (
    SELECT *, count(msg_key) OVER (PARTITION BY msg_topic, msg_partition, msg_key) AS with_same_key
    FROM (SELECT * FROM invoice_messages UNION ALL SELECT * FROM trade_messages)
)
SELECT msg_topic, msg_partition,
       count(*) AS messages,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS skipped_offsets,
       max(msg_time) AS last_logged,
       count(*) - count(msg_key) AS keyless_messages,
       max(with_same_key) / count(*) AS busiest_key_share,
       count(*) / avg(count(*)) OVER (PARTITION BY msg_topic) AS relative_load
FROM logged
GROUP BY msg_topic, msg_partition
