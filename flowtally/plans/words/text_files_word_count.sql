SELECT word, count(*) AS word_count
FROM (SELECT unnest(regexp_extract_all(text, '[^ \r\n]+')) AS word FROM documents)
GROUP BY word
