SELECT batch_date,
       (row_number() OVER (PARTITION BY batch_date ORDER BY sum(word_count) DESC, word))::INTEGER
           AS word_rank,
       word,
       sum(word_count)::BIGINT AS word_count
FROM (SELECT DISTINCT received_at::DATE AS batch_date FROM text_lines)
JOIN daily_words ON word_date <= batch_date AND word <> ''
GROUP BY batch_date, word
QUALIFY word_rank <= 100
