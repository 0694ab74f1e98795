SELECT word, sum(word_count)::BIGINT AS word_count FROM daily_words GROUP BY word
