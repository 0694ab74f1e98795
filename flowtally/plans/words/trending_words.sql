SELECT today.*, coalesce(yesterday.word_count, 0) AS previous_count
FROM daily_words AS today
LEFT JOIN daily_words AS yesterday
  ON yesterday.word = today.word AND yesterday.word_date = today.word_date - 1
WHERE today.word <> '' AND today.word_count >= greatest(5, 3 * previous_count)
  AND today.word_date - 1 IN (SELECT received_at::DATE FROM text_lines)
