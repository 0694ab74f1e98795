-- How often each word, the empty one included, occurs on each day.
SELECT word_date, word, count(*) AS word_count
FROM (
    SELECT received_at::DATE AS word_date, unnest(string_split(line_text, ' ')) AS word
    FROM text_lines
)
GROUP BY ALL
