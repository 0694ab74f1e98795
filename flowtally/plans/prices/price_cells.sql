-- The data lines of the price files, cut into cells. Empty cells are null.
SELECT file_name, line_id, [
           nullif(regexp_replace(cell, '^"(.*)"$', '\1'), '')
           FOR cell IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)
       ] AS cells
FROM price_file_lines
WHERE file_name LIKE '%.csv' AND regexp_matches(line_text, '\S')
  AND line_text <> 'Date,Open,High,Low,Close,Adj Close,Volume,Name'
