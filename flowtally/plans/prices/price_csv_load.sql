SELECT * EXCLUDE (line_id) FROM price_lines
