SELECT * EXCLUDE (channel, file_name) FROM decoded_items WHERE channel = 'files'
