SELECT * EXCLUDE (raw_rows) FROM {{ order_file_quality }}
