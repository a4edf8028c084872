-- Counting files as they land gives the counts over all of them.
SELECT * FROM {{ order_file_quality }}
