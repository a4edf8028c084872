SELECT file_date,
       count(*) AS raw_rows,
       count(DISTINCT order_id) AS total_count,
       count(*) FILTER (rejection_reason = '') AS valid_count,
       total_count - valid_count AS rejected_count,
       valid_count > 0 AS passed
FROM {{ checked_lines }}
GROUP BY file_date
