WITH merges AS (
    SELECT file_date, count(*) FILTER (change_type <> 'insert') AS updated,
           count(*) FILTER (change_type = 'insert') AS inserted
    FROM {{ fact_change_log }}
    GROUP BY file_date
), ids AS (
    SELECT file_date, count(order_id) AS with_id FROM raw_orders GROUP BY file_date
)
SELECT file_date, raw_rows,
       raw_rows - with_id AS null_id_rows,
       with_id - total_count AS duplicate_rows,
       rejected_count AS rejected_rows,
       coalesce(updated, 0) AS updated_rows,
       coalesce(inserted, 0) AS inserted_rows,
       ((SELECT count(*) FROM fact_history)
           + sum(coalesce(inserted, 0)) OVER (ORDER BY file_date))::BIGINT AS fact_rows_after
FROM {{ order_file_quality }} JOIN ids USING (file_date) LEFT JOIN merges USING (file_date)
