WITH staged AS {{ orders_staging_load }}, followed AS (
    SELECT *,
           (SELECT min(s.file_date) FROM staged s
            WHERE s.order_id = q.order_id AND s.file_date > q.file_date) AS resolved_date,
           EXISTS (FROM staged s WHERE s.order_id = q.order_id AND s.file_date < q.file_date)
               OR order_id IN (SELECT order_id FROM fact_history) AS has_older
    FROM {{ orders_quarantine }} q
)
SELECT file_date, order_id, rejection_reason,
       CASE WHEN resolved_date IS NOT NULL THEN 'resolved' WHEN has_older THEN 'stale' ELSE 'missing' END AS status,
       resolved_date, (resolved_date - file_date)::INTEGER AS days_to_resolve
FROM followed
