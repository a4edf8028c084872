SELECT fresh.*,
       CASE WHEN earlier.customer_id IS NULL THEN 'added'
            WHEN fresh IS DISTINCT FROM earlier THEN 'changed'
            ELSE 'same' END AS refresh_action
FROM {{ customer_360 facts=orders_backfill as_of=2026-03-15 }} fresh
LEFT JOIN {{ customer_360 }} earlier ON fresh.customer_id = earlier.customer_id
