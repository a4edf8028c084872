SELECT event_id, customer_id, product_id, event_type, event_time, referrer
FROM (SELECT * REPLACE (nullif(event_type, '') AS event_type, nullif(referrer, '') AS referrer) FROM raw_events)
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY customer_id NULLS LAST, product_id NULLS LAST, event_type NULLS LAST,
             event_time NULLS LAST, referrer NULLS LAST
) = 1
