-- The segments once the process date's orders are merged.
SELECT * FROM {{ customer_segments facts=fact_orders_merge }}
