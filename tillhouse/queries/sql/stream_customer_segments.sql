-- The segments rebuilt from all merged orders and the newer snapshot.
SELECT * FROM {{ customer_segments facts=orders_backfill as_of=2026-03-15 }}
