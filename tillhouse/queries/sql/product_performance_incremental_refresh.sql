-- The product mart rebuilt from all merged orders and the newer snapshot.
SELECT * FROM {{ product_performance facts=orders_backfill as_of=2026-03-15 }}
