SELECT * EXCLUDE (source_date) FROM {{ orders_backfill }}
