-- Merging files as they land gives the facts of a backfill.
SELECT * FROM {{ orders_backfill }}
