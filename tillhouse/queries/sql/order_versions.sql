-- Every version of every order. Stored facts come first and have no file date.
SELECT * EXCLUDE (etl_loaded_at) FROM fact_history
UNION ALL BY NAME
SELECT * FROM {{ orders_staging_load }}
