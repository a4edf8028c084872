-- The load time is left out, because it differs from run to run.
SELECT * EXCLUDE (file_date) REPLACE (nullif(rejection_reason, '') AS rejection_reason)
FROM {{ surviving_orders }}
WHERE file_date = {{ as_of }}
