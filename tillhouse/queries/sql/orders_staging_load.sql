SELECT * EXCLUDE (rejection_reason) FROM {{ surviving_orders }} WHERE rejection_reason = ''
