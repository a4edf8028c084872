SELECT * FROM {{ surviving_orders }} WHERE rejection_reason <> ''
