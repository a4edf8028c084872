SELECT file_date,
       count(*) AS raw_rows,
       count(*) - count(event_id) AS null_id_rows,
       count(DISTINCT event_id) FILTER (file_date > first_seen) AS redelivered_events,
       count(DISTINCT event_id) FILTER (file_date = first_seen) AS new_events,
       count(event_id) - count(DISTINCT event_id) AS repeat_rows
FROM (SELECT *, min(file_date) OVER (PARTITION BY event_id) AS first_seen FROM raw_events)
GROUP BY file_date
