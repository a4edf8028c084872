WITH listings AS {{ customer_listings }}, steps AS (
    SELECT file_date AS snapshot_date, lag(file_date) OVER (ORDER BY file_date) AS previous_date
    FROM (SELECT DISTINCT file_date FROM raw_customers)
    QUALIFY previous_date IS NOT NULL
), compared AS (
    SELECT snapshot_date, customer_id, previous_date,
           CASE WHEN o.file_date IS NULL THEN 'added' WHEN n.file_date IS NULL THEN 'removed' ELSE 'changed' END
               AS change_type,
           concat_ws(', ',
                     CASE WHEN o.name IS DISTINCT FROM n.name THEN 'name' END,
                     CASE WHEN o.age IS DISTINCT FROM n.age THEN 'age' END,
                     CASE WHEN o.city IS DISTINCT FROM n.city THEN 'city' END,
                     CASE WHEN o.signup_date IS DISTINCT FROM n.signup_date THEN 'signup_date' END) AS changed
    FROM (FROM listings JOIN steps ON file_date = previous_date) o
    FULL JOIN (FROM listings JOIN steps ON file_date = snapshot_date) n
        USING (snapshot_date, previous_date, customer_id)
)
SELECT * EXCLUDE (changed), CASE WHEN change_type = 'changed' THEN changed ELSE '' END AS changed_columns
FROM compared
WHERE change_type <> 'changed' OR changed <> ''
