WITH fields AS (
    SELECT file_date,
           unnest(['order_date', 'quantity', 'price', 'discount']) AS field_name,
           unnest([date_text, quantity_text, price_text, discount_text]) AS raw_value,
           unnest([order_date IS NULL, quantity IS NULL, price IS NULL, discount IS NULL]) AS lost
    FROM {{ checked_lines }}
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY file_date, field_name, raw_value) AS frequency FROM fields
)
SELECT file_date, field_name,
       count(*) - count(raw_value) AS missing_rows,
       count(raw_value) FILTER (lost) AS unparsable_rows,
       count(raw_value) FILTER (NOT lost) AS parsed_rows,
       first(raw_value ORDER BY frequency DESC, raw_value)
           FILTER (lost AND raw_value IS NOT NULL) AS top_unparsable
FROM counted
GROUP BY file_date, field_name
