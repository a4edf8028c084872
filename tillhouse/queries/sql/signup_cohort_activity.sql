WITH members AS (
    SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM {{ dim_customer_load }}
    WHERE signup_date IS NOT NULL
)
SELECT cohort_month,
       (12 * (year(order_date) - year(cohort_month)) + month(order_date) - month(cohort_month))::INTEGER
           AS month_offset,
       cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS active_share,
       round(sum(net_amount), 2)::DOUBLE AS net_sales
FROM members JOIN fact_history USING (customer_id)
GROUP BY cohort_month, month_offset, cohort_size
