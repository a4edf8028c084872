SELECT *, fact_rows / sum(fact_rows) OVER (PARTITION BY order_month) AS row_share
FROM (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           nullif(translate(trim(payment_method, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz'), '') AS payment_method,
           count(*) AS fact_rows,
           count(DISTINCT order_id) AS total_orders,
           round(sum(net_amount), 2)::DOUBLE AS net_sales
    FROM fact_history
    GROUP BY 1, 2
)
