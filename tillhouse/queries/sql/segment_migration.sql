SELECT b.customer_segment AS from_segment, a.customer_segment AS to_segment,
       count(*) AS customers,
       coalesce(sum(b.total_spend::DECIMAL(28, 2)), 0)::DOUBLE AS spend_before,
       coalesce(sum(a.total_spend::DECIMAL(28, 2)), 0)::DOUBLE AS spend_after
FROM {{ customer_segments }} b
FULL JOIN {{ customer_segments facts=orders_backfill as_of=2026-03-15 }} a USING (customer_id)
GROUP BY ALL
