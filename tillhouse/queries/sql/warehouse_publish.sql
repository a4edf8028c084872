SELECT * FROM {{ control_totals facts=weekly_merged_facts as_of=2026-03-01 }}
UNION ALL
SELECT * FROM {{ control_totals facts=weekly_merged_facts as_of=2026-03-08 }}
