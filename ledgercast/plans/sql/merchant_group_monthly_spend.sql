-- Monthly Out spend per merchant label and its share of the month's Out total.
WITH base AS (SELECT DISTINCT * FROM ledger_entries),
o AS (
  SELECT CAST(date_trunc('month', b.transaction_date) AS DATE) AS period,
         COALESCE(m.explanation, 'non-card') AS mcc_label, b.user_id, b.amount
  FROM base b JOIN entry_types e ON b.transaction_type = e.type
  LEFT JOIN merchant_groups m ON b.mcc_group = m.mcc_group
  WHERE e.direction = 'Out' AND b.user_id IS NOT NULL AND b.transaction_date IS NOT NULL
),
g AS (
  SELECT period, mcc_label, COUNT(*) AS rows, COUNT(DISTINCT user_id) AS users,
         COALESCE(SUM(amount), 0) AS spend
  FROM o GROUP BY 1, 2
)
SELECT period, mcc_label, rows, users, CAST(spend AS DECIMAL(28,2)) AS spend,
       CASE WHEN SUM(spend) OVER (PARTITION BY period) = 0 THEN NULL
            ELSE CAST(spend AS DOUBLE) / CAST(SUM(spend) OVER (PARTITION BY period) AS DOUBLE) END AS share
FROM g
