-- Enriched-ledger row counts by type label, agent, merchant label and month.
WITH base AS (SELECT DISTINCT * FROM ledger_entries),
en AS (
  SELECT e.explanation AS type_label, e.agent, COALESCE(m.explanation, 'non-card') AS mcc_label,
         strftime(b.transaction_date, '%Y-%m') AS month
  FROM base b LEFT JOIN entry_types e ON b.transaction_type = e.type
  LEFT JOIN merchant_groups m ON b.mcc_group = m.mcc_group
  WHERE b.user_id IS NOT NULL AND b.transaction_date IS NOT NULL
)
SELECT 'type_label' AS dimension, type_label AS value, COUNT(*) AS rows FROM en GROUP BY 2
UNION ALL SELECT 'agent', agent, COUNT(*) FROM en GROUP BY 2
UNION ALL SELECT 'mcc_label', mcc_label, COUNT(*) FROM en GROUP BY 2
UNION ALL SELECT 'month', month, COUNT(*) FROM en GROUP BY 2
