-- Per dated entry: its category keys (type label, agent, merchant label) mapped to 1.
WITH base AS (SELECT DISTINCT * FROM ledger_entries),
lab AS (
  SELECT b.entry_id, b.user_id, CAST(date_trunc('month', b.transaction_date) AS DATE) AS period,
         e.direction, b.amount, e.explanation AS type_label, e.agent,
         COALESCE(m.explanation, 'non-card') AS mcc_label
  FROM base b LEFT JOIN entry_types e ON b.transaction_type = e.type
  LEFT JOIN merchant_groups m ON b.mcc_group = m.mcc_group
  WHERE b.user_id IS NOT NULL AND b.transaction_date IS NOT NULL
)
SELECT entry_id, user_id, period, direction, amount,
       CASE WHEN type_label IS NULL THEN MAP(['mcc=' || mcc_label], [1])
            ELSE MAP(['type=' || type_label, 'agent=' || agent, 'mcc=' || mcc_label], [1, 1, 1]) END AS indicators
FROM lab
