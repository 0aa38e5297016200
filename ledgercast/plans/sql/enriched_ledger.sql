-- Each dated entry once with its type and merchant lookups and null fills.
WITH base AS (SELECT DISTINCT * FROM ledger_entries)
SELECT b.entry_id, b.user_id, b.transaction_date,
       CAST(date_trunc('month', b.transaction_date) AS DATE) AS period,
       b.transaction_type, e.explanation AS type_label, e.direction, e.agent, b.amount,
       COALESCE(b.mcc_group, 0) AS mcc_group,
       COALESCE(m.explanation, 'non-card') AS mcc_label
FROM base b
LEFT JOIN entry_types e ON b.transaction_type = e.type
LEFT JOIN merchant_groups m ON b.mcc_group = m.mcc_group
WHERE b.user_id IS NOT NULL AND b.transaction_date IS NOT NULL
