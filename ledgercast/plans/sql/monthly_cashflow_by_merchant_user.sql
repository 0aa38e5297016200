SELECT l.user_id, CAST(date_trunc('month', l.transaction_date) AS DATE) AS period,
       coalesce(g.explanation, 'non-card') AS mcc_label,
       count(*) AS entries, CAST(coalesce(sum(l.amount), 0) AS DECIMAL(28, 2)) AS spend
FROM (SELECT DISTINCT entry_id, user_id, transaction_date, transaction_type, amount, mcc_group FROM ledger_entries) l
JOIN entry_types t ON t.type = l.transaction_type AND t.direction = 'Out'
LEFT JOIN merchant_groups g USING (mcc_group)
WHERE l.user_id IS NOT NULL AND l.transaction_date IS NOT NULL
GROUP BY ALL
