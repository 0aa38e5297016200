-- Rows, users and amount per month, agent and direction for known type codes.
WITH base AS (SELECT DISTINCT * FROM ledger_entries)
SELECT CAST(date_trunc('month', b.transaction_date) AS DATE) AS period, e.agent, e.direction,
       COUNT(*) AS rows, COUNT(DISTINCT b.user_id) AS users,
       CAST(COALESCE(SUM(b.amount), 0) AS DECIMAL(28,2)) AS amount
FROM base b JOIN entry_types e ON b.transaction_type = e.type
WHERE b.user_id IS NOT NULL AND b.transaction_date IS NOT NULL
GROUP BY 1, 2, 3
