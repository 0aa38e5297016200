-- Type codes with no exact match in entry_types, with rows, users and amount.
WITH base AS (SELECT DISTINCT * FROM ledger_entries)
SELECT transaction_type, COUNT(*) AS rows, COUNT(DISTINCT user_id) AS users,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
FROM base
WHERE transaction_type NOT IN (SELECT type FROM entry_types)
GROUP BY transaction_type
