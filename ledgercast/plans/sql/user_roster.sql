-- Every distinct non-null user, earliest date and number of distinct entries.
SELECT user_id, MIN(transaction_date) AS first_date, COUNT(DISTINCT entry_id) AS entries
FROM ledger_entries
WHERE user_id IS NOT NULL
GROUP BY user_id
