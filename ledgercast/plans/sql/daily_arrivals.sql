-- Per arrival day: entries, users first seen that day, and amount.
WITH base AS (SELECT DISTINCT * FROM ledger_entries),
d AS (SELECT *, CAST(ingested_at AS DATE) AS day FROM base),
firsts AS (SELECT user_id, MIN(day) AS day FROM d WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT d.day, COUNT(*) AS entries,
       COALESCE((SELECT COUNT(*) FROM firsts f WHERE f.day = d.day), 0) AS new_users,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
FROM d GROUP BY d.day
