-- The 20 users with most entries, ranked, with their share of all counted entries.
WITH base AS (SELECT DISTINCT entry_id, user_id FROM ledger_entries WHERE user_id IS NOT NULL),
u AS (SELECT user_id, COUNT(*) AS entries FROM base GROUP BY user_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY entries DESC, user_id) AS INTEGER) AS rank, user_id, entries,
       CAST(entries AS DOUBLE) / (SELECT SUM(entries) FROM u) AS share
FROM u ORDER BY entries DESC, user_id LIMIT 20
