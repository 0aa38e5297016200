-- Cohorts by first active month: size, and each month's active members and net.
WITH base AS (SELECT DISTINCT * FROM ledger_entries),
um AS (
  SELECT b.user_id, CAST(date_trunc('month', b.transaction_date) AS DATE) AS period,
         SUM(CASE e.direction WHEN 'In' THEN COALESCE(b.amount, 0)
                              WHEN 'Out' THEN -COALESCE(b.amount, 0) ELSE 0 END) AS net
  FROM base b LEFT JOIN entry_types e ON b.transaction_type = e.type
  WHERE b.user_id IS NOT NULL AND b.transaction_date IS NOT NULL
  GROUP BY 1, 2
),
c AS (SELECT user_id, MIN(period) AS cohort FROM um GROUP BY user_id),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY cohort)
SELECT c.cohort, um.period, s.cohort_size, COUNT(*) AS users, CAST(SUM(um.net) AS DECIMAL(28,2)) AS net
FROM um JOIN c USING (user_id) JOIN s USING (cohort)
GROUP BY c.cohort, um.period, s.cohort_size
