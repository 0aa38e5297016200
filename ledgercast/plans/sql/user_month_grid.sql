-- Every roster user times the six months February to July 2016, zeros where inactive.
WITH base AS (SELECT DISTINCT * FROM ledger_entries),
roster AS (SELECT DISTINCT user_id FROM base WHERE user_id IS NOT NULL),
months AS (SELECT CAST(d AS DATE) AS period
           FROM generate_series(DATE '2016-02-01', DATE '2016-07-01', INTERVAL 1 MONTH) t(d)),
typed AS (
  SELECT b.user_id, CAST(date_trunc('month', b.transaction_date) AS DATE) AS period,
         b.amount, e.direction
  FROM base b LEFT JOIN entry_types e ON b.transaction_type = e.type
  WHERE b.user_id IS NOT NULL AND b.transaction_date IS NOT NULL
),
sums AS (
  SELECT user_id, period,
         COALESCE(SUM(amount) FILTER (WHERE direction = 'In'), 0) AS income,
         COALESCE(SUM(amount) FILTER (WHERE direction = 'Out'), 0) AS expense
  FROM typed GROUP BY user_id, period
)
SELECT r.user_id, m.period,
       CAST(COALESCE(s.income, 0) AS DECIMAL(28,2)) AS income,
       CAST(COALESCE(s.expense, 0) AS DECIMAL(28,2)) AS expense,
       CAST(COALESCE(s.income, 0) - COALESCE(s.expense, 0) AS DECIMAL(28,2)) AS net
FROM roster r CROSS JOIN months m
LEFT JOIN sums s ON s.user_id = r.user_id AND s.period = m.period
