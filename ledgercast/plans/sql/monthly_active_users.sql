-- Per month: active users, users with In rows, with Out rows, and with positive net.
WITH base AS (SELECT DISTINCT * FROM ledger_entries),
um AS (
  SELECT b.user_id, CAST(date_trunc('month', b.transaction_date) AS DATE) AS period,
         BOOL_OR(e.direction = 'In') AS has_in, BOOL_OR(e.direction = 'Out') AS has_out,
         SUM(CASE e.direction WHEN 'In' THEN COALESCE(b.amount, 0)
                              WHEN 'Out' THEN -COALESCE(b.amount, 0) ELSE 0 END) AS net
  FROM base b LEFT JOIN entry_types e ON b.transaction_type = e.type
  WHERE b.user_id IS NOT NULL AND b.transaction_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT period, COUNT(*) AS active, COUNT(*) FILTER (WHERE has_in) AS with_income,
       COUNT(*) FILTER (WHERE has_out) AS with_expense, COUNT(*) FILTER (WHERE net > 0) AS net_positive
FROM um GROUP BY period
