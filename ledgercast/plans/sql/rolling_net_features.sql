-- Per roster user and month Feb..Jul 2016: net, previous net, change, trailing 3-month mean.
WITH base AS (SELECT DISTINCT * FROM ledger_entries),
roster AS (SELECT DISTINCT user_id FROM base WHERE user_id IS NOT NULL),
months AS (SELECT CAST(d AS DATE) AS period
           FROM generate_series(DATE '2016-02-01', DATE '2016-07-01', INTERVAL 1 MONTH) t(d)),
sums AS (
  SELECT b.user_id, CAST(date_trunc('month', b.transaction_date) AS DATE) AS period,
         SUM(CASE e.direction WHEN 'In' THEN COALESCE(b.amount, 0)
                              WHEN 'Out' THEN -COALESCE(b.amount, 0) ELSE 0 END) AS net
  FROM base b LEFT JOIN entry_types e ON b.transaction_type = e.type
  WHERE b.user_id IS NOT NULL AND b.transaction_date IS NOT NULL
  GROUP BY 1, 2
),
grid AS (
  SELECT r.user_id, m.period, CAST(COALESCE(s.net, 0) AS DECIMAL(28,2)) AS net
  FROM roster r CROSS JOIN months m
  LEFT JOIN sums s ON s.user_id = r.user_id AND s.period = m.period
)
SELECT user_id, period, net,
       LAG(net) OVER w AS prev_net,
       CAST(net - LAG(net) OVER w AS DECIMAL(28,2)) AS change,
       AVG(CAST(net AS DOUBLE)) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_3
FROM grid
WINDOW w AS (PARTITION BY user_id ORDER BY period)
