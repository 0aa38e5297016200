-- Naive forecast "July equals the Feb..Jun mean" per roster user, scored for income,
-- expense and net: n, MSE, RMSE, MAE and R-squared.
WITH base AS (SELECT DISTINCT * FROM ledger_entries),
typed AS (
  SELECT b.user_id, CAST(date_trunc('month', b.transaction_date) AS DATE) AS period,
         COALESCE(b.amount, 0) AS amount, e.direction
  FROM base b LEFT JOIN entry_types e ON b.transaction_type = e.type
  WHERE b.user_id IS NOT NULL
),
roster AS (SELECT DISTINCT user_id FROM typed),
per_user AS (
  SELECT r.user_id,
    COALESCE(SUM(t.amount) FILTER (WHERE t.direction = 'In' AND t.period BETWEEN DATE '2016-02-01' AND DATE '2016-06-01'), 0) / 5.0 AS in_avg,
    COALESCE(SUM(t.amount) FILTER (WHERE t.direction = 'In' AND t.period = DATE '2016-07-01'), 0) AS in_target,
    COALESCE(SUM(t.amount) FILTER (WHERE t.direction = 'Out' AND t.period BETWEEN DATE '2016-02-01' AND DATE '2016-06-01'), 0) / 5.0 AS out_avg,
    COALESCE(SUM(t.amount) FILTER (WHERE t.direction = 'Out' AND t.period = DATE '2016-07-01'), 0) AS out_target
  FROM roster r LEFT JOIN typed t ON t.user_id = r.user_id
  GROUP BY r.user_id
),
pairs AS (
  SELECT 'income' AS target, CAST(in_target AS DOUBLE) AS actual, CAST(in_avg AS DOUBLE) AS prediction FROM per_user
  UNION ALL SELECT 'expense', CAST(out_target AS DOUBLE), CAST(out_avg AS DOUBLE) FROM per_user
  UNION ALL SELECT 'net', CAST(in_target - out_target AS DOUBLE), CAST(in_avg - out_avg AS DOUBLE) FROM per_user
),
targets AS (SELECT * FROM (VALUES ('income'), ('expense'), ('net')) v(target)),
m AS (
  SELECT g.target, COUNT(p.actual) AS n, AVG(POW(p.prediction - p.actual, 2)) AS mse,
         AVG(ABS(p.prediction - p.actual)) AS mae, SUM(POW(p.prediction - p.actual, 2)) AS sse,
         VAR_POP(p.actual) * COUNT(p.actual) AS sst
  FROM targets g LEFT JOIN pairs p USING (target) GROUP BY g.target
)
SELECT target, n, mse, SQRT(mse) AS rmse, mae,
       CASE WHEN n = 0 THEN NULL WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sse / sst END AS r2
FROM m
