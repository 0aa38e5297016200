-- Monthly In/Out sums of rows ingested before the month's close, against all rows.
WITH base AS (SELECT DISTINCT * FROM ledger_entries),
t AS (
  SELECT CAST(date_trunc('month', b.transaction_date) AS DATE) AS period, b.amount, b.ingested_at,
         e.direction
  FROM base b LEFT JOIN entry_types e ON b.transaction_type = e.type
  WHERE b.user_id IS NOT NULL AND b.transaction_date IS NOT NULL
)
SELECT period,
  CAST(COALESCE(SUM(amount) FILTER (WHERE direction = 'In' AND ingested_at < period + INTERVAL 2 MONTH), 0) AS DECIMAL(28,2)) AS closed_income,
  CAST(COALESCE(SUM(amount) FILTER (WHERE direction = 'Out' AND ingested_at < period + INTERVAL 2 MONTH), 0) AS DECIMAL(28,2)) AS closed_expense,
  CAST(COALESCE(SUM(amount) FILTER (WHERE direction = 'In'), 0) AS DECIMAL(28,2)) AS final_income,
  CAST(COALESCE(SUM(amount) FILTER (WHERE direction = 'Out'), 0) AS DECIMAL(28,2)) AS final_expense,
  COUNT(*) FILTER (WHERE ingested_at >= period + INTERVAL 2 MONTH) AS late_rows
FROM t GROUP BY period
