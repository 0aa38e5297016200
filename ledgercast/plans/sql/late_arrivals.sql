-- Per transaction month: rows, rows ingested on or after the first day of the month after next.
WITH base AS (SELECT DISTINCT * FROM ledger_entries WHERE transaction_date IS NOT NULL),
m AS (SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS period FROM base)
SELECT period, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE ingested_at >= period + INTERVAL 2 MONTH) AS late_rows,
       CAST(COALESCE(SUM(amount) FILTER (WHERE ingested_at >= period + INTERVAL 2 MONTH), 0)
            AS DECIMAL(28,2)) AS late_amount,
       CAST(MAX(date_diff('day', transaction_date, CAST(ingested_at AS DATE))) AS INTEGER) AS max_delay_days
FROM m GROUP BY period
