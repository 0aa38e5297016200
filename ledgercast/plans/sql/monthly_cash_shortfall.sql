-- Per user and month: the lowest running position of any calendar day, when it was first reached, and the days below 0.
WITH flows AS (
  SELECT b.user_id, b.transaction_date AS day,
         SUM(CASE e.direction WHEN 'In' THEN COALESCE(b.amount, 0) WHEN 'Out' THEN -COALESCE(b.amount, 0) ELSE 0 END) AS flow
  FROM (SELECT DISTINCT * FROM ledger_entries) b LEFT JOIN entry_types e ON b.transaction_type = e.type
  WHERE b.user_id IS NOT NULL AND b.transaction_date IS NOT NULL
  GROUP BY ALL
),
months AS (SELECT DISTINCT user_id, CAST(date_trunc('month', day) AS DATE) AS period FROM flows),
calendar AS (
  SELECT user_id, period, CAST(UNNEST(generate_series(period, last_day(period), INTERVAL 1 DAY)) AS DATE) AS day FROM months
),
positions AS (
  SELECT c.user_id, c.period, c.day, SUM(COALESCE(f.flow, 0)) OVER (PARTITION BY c.user_id, c.period ORDER BY c.day) AS position
  FROM calendar c LEFT JOIN flows f ON f.user_id = c.user_id AND f.day = c.day
)
SELECT user_id, period, CAST(LEAST(MIN(position), 0) AS DECIMAL(28,2)) AS lowest,
       CASE WHEN MIN(position) < 0 THEN arg_min(day, (position, day)) END AS lowest_date,
       CAST(COUNT(*) FILTER (WHERE position < 0) AS INTEGER) AS days_below,
       CAST(arg_max(position, day) AS DECIMAL(28,2)) AS net
FROM positions GROUP BY user_id, period
