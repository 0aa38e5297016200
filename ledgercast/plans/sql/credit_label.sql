-- July 2016 net flow per roster user and whether it is positive.
WITH base AS (SELECT DISTINCT * FROM ledger_entries),
roster AS (SELECT DISTINCT user_id FROM base WHERE user_id IS NOT NULL),
july AS (
  SELECT b.user_id,
         SUM(CASE e.direction WHEN 'In' THEN COALESCE(b.amount, 0)
                              WHEN 'Out' THEN -COALESCE(b.amount, 0) ELSE 0 END) AS net
  FROM base b LEFT JOIN entry_types e ON b.transaction_type = e.type
  WHERE b.user_id IS NOT NULL AND b.transaction_date >= DATE '2016-07-01'
    AND b.transaction_date < DATE '2016-08-01'
  GROUP BY b.user_id
)
SELECT r.user_id, CAST(COALESCE(j.net, 0) AS DECIMAL(28,2)) AS net,
       CASE WHEN COALESCE(j.net, 0) > 0 THEN 1 ELSE 0 END AS creditworthy
FROM roster r LEFT JOIN july j USING (user_id)
