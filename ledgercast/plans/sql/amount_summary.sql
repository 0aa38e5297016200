-- Per direction: count, mean, sample deviation, min, interpolated quartiles, max.
WITH base AS (SELECT DISTINCT entry_id, transaction_type, amount FROM ledger_entries),
a AS (SELECT e.direction, CAST(b.amount AS DOUBLE) AS x
      FROM base b JOIN entry_types e ON b.transaction_type = e.type
      WHERE e.direction IN ('In', 'Out') AND b.amount IS NOT NULL),
d AS (SELECT * FROM (VALUES ('In'), ('Out')) t(direction))
SELECT d.direction, COUNT(a.x) AS count, AVG(a.x) AS mean, STDDEV_SAMP(a.x) AS std, MIN(a.x) AS min,
       QUANTILE_CONT(a.x, 0.25) AS p25, QUANTILE_CONT(a.x, 0.5) AS p50, QUANTILE_CONT(a.x, 0.75) AS p75,
       MAX(a.x) AS max
FROM d LEFT JOIN a USING (direction) GROUP BY d.direction
