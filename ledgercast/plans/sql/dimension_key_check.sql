-- Row count, distinct, null and repeated keys of both lookup tables.
WITH et AS (SELECT type AS k, COUNT(*) AS n FROM entry_types GROUP BY type),
mg AS (SELECT mcc_group AS k, COUNT(*) AS n FROM merchant_groups GROUP BY mcc_group)
SELECT 'entry_types' AS table_name, SUM(n) AS rows, COUNT(k) AS distinct_keys,
       COALESCE(SUM(n) FILTER (WHERE k IS NULL), 0) AS null_keys,
       COUNT(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS repeated_keys,
       COALESCE(SUM(n) FILTER (WHERE k IS NULL), 0) = 0
         AND COUNT(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AS passed
FROM et
UNION ALL
SELECT 'merchant_groups', SUM(n), COUNT(k), COALESCE(SUM(n) FILTER (WHERE k IS NULL), 0),
       COUNT(*) FILTER (WHERE k IS NOT NULL AND n > 1),
       COALESCE(SUM(n) FILTER (WHERE k IS NULL), 0) = 0
         AND COUNT(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0
FROM mg
