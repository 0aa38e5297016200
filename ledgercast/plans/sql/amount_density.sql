-- Gaussian kernel density per direction on 200 points from min to max, Scott bandwidth.
WITH base AS (SELECT DISTINCT entry_id, transaction_type, amount FROM ledger_entries),
a AS (SELECT e.direction, CAST(b.amount AS DOUBLE) AS x
      FROM base b JOIN entry_types e ON b.transaction_type = e.type
      WHERE e.direction IN ('In', 'Out') AND b.amount IS NOT NULL),
s AS (SELECT direction, COUNT(*) AS n, STDDEV_SAMP(x) AS sd, MIN(x) AS lo, MAX(x) AS hi
      FROM a GROUP BY direction HAVING COUNT(*) >= 2 AND STDDEV_SAMP(x) > 0),
g AS (SELECT s.*, CAST(p.i AS INTEGER) AS point,
             CASE WHEN p.i = 199 THEN s.hi ELSE s.lo + p.i * (s.hi - s.lo) / 199 END AS amount,
             s.sd * POW(s.n, -0.2) AS h
      FROM s, range(200) p(i))
SELECT g.direction, g.point, g.amount,
       SUM(EXP(-POW(g.amount - a.x, 2) / (2 * g.h * g.h))) / (g.n * g.h * SQRT(2 * PI())) AS density
FROM g JOIN a USING (direction)
GROUP BY g.direction, g.point, g.amount, g.n, g.h
