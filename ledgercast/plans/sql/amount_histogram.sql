-- Twenty equal-width amount bins per direction (integer-cent membership), empty bins kept.
WITH base AS (SELECT DISTINCT entry_id, transaction_type, amount FROM ledger_entries),
a AS (SELECT e.direction, CAST(b.amount * 100 AS BIGINT) AS c
      FROM base b JOIN entry_types e ON b.transaction_type = e.type
      WHERE e.direction IN ('In', 'Out') AND b.amount IS NOT NULL),
s AS (SELECT direction, MIN(c) AS lo, MAX(c) AS hi FROM a GROUP BY direction),
binned AS (
  SELECT a.direction, CASE WHEN s.hi = s.lo THEN 0 ELSE LEAST((a.c - s.lo) * 20 // (s.hi - s.lo), 19) END AS bin
  FROM a JOIN s USING (direction)
),
bins AS (SELECT s.direction, CAST(g.b AS INTEGER) AS bin, s.lo, s.hi FROM s, range(20) g(b))
SELECT bins.direction, bins.bin,
       bins.lo / 100.0 + bins.bin * ((bins.hi - bins.lo) / 100.0 / 20) AS lower,
       bins.lo / 100.0 + (bins.bin + 1) * ((bins.hi - bins.lo) / 100.0 / 20) AS upper,
       COUNT(binned.bin) AS rows
FROM bins LEFT JOIN binned ON binned.direction = bins.direction AND binned.bin = bins.bin
GROUP BY 1, 2, 3, 4
