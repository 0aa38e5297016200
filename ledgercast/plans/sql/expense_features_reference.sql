-- Expense features in the original analysis' semantics, computed the long way: every row's
-- amount and every category indicator are standardized over all rows first, then summed per
-- user (months folded by number: 2..6 features, 7 target); in_out is Out minus In.
WITH base AS (SELECT DISTINCT * FROM ledger_entries),
lab AS (
  SELECT b.entry_id, b.user_id, b.transaction_date, b.amount, e.direction, e.explanation AS type_label,
         e.agent, COALESCE(m.explanation, 'non-card') AS mcc_label
  FROM base b LEFT JOIN entry_types e ON b.transaction_type = e.type
  LEFT JOIN merchant_groups m ON b.mcc_group = m.mcc_group
),
stats AS (SELECT AVG(CAST(amount AS DOUBLE)) AS mu, STDDEV_POP(CAST(amount AS DOUBLE)) AS sd FROM base),
keyed AS (
  SELECT entry_id, 'type=' || type_label AS k FROM lab WHERE type_label IS NOT NULL
  UNION ALL SELECT entry_id, 'agent=' || agent FROM lab WHERE agent IS NOT NULL
  UNION ALL SELECT entry_id, 'mcc=' || mcc_label FROM lab
),
levels AS (SELECT k, COUNT(*) / (SELECT COUNT(*) FROM base) AS p FROM keyed GROUP BY k),
roster AS (SELECT DISTINCT user_id FROM lab WHERE user_id IS NOT NULL),
z AS (
  SELECT l.user_id, month(l.transaction_date) AS mo, l.direction,
         CASE WHEN l.amount IS NULL OR s.sd = 0 THEN 0.0 ELSE (CAST(l.amount AS DOUBLE) - s.mu) / s.sd END AS z
  FROM lab l, stats s
  WHERE l.user_id IS NOT NULL AND l.transaction_date IS NOT NULL
),
cells AS (
  SELECT r.user_id,
    COALESCE(SUM(z) FILTER (WHERE direction = 'In' AND mo = 2), 0) AS i2,
    COALESCE(SUM(z) FILTER (WHERE direction = 'In' AND mo = 3), 0) AS i3,
    COALESCE(SUM(z) FILTER (WHERE direction = 'In' AND mo = 4), 0) AS i4,
    COALESCE(SUM(z) FILTER (WHERE direction = 'In' AND mo = 5), 0) AS i5,
    COALESCE(SUM(z) FILTER (WHERE direction = 'In' AND mo = 6), 0) AS i6,
    COALESCE(SUM(z) FILTER (WHERE direction = 'In' AND mo = 7), 0) AS i7,
    COALESCE(SUM(z) FILTER (WHERE direction = 'Out' AND mo = 2), 0) AS o2,
    COALESCE(SUM(z) FILTER (WHERE direction = 'Out' AND mo = 3), 0) AS o3,
    COALESCE(SUM(z) FILTER (WHERE direction = 'Out' AND mo = 4), 0) AS o4,
    COALESCE(SUM(z) FILTER (WHERE direction = 'Out' AND mo = 5), 0) AS o5,
    COALESCE(SUM(z) FILTER (WHERE direction = 'Out' AND mo = 6), 0) AS o6,
    COALESCE(SUM(z) FILTER (WHERE direction = 'Out' AND mo = 7), 0) AS o7
  FROM roster r LEFT JOIN z ON z.user_id = r.user_id GROUP BY r.user_id
),
dir_rows AS (SELECT entry_id, user_id FROM lab WHERE user_id IS NOT NULL AND direction = 'Out'),
contrib AS (
  SELECT d.user_id, v.k,
         CASE WHEN v.p >= 1 THEN 0.0
              ELSE ((CASE WHEN kk.k IS NULL THEN 0 ELSE 1 END) - v.p) / SQRT(v.p * (1 - v.p)) END AS c
  FROM dir_rows d CROSS JOIN levels v
  LEFT JOIN keyed kk ON kk.entry_id = d.entry_id AND kk.k = v.k
),
summed AS (SELECT user_id, k, SUM(c) AS v FROM contrib GROUP BY user_id, k),
user_maps AS (
  SELECT r.user_id, v.k, COALESCE(s.v, 0.0) AS v
  FROM roster r CROSS JOIN levels v LEFT JOIN summed s ON s.user_id = r.user_id AND s.k = v.k
),
counted AS (SELECT user_id, map_from_entries(list(struct_pack(k := k, v := v))) AS counts FROM user_maps GROUP BY user_id),
f AS (SELECT *, (o2 + o3 + o4 + o5 + o6) / 5 AS a FROM cells)
SELECT f.user_id, o2 AS m1, o3 AS m2, o4 AS m3, o5 AS m4, o6 AS m5, o7 AS target, a AS avg,
  CASE WHEN o6 = 0 THEN 1 ELSE 0 END AS one_empty_month,
  CASE WHEN o5 = 0 AND o6 = 0 THEN 1 ELSE 0 END AS two_empty_month,
  CASE WHEN o6 < o5 THEN 1 ELSE 0 END AS desc_1_month,
  CASE WHEN o6 < o5 AND o5 < o4 THEN 1 ELSE 0 END AS desc_2_month,
  o2 - a AS diff_avg_1, o3 - a AS diff_avg_2, o4 - a AS diff_avg_3, o5 - a AS diff_avg_4, o6 - a AS diff_avg_5,
  o2 - i2 AS in_out_1, o3 - i3 AS in_out_2, o4 - i4 AS in_out_3, o5 - i5 AS in_out_4, o6 - i6 AS in_out_5,
  CASE WHEN o6 - i6 < 0 THEN 1 ELSE 0 END AS one_unprofit_month,
  CASE WHEN o5 - i5 < 0 AND o6 - i6 < 0 THEN 1 ELSE 0 END AS two_unprofit_month,
  c.counts
FROM f JOIN counted c USING (user_id)
