-- Expense features as of June 2016: Feb..Jun expenses, July target, trend and net flags,
-- and counts of the user's Out rows per category in Feb..Jun.
WITH base AS (SELECT DISTINCT * FROM ledger_entries),
labelled AS (
  SELECT b.user_id, CAST(date_trunc('month', b.transaction_date) AS DATE) AS period,
         COALESCE(b.amount, 0) AS amount, e.direction, e.explanation AS type_label, e.agent,
         COALESCE(m.explanation, 'non-card') AS mcc_label
  FROM base b
  LEFT JOIN entry_types e ON b.transaction_type = e.type
  LEFT JOIN merchant_groups m ON b.mcc_group = m.mcc_group
  WHERE b.user_id IS NOT NULL
),
roster AS (SELECT DISTINCT user_id FROM labelled),
wide AS (
  SELECT r.user_id,
    COALESCE(SUM(l.amount) FILTER (WHERE l.direction = 'Out' AND l.period = DATE '2016-02-01'), 0) AS v1,
    COALESCE(SUM(l.amount) FILTER (WHERE l.direction = 'Out' AND l.period = DATE '2016-03-01'), 0) AS v2,
    COALESCE(SUM(l.amount) FILTER (WHERE l.direction = 'Out' AND l.period = DATE '2016-04-01'), 0) AS v3,
    COALESCE(SUM(l.amount) FILTER (WHERE l.direction = 'Out' AND l.period = DATE '2016-05-01'), 0) AS v4,
    COALESCE(SUM(l.amount) FILTER (WHERE l.direction = 'Out' AND l.period = DATE '2016-06-01'), 0) AS v5,
    COALESCE(SUM(l.amount) FILTER (WHERE l.direction = 'Out' AND l.period = DATE '2016-07-01'), 0) AS tgt,
    COALESCE(SUM(CASE l.direction WHEN 'In' THEN l.amount WHEN 'Out' THEN -l.amount ELSE 0 END)
             FILTER (WHERE l.period = DATE '2016-02-01'), 0) AS n1,
    COALESCE(SUM(CASE l.direction WHEN 'In' THEN l.amount WHEN 'Out' THEN -l.amount ELSE 0 END)
             FILTER (WHERE l.period = DATE '2016-03-01'), 0) AS n2,
    COALESCE(SUM(CASE l.direction WHEN 'In' THEN l.amount WHEN 'Out' THEN -l.amount ELSE 0 END)
             FILTER (WHERE l.period = DATE '2016-04-01'), 0) AS n3,
    COALESCE(SUM(CASE l.direction WHEN 'In' THEN l.amount WHEN 'Out' THEN -l.amount ELSE 0 END)
             FILTER (WHERE l.period = DATE '2016-05-01'), 0) AS n4,
    COALESCE(SUM(CASE l.direction WHEN 'In' THEN l.amount WHEN 'Out' THEN -l.amount ELSE 0 END)
             FILTER (WHERE l.period = DATE '2016-06-01'), 0) AS n5
  FROM roster r LEFT JOIN labelled l ON l.user_id = r.user_id
  GROUP BY r.user_id
),
keyed AS (
  SELECT user_id, 'type=' || type_label AS k FROM labelled
  WHERE direction = 'Out' AND period BETWEEN DATE '2016-02-01' AND DATE '2016-06-01' AND type_label IS NOT NULL
  UNION ALL
  SELECT user_id, 'agent=' || agent FROM labelled
  WHERE direction = 'Out' AND period BETWEEN DATE '2016-02-01' AND DATE '2016-06-01' AND agent IS NOT NULL
  UNION ALL
  SELECT user_id, 'mcc=' || mcc_label FROM labelled
  WHERE direction = 'Out' AND period BETWEEN DATE '2016-02-01' AND DATE '2016-06-01'
),
counted AS (
  SELECT user_id, map_from_entries(list(struct_pack(k := k, v := n))) AS counts
  FROM (SELECT user_id, k, COUNT(*) AS n FROM keyed GROUP BY user_id, k) GROUP BY user_id
)
SELECT w.user_id,
  CAST(v1 AS DOUBLE) AS m1, CAST(v2 AS DOUBLE) AS m2, CAST(v3 AS DOUBLE) AS m3,
  CAST(v4 AS DOUBLE) AS m4, CAST(v5 AS DOUBLE) AS m5, CAST(tgt AS DOUBLE) AS target,
  CAST(v1 + v2 + v3 + v4 + v5 AS DOUBLE) / 5 AS avg,
  CASE WHEN v5 = 0 THEN 1 ELSE 0 END AS one_empty_month,
  CASE WHEN v4 = 0 AND v5 = 0 THEN 1 ELSE 0 END AS two_empty_month,
  CASE WHEN v5 < v4 THEN 1 ELSE 0 END AS desc_1_month,
  CASE WHEN v5 < v4 AND v4 < v3 THEN 1 ELSE 0 END AS desc_2_month,
  CAST(v1 AS DOUBLE) - CAST(v1 + v2 + v3 + v4 + v5 AS DOUBLE) / 5 AS diff_avg_1,
  CAST(v2 AS DOUBLE) - CAST(v1 + v2 + v3 + v4 + v5 AS DOUBLE) / 5 AS diff_avg_2,
  CAST(v3 AS DOUBLE) - CAST(v1 + v2 + v3 + v4 + v5 AS DOUBLE) / 5 AS diff_avg_3,
  CAST(v4 AS DOUBLE) - CAST(v1 + v2 + v3 + v4 + v5 AS DOUBLE) / 5 AS diff_avg_4,
  CAST(v5 AS DOUBLE) - CAST(v1 + v2 + v3 + v4 + v5 AS DOUBLE) / 5 AS diff_avg_5,
  CAST(n1 AS DOUBLE) AS in_out_1, CAST(n2 AS DOUBLE) AS in_out_2, CAST(n3 AS DOUBLE) AS in_out_3,
  CAST(n4 AS DOUBLE) AS in_out_4, CAST(n5 AS DOUBLE) AS in_out_5,
  CASE WHEN n5 < 0 THEN 1 ELSE 0 END AS one_unprofit_month,
  CASE WHEN n4 < 0 AND n5 < 0 THEN 1 ELSE 0 END AS two_unprofit_month,
  COALESCE(c.counts, MAP(CAST([] AS VARCHAR[]), CAST([] AS BIGINT[]))) AS counts
FROM wide w LEFT JOIN counted c USING (user_id)
