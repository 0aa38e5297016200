-- Net features as of June 2016: Feb..Jun net flows, July net as target, and counts of
-- the user's rows of any direction per category in Feb..Jun.
WITH base AS (SELECT DISTINCT * FROM ledger_entries),
labelled AS (
  SELECT b.user_id, CAST(date_trunc('month', b.transaction_date) AS DATE) AS period,
         CASE e.direction WHEN 'In' THEN COALESCE(b.amount, 0)
                          WHEN 'Out' THEN -COALESCE(b.amount, 0) ELSE 0 END AS signed,
         e.explanation AS type_label, e.agent, COALESCE(m.explanation, 'non-card') AS mcc_label
  FROM base b
  LEFT JOIN entry_types e ON b.transaction_type = e.type
  LEFT JOIN merchant_groups m ON b.mcc_group = m.mcc_group
  WHERE b.user_id IS NOT NULL
),
roster AS (SELECT DISTINCT user_id FROM labelled),
wide AS (
  SELECT r.user_id,
    COALESCE(SUM(l.signed) FILTER (WHERE l.period = DATE '2016-02-01'), 0) AS d1,
    COALESCE(SUM(l.signed) FILTER (WHERE l.period = DATE '2016-03-01'), 0) AS d2,
    COALESCE(SUM(l.signed) FILTER (WHERE l.period = DATE '2016-04-01'), 0) AS d3,
    COALESCE(SUM(l.signed) FILTER (WHERE l.period = DATE '2016-05-01'), 0) AS d4,
    COALESCE(SUM(l.signed) FILTER (WHERE l.period = DATE '2016-06-01'), 0) AS d5,
    COALESCE(SUM(l.signed) FILTER (WHERE l.period = DATE '2016-07-01'), 0) AS tgt
  FROM roster r LEFT JOIN labelled l ON l.user_id = r.user_id
  GROUP BY r.user_id
),
keyed AS (
  SELECT user_id, 'type=' || type_label AS k FROM labelled
  WHERE period BETWEEN DATE '2016-02-01' AND DATE '2016-06-01' AND type_label IS NOT NULL
  UNION ALL
  SELECT user_id, 'agent=' || agent FROM labelled
  WHERE period BETWEEN DATE '2016-02-01' AND DATE '2016-06-01' AND agent IS NOT NULL
  UNION ALL
  SELECT user_id, 'mcc=' || mcc_label FROM labelled
  WHERE period BETWEEN DATE '2016-02-01' AND DATE '2016-06-01'
),
counted AS (
  SELECT user_id, map_from_entries(list(struct_pack(k := k, v := n))) AS counts
  FROM (SELECT user_id, k, COUNT(*) AS n FROM keyed GROUP BY user_id, k) GROUP BY user_id
)
SELECT w.user_id, CAST(d1 AS DOUBLE) AS d1, CAST(d2 AS DOUBLE) AS d2, CAST(d3 AS DOUBLE) AS d3,
       CAST(d4 AS DOUBLE) AS d4, CAST(d5 AS DOUBLE) AS d5, CAST(tgt AS DOUBLE) AS target,
       COALESCE(c.counts, MAP(CAST([] AS VARCHAR[]), CAST([] AS BIGINT[]))) AS counts
FROM wide w LEFT JOIN counted c USING (user_id)
