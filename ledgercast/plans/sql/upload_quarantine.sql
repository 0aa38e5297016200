-- Non-blank uploaded lines other than line 1 that are not valid data lines (reason left open).
WITH hdr AS (
  SELECT file_name, MIN(line) AS header FROM ledger_uploads WHERE line_no = 1 GROUP BY file_name
),
names AS (
  SELECT file_name,
         list_transform(regexp_extract_all(',' || header, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                        lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END) AS cols,
         regexp_full_match(header, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*') AS ok
  FROM hdr
),
lines AS (
  SELECT u.*, n.cols, n.ok,
         CASE WHEN regexp_full_match(u.line, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*')
              THEN list_transform(regexp_extract_all(',' || u.line, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                        lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END)
         END AS vals
  FROM ledger_uploads u LEFT JOIN names n ON n.file_name = u.file_name
  WHERE u.line_no <> 1 AND u.line <> ''
),
named AS (
  SELECT *, vals[list_position(cols, 'entry_id')] AS e, vals[list_position(cols, 'user_id')] AS u,
         vals[list_position(cols, 'transaction_date')] AS d, vals[list_position(cols, 'transaction_type')] AS t,
         vals[list_position(cols, 'amount')] AS a, vals[list_position(cols, 'mcc_group')] AS m
  FROM lines
),
judged AS (
  SELECT *,
    COALESCE(ok, false) AND vals IS NOT NULL AND len(vals) = 6
    AND list_position(cols, 'entry_id') > 0 AND list_position(cols, 'user_id') > 0
    AND list_position(cols, 'transaction_date') > 0 AND list_position(cols, 'transaction_type') > 0
    AND list_position(cols, 'amount') > 0 AND list_position(cols, 'mcc_group') > 0
    AND regexp_full_match(e, '[0-9]+') AND TRY_CAST(e AS BIGINT) IS NOT NULL
    AND u <> ''
    AND regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND strftime(CAST(try_strptime(d, '%Y-%m-%d') AS DATE), '%Y-%m-%d') = d
    AND t <> ''
    AND regexp_full_match(a, '[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(a AS DECIMAL(18,2)) IS NOT NULL
    AND (m = '' OR (regexp_full_match(m, '[0-9]+') AND TRY_CAST(m AS INTEGER) IS NOT NULL)) AS valid
  FROM named
)
SELECT line_id, file_name, line_no, received_at, line
FROM judged WHERE NOT COALESCE(valid, false)
