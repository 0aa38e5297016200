-- One-row quality report of the raw ledger.
WITH base AS (SELECT DISTINCT * FROM ledger_entries)
SELECT (SELECT COUNT(*) FROM ledger_entries) AS rows,
       (SELECT COUNT(DISTINCT entry_id) FROM ledger_entries) AS distinct_entries,
       (SELECT COUNT(*) FROM ledger_entries) - (SELECT COUNT(DISTINCT entry_id) FROM ledger_entries) AS repeated_rows,
       COUNT(*) FILTER (WHERE user_id IS NULL) AS null_user,
       COUNT(*) FILTER (WHERE transaction_date IS NULL) AS null_date,
       COUNT(*) FILTER (WHERE amount IS NULL) AS null_amount,
       COUNT(*) FILTER (WHERE transaction_type NOT IN (SELECT type FROM entry_types)) AS unknown_type,
       COUNT(*) FILTER (WHERE mcc_group IS NOT NULL
                          AND mcc_group NOT IN (SELECT mcc_group FROM merchant_groups)) AS unmatched_mcc,
       COUNT(*) FILTER (WHERE transaction_date < DATE '2016-02-01'
                           OR transaction_date > DATE '2016-07-31') AS outside_window
FROM base
