-- Non-null merchant codes absent from merchant_groups.
WITH base AS (SELECT DISTINCT * FROM ledger_entries)
SELECT mcc_group, COUNT(*) AS rows, COUNT(DISTINCT user_id) AS users
FROM base
WHERE mcc_group IS NOT NULL AND mcc_group NOT IN (SELECT mcc_group FROM merchant_groups)
GROUP BY mcc_group
