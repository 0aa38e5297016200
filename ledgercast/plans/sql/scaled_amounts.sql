-- Each entry's amount standardized with the mean and population deviation.
WITH base AS (SELECT DISTINCT entry_id, amount FROM ledger_entries),
s AS (SELECT AVG(CAST(amount AS DOUBLE)) AS mu, STDDEV_POP(CAST(amount AS DOUBLE)) AS sd FROM base)
SELECT entry_id,
       CASE WHEN amount IS NULL THEN NULL
            WHEN sd = 0 THEN 0.0
            ELSE (CAST(amount AS DOUBLE) - mu) / sd END AS amount_z
FROM base, s
