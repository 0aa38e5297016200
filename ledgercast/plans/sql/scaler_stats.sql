-- Mean and population standard deviation of all amounts, each entry once.
WITH base AS (SELECT DISTINCT entry_id, amount FROM ledger_entries)
SELECT 'amount' AS column_name, COUNT(amount) AS n,
       AVG(CAST(amount AS DOUBLE)) AS mean, STDDEV_POP(CAST(amount AS DOUBLE)) AS std
FROM base
