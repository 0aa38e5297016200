-- Raw ledger columns holding exactly one value (null counts as a value) in every row.
WITH c AS (
  SELECT 'entry_id' AS column_name, COUNT(DISTINCT entry_id) AS d, COUNT(*) - COUNT(entry_id) AS nn,
         COUNT(*) AS n, CAST(MIN(entry_id) AS VARCHAR) AS v FROM ledger_entries
  UNION ALL SELECT 'user_id', COUNT(DISTINCT user_id), COUNT(*) - COUNT(user_id), COUNT(*), MIN(user_id) FROM ledger_entries
  UNION ALL SELECT 'transaction_date', COUNT(DISTINCT transaction_date), COUNT(*) - COUNT(transaction_date), COUNT(*), CAST(MIN(transaction_date) AS VARCHAR) FROM ledger_entries
  UNION ALL SELECT 'transaction_type', COUNT(DISTINCT transaction_type), COUNT(*) - COUNT(transaction_type), COUNT(*), MIN(transaction_type) FROM ledger_entries
  UNION ALL SELECT 'amount', COUNT(DISTINCT amount), COUNT(*) - COUNT(amount), COUNT(*), CAST(MIN(amount) AS VARCHAR) FROM ledger_entries
  UNION ALL SELECT 'mcc_group', COUNT(DISTINCT mcc_group), COUNT(*) - COUNT(mcc_group), COUNT(*), CAST(MIN(mcc_group) AS VARCHAR) FROM ledger_entries
  UNION ALL SELECT 'dataset_transaction', COUNT(DISTINCT dataset_transaction), COUNT(*) - COUNT(dataset_transaction), COUNT(*), MIN(dataset_transaction) FROM ledger_entries
  UNION ALL SELECT 'dataset_user', COUNT(DISTINCT dataset_user), COUNT(*) - COUNT(dataset_user), COUNT(*), MIN(dataset_user) FROM ledger_entries
  UNION ALL SELECT 'ingested_at', COUNT(DISTINCT ingested_at), COUNT(*) - COUNT(ingested_at), COUNT(*), CAST(MIN(ingested_at) AS VARCHAR) FROM ledger_entries
)
SELECT column_name, CASE WHEN nn = 0 THEN v END AS value
FROM c WHERE n = 0 OR nn = n OR (nn = 0 AND d = 1)
