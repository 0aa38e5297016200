-- Frequencies of non-null values of the raw ledger's categorical columns.
SELECT 'transaction_type' AS column_name, transaction_type AS value, COUNT(*) AS count
FROM ledger_entries WHERE transaction_type IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'mcc_group', CAST(mcc_group AS VARCHAR), COUNT(*) FROM ledger_entries
WHERE mcc_group IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'dataset_transaction', dataset_transaction, COUNT(*) FROM ledger_entries
WHERE dataset_transaction IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'dataset_user', dataset_user, COUNT(*) FROM ledger_entries
WHERE dataset_user IS NOT NULL GROUP BY 2
