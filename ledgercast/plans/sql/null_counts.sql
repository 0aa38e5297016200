-- Null cells per column of the raw ledger.
SELECT 'entry_id' AS column_name, COUNT(*) - COUNT(entry_id) AS nulls FROM ledger_entries
UNION ALL SELECT 'user_id', COUNT(*) - COUNT(user_id) FROM ledger_entries
UNION ALL SELECT 'transaction_date', COUNT(*) - COUNT(transaction_date) FROM ledger_entries
UNION ALL SELECT 'transaction_type', COUNT(*) - COUNT(transaction_type) FROM ledger_entries
UNION ALL SELECT 'amount', COUNT(*) - COUNT(amount) FROM ledger_entries
UNION ALL SELECT 'mcc_group', COUNT(*) - COUNT(mcc_group) FROM ledger_entries
UNION ALL SELECT 'dataset_transaction', COUNT(*) - COUNT(dataset_transaction) FROM ledger_entries
UNION ALL SELECT 'dataset_user', COUNT(*) - COUNT(dataset_user) FROM ledger_entries
UNION ALL SELECT 'ingested_at', COUNT(*) - COUNT(ingested_at) FROM ledger_entries
