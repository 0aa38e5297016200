"""ledgercast: transaction-ledger analytics and cash-flow forecasting on Spark.

The package turns a bank's transaction ledger into per-user monthly cash-flow
features, trains regression models on them with Spark ML and forecasts what
each user will receive, spend and net in the next month.  Every operator is a
function from DataFrames to DataFrames; the folder-level jobs in
:mod:`ledgercast.plans` read Parquet tables from a folder and return results.
"""

__version__ = "0.1.0"
