"""Structured Streaming jobs: upload ingest, ledger copy removal and live monthly cash flow.

Each job is a checkpointed streaming query; restarting it from the same
checkpoint folder resumes from the saved progress.  Sinks are exactly once:
either Spark's file sink (with its commit log) or ``foreachBatch`` writes
into one folder per batch id, which a replayed batch overwrites.
"""
