"""Readers and writers: ledger tables, CSV uploads, saved job state and forecast lines."""
