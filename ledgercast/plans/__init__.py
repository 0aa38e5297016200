"""Folder-level jobs: each reads the ledger tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the
defaults of the original analysis, and jobs that persist tables write them
under a fresh folder in the session's shared checkpoint folder unless an
output folder is given.
"""
