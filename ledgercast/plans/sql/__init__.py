"""Reference SQL that states what some jobs return, used to test them.

Each ``<name>.sql`` is plain SQL over views named after the tables
(``ledger_entries``, ``entry_types``, ``merchant_groups``, ``ledger_uploads``),
written independently of the DataFrame code and runnable in DuckDB.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text of one job."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
