"""Jobs that write: clean tables, incremental merges, enriched facts and report runs.

Next to the modules lies one ``<job>.sql`` file per job whose final result
SQL can state; it computes the same rows in DuckDB over views named after
the tables and serves the tests as an independent check.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str:
    """The DuckDB SQL text that states what ``job`` leaves behind."""
    return resources.files(__name__).joinpath(f"{job}.sql").read_text()
