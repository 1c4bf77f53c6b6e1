"""Campaign reports: each function takes ``(spark, tables, ...)`` and returns a lazy DataFrame.

``tables`` is either a folder holding ``<name>.parquet`` for the six shop
tables or a :class:`salewatch.sources.ShopTables`.  Next to the modules lies
one ``<report>.sql`` file per report whose result SQL can state exactly; it
computes the same rows in DuckDB over views named after the tables and is
used by the tests as an independent check.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(report: str) -> str:
    """The DuckDB SQL text that states what ``report`` returns."""
    return resources.files(__name__).joinpath(f"{report}.sql").read_text()


def has_reference_sql(report: str) -> bool:
    return resources.files(__name__).joinpath(f"{report}.sql").is_file()
