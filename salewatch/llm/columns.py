"""Names for helper columns beside those that a caller's table has."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores at its end as make it differ from every column of ``df``."""
    taken = {column.lower() for column in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found
