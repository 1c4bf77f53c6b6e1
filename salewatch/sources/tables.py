"""Declared schemas of the shop tables and a lazy holder for them.

Tables are read from Parquet files named after the table inside one folder
(``<root>/<name>.parquet``).  Reading checks the file's schema against the
declaration and fails on a missing column or a type that does not match,
instead of silently reading nulls.  Only the declared columns are selected,
so Catalyst can still prune the scan down to what a report uses.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salewatch.staging import shared_folder

_ID = T.LongType()
_TS = T.TimestampNTZType()
_STR = T.StringType()
_MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shoppers": _schema(
        ("customer_id", _ID), ("gender", _STR), ("age", T.IntegerType()), ("pincode", _STR)
    ),
    "products": _schema(
        ("product_id", _ID), ("product_type", _STR), ("brand", _STR), ("price", _MONEY)
    ),
    "shop_orders": _schema(
        ("order_id", _ID),
        ("customer_id", _ID),
        ("product_id", _ID),
        ("order_timestamp", _TS),
        ("expected_delivery_timestamp", _TS),
        ("actual_delivery_timestamp", _TS),
        ("payment_method", _STR),
        ("delivery_partner", _STR),
        ("pincode", _STR),
        ("loaded_at", _TS),
    ),
    "order_lines": _schema(("order_id", _ID), ("product_id", _ID)),
    "order_returns": _schema(
        ("return_id", _ID), ("order_id", _ID), ("return_reason", _STR), ("returned_at", _TS)
    ),
    "calendar_days": _schema(("full_date", _STR)),
    "postal_areas": _schema(("pincode", _STR), ("city", _STR), ("region", _STR)),
}

# What the shop's own systems export; postal areas are a fixed lookup beside them.
TABLE_NAMES: tuple[str, ...] = tuple(name for name in SCHEMAS if name != "postal_areas")


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def check_schema(name: str, actual: T.StructType, declared: T.StructType | None = None) -> None:
    declared = declared or SCHEMAS[name]
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema, failing on a mismatch."""
    declared = SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    check_schema(name, df.schema, declared)
    return df.select(*[f.name for f in declared.fields])


class ShopTables:
    """The shop tables, read lazily from a folder or given as DataFrames.

    ``ShopTables(spark, root)`` reads ``<root>/<name>.parquet`` on first use;
    ``ShopTables(spark, frames={...})`` wraps DataFrames built elsewhere (a
    catalog, a stream snapshot or a test).  Either way each table is a lazy
    DataFrame, so nothing is scanned until a report runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        frames: dict[str, DataFrame] | None = None,
    ) -> None:
        if root is None and not frames:
            raise ValueError("give a folder of tables or a dict of DataFrames")
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def resolve(cls, spark: SparkSession, tables: "ShopTables | str") -> "ShopTables":
        """Accept either a folder path or an existing ``ShopTables``."""
        if isinstance(tables, ShopTables):
            return tables
        return cls(spark, root=str(tables))

    def replaced(self, frames: dict[str, DataFrame]) -> "ShopTables":
        """The same tables, with those in ``frames`` in place of their own."""
        return ShopTables(self.spark, self.root, {**self._frames, **frames})

    def once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """What ``build`` returns.  Several reports start from it, so :class:`SharedTables` compute it only once."""
        return build()

    def summed(self, name: str, rows: DataFrame, by: Sequence[Column | str], weight: str) -> DataFrame:
        """``rows`` for reports that only add up ``weight``.  :class:`SharedTables` sum it per ``by`` once."""
        return rows

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown table {name}")
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    @property
    def shoppers(self) -> DataFrame:
        return self.table("shoppers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def shop_orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def order_returns(self) -> DataFrame:
        return self.table("order_returns")

    @property
    def calendar_days(self) -> DataFrame:
        return self.table("calendar_days")

    @property
    def postal_areas(self) -> DataFrame:
        return self.table("postal_areas")


class SharedTables(ShopTables):
    """The same tables for a run of many reports: what several of them start from is computed and stored once."""

    def __init__(self, tables: ShopTables) -> None:
        super().__init__(tables.spark, tables.root, tables._frames)
        self._stored: dict[str, DataFrame] = {}
        self._lock = RLock()  # reports run in several threads

    def once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        with self._lock:
            if name not in self._stored:
                built, path = build(), shared_folder(self.spark, name)
                built.write.parquet(path)
                self._stored[name] = self.spark.read.schema(built.schema).parquet(path)
            return self._stored[name]

    def summed(self, name: str, rows: DataFrame, by: Sequence[Column | str], weight: str) -> DataFrame:
        return self.once(name, lambda: rows.groupBy(*by).agg(F.sum(weight).alias(weight)))
