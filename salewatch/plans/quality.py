"""Checks on the raw feeds: broken rows, dangling keys, calendar text and category spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salewatch.functions.columns import clean_category
from salewatch.operators.calendar import calendar_weeks
from salewatch.plans._common import count_rows
from salewatch.sources.tables import ShopTables
from salewatch.staging import staged

# Structural checks on the order feed, in the order they are reported.
FEED_CHECKS = (
    "null_order_timestamp",
    "null_product_id",
    "unknown_product",
    "unknown_customer",
    "undelivered",
    "delivery_before_order",
    "repeated_row",
)
# Checks that make an order row impossible to attribute, in reporting order.
QUARANTINE_CHECKS = ("null_order_timestamp", "null_product_id", "unknown_product", "unknown_customer")


def _unknown(orders: DataFrame, known: DataFrame, key: str, flag: str) -> DataFrame:
    """The distinct keys of ``orders`` that ``known`` lacks: few rows, so orders can look them up without a shuffle."""
    missing = orders.select(key).distinct().join(known.select(key), key, "left_anti").where(F.col(key).isNotNull())
    return staged(missing.withColumn(flag, F.lit(True)), "unknown-keys")


def _flagged_orders(t: ShopTables) -> DataFrame:
    """Order rows with one boolean column per attribution check."""
    orders = t.shop_orders
    o = orders.join(_unknown(orders, t.products, "product_id", "__up"), "product_id", "left").join(
        _unknown(orders, t.shoppers, "customer_id", "__uc"), "customer_id", "left"
    )
    checks: dict[str, Column] = {
        "null_order_timestamp": F.col("order_timestamp").isNull(),
        "null_product_id": F.col("product_id").isNull(),
        "unknown_product": F.col("__up").isNotNull(),
        "unknown_customer": F.col("__uc").isNotNull() | F.col("customer_id").isNull(),
        "undelivered": F.col("actual_delivery_timestamp").isNull(),
        "delivery_before_order": F.coalesce(
            F.col("actual_delivery_timestamp") < F.col("order_timestamp"), F.lit(False)
        ),
    }
    return o.select(*t.shop_orders.columns, *[c.alias(f"__{k}") for k, c in checks.items()])


def validate_order_feed(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Rows of the order feed breaking each structural check (all seven checks, zeros kept)."""
    t = ShopTables.resolve(spark, tables)
    flagged = _flagged_orders(t)
    counts = flagged.agg(*[F.count_if(F.col(f"__{k}")).alias(k) for k in FEED_CHECKS[:-1]])
    distinct_rows = t.shop_orders.distinct().select(F.count(F.lit(1))).scalar()
    all_rows = t.shop_orders.select(F.count(F.lit(1))).scalar()
    counts = counts.withColumn("repeated_row", all_rows - distinct_rows)
    stacked = ", ".join(f"'{k}', `{k}`" for k in FEED_CHECKS)
    return counts.select(
        F.expr(f"stack({len(FEED_CHECKS)}, {stacked}) as (check_name, violating_rows)")
    ).select("check_name", F.col("violating_rows").cast("bigint"))


def split_invalid_orders(spark: SparkSession, tables: ShopTables | str) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reasons``); together they equal the input."""
    t = ShopTables.resolve(spark, tables)
    flagged = _flagged_orders(t)
    reasons = F.array_compact(
        F.array(*[F.when(F.col(f"__{k}"), F.lit(k)) for k in QUARANTINE_CHECKS])
    )
    marked = flagged.withColumn("reasons", reasons)
    clean = marked.where(F.size("reasons") == 0).select(*t.shop_orders.columns)
    quarantined = marked.where(F.size("reasons") > 0).select(*t.shop_orders.columns, "reasons")
    return clean, quarantined


def quarantine_invalid_orders(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Order rows that cannot be attributed, with the list of checks each breaks."""
    _, quarantined = split_invalid_orders(spark, tables)
    return quarantined.select("order_id", "customer_id", "product_id", "order_timestamp", "reasons")


# Foreign keys: (reference name, referring table, column, target table, target column).
REFERENCES = (
    ("shop_orders.customer_id", "shop_orders", "customer_id", "shoppers", "customer_id"),
    ("shop_orders.product_id", "shop_orders", "product_id", "products", "product_id"),
    ("order_lines.order_id", "order_lines", "order_id", "shop_orders", "order_id"),
    ("order_lines.product_id", "order_lines", "product_id", "products", "product_id"),
    ("order_returns.order_id", "order_returns", "order_id", "shop_orders", "order_id"),
)


def orphan_reference_counts(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """For each foreign key: non-null referring rows and those pointing at nothing."""
    t = ShopTables.resolve(spark, tables)
    parts = []
    for name, table, col, target, target_col in REFERENCES:
        # one row per key before the join, so a frequent key costs no more than a rare one
        referring = (
            t.table(table).groupBy(F.col(col).alias("__k")).agg(count_rows("__n")).where(F.col("__k").isNotNull())
        )
        keys = t.table(target).select(F.col(target_col).alias("__k")).distinct().withColumn(
            "__hit", F.lit(True)
        )
        parts.append(
            referring.join(keys, "__k", "left").agg(
                F.lit(name).alias("reference"),
                F.coalesce(F.sum("__n"), F.lit(0)).alias("rows_checked"),
                F.coalesce(F.sum(F.when(F.col("__hit").isNull(), F.col("__n"))), F.lit(0)).alias("rows_unmatched"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "reference", F.col("rows_checked").cast("bigint"), F.col("rows_unmatched").cast("bigint")
    )


def calendar_days_parsed(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Each distinct calendar text with its parsed date, week number and copy counts."""
    t = ShopTables.resolve(spark, tables)
    texts = calendar_weeks(t.calendar_days).groupBy("full_date", "calendar_date", "week_no").agg(
        count_rows("copies")
    )
    per_date = (
        texts.where(F.col("calendar_date").isNotNull())
        .groupBy("calendar_date")
        .agg(F.sum("copies").alias("date_copies"))
    )
    return texts.join(per_date, "calendar_date", "left").select(
        "full_date",
        "calendar_date",
        "week_no",
        F.col("copies").cast("bigint"),
        F.col("date_copies").cast("bigint"),
    )


# Category columns whose spellings are standardised: (table, column).
CATEGORY_COLUMNS = (
    ("shop_orders", "payment_method"),
    ("shop_orders", "delivery_partner"),
    ("order_returns", "return_reason"),
    ("shoppers", "gender"),
    ("products", "product_type"),
    ("products", "brand"),
)


def standardize_category_values(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Every raw category spelling with its trimmed, lower-cased form and row count."""
    t = ShopTables.resolve(spark, tables)
    parts = [
        t.table(table)
        .groupBy(F.col(col).alias("raw_value"))
        .agg(count_rows("rows"))
        .withColumn("source", F.lit(f"{table}.{col}"))
        for table, col in CATEGORY_COLUMNS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "source",
        "raw_value",
        clean_category("raw_value").alias("clean_value"),
        F.col("rows").cast("bigint"),
    )
