"""Who the shop's customer accounts are: gender, age and home postal code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salewatch.functions.columns import FIVE_AGE_BANDS, age_band
from salewatch.operators.shapes import pivot_fixed
from salewatch.operators.shares import share_of_total
from salewatch.plans._common import count_rows
from salewatch.sources.tables import ShopTables

GENDERS = ("Male", "Female", "Other")


def customer_gender_share(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Percent of customer accounts per gender value, largest first.

    Values are compared exactly, so spelling variants are separate groups.
    """
    t = ShopTables.resolve(spark, tables)
    counts = t.shoppers.groupBy("gender").agg(count_rows())
    return (
        share_of_total(counts, "n")
        .select("gender", "percentage")
        .orderBy(F.col("percentage").desc())
    )


def customer_age_distribution(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Accounts and their percent in five age bands, sorted by band label."""
    t = ShopTables.resolve(spark, tables)
    counts = t.shoppers.groupBy(age_band("age", FIVE_AGE_BANDS).alias("age_group")).agg(
        count_rows("customers")
    )
    return (
        share_of_total(counts, "customers")
        .select("age_group", F.col("customers").cast("bigint"), "percentage")
        .orderBy("age_group")
    )


def customer_age_gender_pivot(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Accounts per five-band age group, one column per listed gender (null when none)."""
    t = ShopTables.resolve(spark, tables)
    counts = t.shoppers.groupBy(age_band("age", FIVE_AGE_BANDS).alias("age_group"), "gender").agg(
        count_rows()
    )
    wide = pivot_fixed(counts, ["age_group"], "gender", GENDERS, "n")
    return wide.select("age_group", *[F.col(g).cast("bigint") for g in GENDERS])


def customers_by_pincode(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Accounts per home postal code, codes compared exactly."""
    t = ShopTables.resolve(spark, tables)
    return t.shoppers.groupBy("pincode").agg(count_rows("customers"))
