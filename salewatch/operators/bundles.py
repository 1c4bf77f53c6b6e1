"""Sets of items that baskets often hold together, and what each member adds to its set."""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salewatch.functions.numeric import round_ratio
from salewatch.staging import staged

_COUNT = "decimal(19,0)"


def named_baskets(lines: DataFrame, names: DataFrame) -> DataFrame:
    """``order_id, items``: the distinct item names of each basket that has any.

    ``names`` maps ``product_id`` to ``item``; unknown products and null names
    are left out.  Repeated lines are dropped before names are looked up.
    """
    known = lines.select("order_id", "product_id").distinct().join(names.where("item IS NOT NULL"), "product_id")
    return known.groupBy("order_id").agg(F.collect_set("item").alias("items"))


def frequent_sets(baskets: DataFrame, total: int, min_support: Decimal | str) -> DataFrame:
    """Every set of items that at least ``min_support`` of all ``total`` baskets hold.

    ``baskets`` has an array column ``items`` without repeats.  Returns
    ``items`` in binary order and ``baskets``, how many hold them all.  Sets
    grow from their rarest item, so the baskets of a bestseller are merged
    into counts before they travel and never meet in one task.
    """
    least = max(1, int((Decimal(str(min_support)) * total).to_integral_value(ROUND_CEILING)))
    # half a basket less, as the share is a binary fraction that may round up past the exact count
    miner = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / max(total, 1))
    found = miner.fit(baskets).freqItemsets
    return staged(found.select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets")), "frequent-sets")


def bundle_rules(frequent: DataFrame, total: int) -> DataFrame:
    """One row per set of two items or more and member: how much the others raise that member's share.

    Every part of a frequent set is frequent too, so both counts that a rule
    needs are looked up in ``frequent``.
    """
    members = frequent.where(F.size("items") > 1).select("items", "baskets", F.explode("items").alias("consequent"))
    rules = members.select(
        F.filter("items", lambda item: item != F.col("consequent")).alias("antecedent"), "consequent", "baskets"
    )
    whole = frequent.select(F.col("items").alias("antecedent"), F.col("baskets").alias("with_antecedent"))
    single = frequent.where(F.size("items") == 1).select(
        F.element_at("items", 1).alias("consequent"), F.col("baskets").alias("with_consequent")
    )
    together, others, alone = (F.col(c).cast(_COUNT) for c in ("baskets", "with_antecedent", "with_consequent"))
    return rules.join(whole, "antecedent").join(single, "consequent").select(
        F.array_join("antecedent", ",").alias("antecedent"),
        "consequent",
        "baskets",
        round_ratio(together, others, 4).alias("confidence"),
        round_ratio(together * F.lit(total).cast(_COUNT), others * alone, 4, 20).alias("lift"),
    )
