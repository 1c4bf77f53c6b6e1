"""Which products and brands carry the net revenue."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salewatch.campaign import DEFAULT_CAMPAIGN, Campaign
from salewatch.functions.columns import FIVE_AGE_BANDS, FOUR_AGE_BANDS, age_band, product_name
from salewatch.functions.numeric import cents, millions, round_ratio
from salewatch.operators.pricing import priced_groups
from salewatch.operators.ranking import extremes, pareto_cut, top_n_with_ties
from salewatch.operators.running import dense_ranks
from salewatch.plans._common import MONEY, net_orders, net_orders_by_day, with_period
from salewatch.sources.tables import ShopTables


def _net_priced(t: ShopTables, campaign: Campaign | None, by: list[str]) -> DataFrame:
    """Net orders of known products, counted per (by..., product) with attributes and amount."""
    per_customer = "customer_id" in by
    net = net_orders(t.shop_orders, t.order_returns) if per_customer else net_orders_by_day(t)
    if campaign is not None:
        net = with_period(net, campaign)
    return priced_groups(net, t.products, by=by, how="inner", weight=None if per_customer else "orders")


def _sales_millions(priced: DataFrame, *keys) -> DataFrame:
    return priced.groupBy(*keys).agg(millions(F.sum("amount")).alias("total_sales"))


def top_products_by_period(
    spark: SparkSession,
    tables: ShopTables | str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    top: int = 3,
) -> DataFrame:
    """Top product names (type-brand) by net sales in millions per period, ties kept."""
    t = ShopTables.resolve(spark, tables)
    sales = _sales_millions(
        _net_priced(t, campaign, ["timing"]), "timing", product_name().alias("product_name")
    )
    return top_n_with_ties(sales, "total_sales", top, by=["timing"])


def pareto_products(
    spark: SparkSession, tables: ShopTables | str, share: Decimal | str = Decimal("0.7")
) -> DataFrame:
    """Best-selling product names whose running net sales stay within ``share`` of the total."""
    t = ShopTables.resolve(spark, tables)
    sales = _sales_millions(_net_priced(t, None, []), product_name().alias("product_name"))
    return pareto_cut(sales, "product_name", "total_sales", share)


def _brand_sales(t: ShopTables) -> DataFrame:
    return _sales_millions(_net_priced(t, None, []), "product_type", "brand")


def top_brands_by_type(spark: SparkSession, tables: ShopTables | str, top: int = 2) -> DataFrame:
    """Top brands by net sales within each product type, ties kept."""
    t = ShopTables.resolve(spark, tables)
    return top_n_with_ties(_brand_sales(t), "total_sales", top, by=["product_type"])


def brand_extremes_by_type(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Best- and worst-selling brand per product type on one row."""
    t = ShopTables.resolve(spark, tables)
    return extremes(
        _brand_sales(t), ["product_type"], "brand", "total_sales", "top_sold_brand", "bottom_sold_brand"
    )


def _customer_product_sales(t: ShopTables) -> DataFrame:
    """Net amount per (customer, product name): small enough to meet the shoppers table."""

    def build() -> DataFrame:
        priced = _net_priced(t, None, ["customer_id"])
        return priced.groupBy("customer_id", product_name().alias("product_name")).agg(
            F.sum("amount").alias("amount")
        )

    return t.once("net-sales-by-customer", build)


def product_rank_by_gender(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Every product name with its dense rank by net sales within each customer gender."""
    t = ShopTables.resolve(spark, tables)
    per_customer = _customer_product_sales(t)
    with_gender = per_customer.join(t.shoppers.select("customer_id", "gender"), "customer_id", "left")
    sales = with_gender.groupBy("gender", "product_name").agg(
        millions(F.sum("amount")).alias("total_sales")
    )
    ranked = dense_ranks(sales, "total_sales", by=["gender"], name="rnk")
    return ranked.select("gender", "product_name", "total_sales", F.col("rnk").cast("int"))


def product_extremes_by_age(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Highest- and lowest-selling product name and their sales in four age bands."""
    t = ShopTables.resolve(spark, tables)
    per_customer = _customer_product_sales(t)
    with_age = per_customer.join(t.shoppers.select("customer_id", "age"), "customer_id", "left")
    sales = with_age.groupBy(
        age_band("age", FOUR_AGE_BANDS).alias("age_group"), "product_name"
    ).agg(millions(F.sum("amount")).alias("total_sales"))
    return extremes(
        sales,
        ["age_group"],
        "product_name",
        "total_sales",
        "most_sold_product",
        "least_sold_product",
        "most_sold_product_sales",
        "least_sold_product_sales",
    )


def product_type_sales_share(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Net sales per product type and its percent of all net sales."""
    t = ShopTables.resolve(spark, tables)
    per_type = _net_priced(t, None, []).groupBy("product_type").agg(
        F.sum("amount").alias("total_sales")
    )
    grand = per_type.select(F.sum("total_sales")).scalar()
    return per_type.select(
        "product_type",
        F.col("total_sales").cast(MONEY),
        round_ratio(cents("total_sales") * 100, cents(grand), 2).alias("percentage"),
    )


def brand_sales_by_period(
    spark: SparkSession, tables: ShopTables | str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Net orders and net sales per brand in each period."""
    t = ShopTables.resolve(spark, tables)
    per = _net_priced(t, campaign, ["timing"]).groupBy("timing", "brand").agg(
        F.sum("rows").cast("bigint").alias("net_orders"),
        F.sum("amount").cast(MONEY).alias("total_sales"),
    )
    return per


def sales_by_age_gender(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Net orders and net sales per five-band age group and gender of the buyer."""
    t = ShopTables.resolve(spark, tables)
    per_customer = _net_priced(t, None, ["customer_id"]).groupBy("customer_id").agg(
        F.sum("rows").alias("rows"), F.sum("amount").alias("amount")
    )
    joined = per_customer.join(
        t.shoppers.select("customer_id", "gender", "age"), "customer_id", "left"
    )
    return joined.groupBy(age_band("age", FIVE_AGE_BANDS).alias("age_group"), "gender").agg(
        F.sum("rows").cast("bigint").alias("net_orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("net_sales"),
    )
