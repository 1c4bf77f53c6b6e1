"""New and repeat customers, customer spend and purchase rhythm."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salewatch.campaign import DEFAULT_CAMPAIGN, Campaign
from salewatch.functions.columns import FOUR_AGE_BANDS, age_band, product_name, sale_period, whole_days
from salewatch.functions.numeric import millions, round_ratio
from salewatch.operators.calendar import calendar_weeks
from salewatch.operators.customers import first_and_later
from salewatch.operators.delivery import is_late
from salewatch.operators.gaps import consecutive_gaps
from salewatch.operators.pricing import priced_groups
from salewatch.operators.ranking import top_n_with_ties
from salewatch.operators.returns import return_counts
from salewatch.operators.shapes import unpivot_counts
from salewatch.plans._common import MONEY, count_rows, with_order_date, with_period, with_returned_flag
from salewatch.sources.tables import ShopTables

NEW = "new_customer"
REPEAT = "repeat_customer"


def new_repeat_by_period(
    spark: SparkSession, tables: ShopTables | str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Distinct new and repeat customers per period and the net sales (millions) each brought.

    Only orders of known products count, and a customer's first order is the
    earliest among those.  A customer can be new and repeat in one period.
    """
    t = ShopTables.resolve(spark, tables)
    known = t.shop_orders.join(t.products.select("product_id"), "product_id", "left_semi")
    rows = with_period(with_returned_flag(known, t.order_returns), campaign)
    groups = first_and_later(rows, "customer_id", "order_timestamp", ["timing", "product_id", "returned"])
    priced = groups.join(t.products.select("product_id", "price"), "product_id")
    kept = ~F.col("returned")
    per_customer = priced.groupBy("customer_id", "timing").agg(
        F.max(F.col("new_rows") > 0).alias("is_new"),
        F.max(F.col("later_rows") > 0).alias("is_repeat"),
        F.sum(F.when(kept & (F.col("new_rows") > 0), F.col("price") * F.col("new_rows"))).alias("new_s"),
        F.sum(F.when(kept & (F.col("later_rows") > 0), F.col("price") * F.col("later_rows"))).alias(
            "later_s"
        ),
    )
    per = per_customer.groupBy("timing").agg(
        F.count_if("is_new").alias("new_customer"),
        F.count_if("is_repeat").alias("repeat_customer"),
        F.sum("new_s").alias("new_s"),
        F.sum("later_s").alias("later_s"),
    )
    return per.select(
        "timing",
        F.col("new_customer").cast("bigint"),
        F.col("repeat_customer").cast("bigint"),
        millions("new_s").alias("new_customer_sales_millions"),
        millions("later_s").alias("repeat_customer_sales_millions"),
    )


def weekly_new_repeat(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Distinct new and repeat customers per calendar week number; empty weeks show 0.

    Only orders dated on a calendar day take part, and the first order is the
    earliest among them.
    """
    t = ShopTables.resolve(spark, tables)
    weeks = calendar_weeks(t.calendar_days)
    days = weeks.where(F.col("calendar_date").isNotNull()).select("calendar_date", "week_no").distinct()
    dated = with_order_date(t.shop_orders)
    rows = dated.join(days, dated["order_date"] == days["calendar_date"])
    groups = first_and_later(rows, "customer_id", "order_timestamp", ["week_no"])
    per = groups.groupBy("week_no").agg(
        F.count_if(F.col("new_rows") > 0).alias("new_customer"),
        F.count_if(F.col("later_rows") > 0).alias("repeat_customer"),
    )
    all_weeks = weeks.select("week_no").distinct()
    joined = all_weeks.join(per, all_weeks["week_no"].eqNullSafe(per["week_no"]), "left")
    return joined.select(
        all_weeks["week_no"],
        F.coalesce(per["new_customer"], F.lit(0)).cast("bigint").alias("new_customer"),
        F.coalesce(per["repeat_customer"], F.lit(0)).cast("bigint").alias("repeat_customer"),
    ).orderBy(F.col("week_no").asc_nulls_first())


def top_products_by_customer_type(
    spark: SparkSession,
    tables: ShopTables | str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    top: int = 2,
) -> DataFrame:
    """Top product names by order count per period and customer type (returns included)."""
    t = ShopTables.resolve(spark, tables)
    known = t.shop_orders.join(t.products.select("product_id"), "product_id", "left_semi")
    groups = first_and_later(
        with_period(known, campaign), "customer_id", "order_timestamp", ["timing", "product_id"]
    )
    per_product = groups.groupBy("timing", "product_id").agg(
        F.sum("new_rows").alias("new_rows"),
        F.sum("later_rows").alias("later_rows"),
        F.sum("untimed_rows").alias("untimed_rows"),
    )
    named = per_product.join(t.products.select("product_id", "product_type", "brand"), "product_id")
    per_name = named.groupBy("timing", product_name().alias("product_name")).agg(
        F.sum("new_rows").alias("new_rows"),
        F.sum("later_rows").alias("later_rows"),
        F.sum("untimed_rows").alias("untimed_rows"),
    )
    long = unpivot_counts(
        per_name,
        ["timing", "product_name"],
        {"new_rows": NEW, "later_rows": REPEAT, "untimed_rows": None},
        "customer_type",
        "orders",
    )
    return top_n_with_ties(long, "orders", top, by=["timing", "customer_type"]).select(
        "timing", "customer_type", "product_name", F.col("orders").cast("bigint")
    )


def new_repeat_by_age(
    spark: SparkSession, tables: ShopTables | str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Distinct new and repeat customers per period in four age bands (known customers only)."""
    t = ShopTables.resolve(spark, tables)
    groups = first_and_later(
        with_period(t.shop_orders, campaign), "customer_id", "order_timestamp", ["timing"]
    )
    aged = groups.join(t.shoppers.select("customer_id", "age"), "customer_id")
    per = aged.groupBy("timing", age_band("age", FOUR_AGE_BANDS).alias("age_group")).agg(
        F.count_if(F.col("new_rows") > 0).alias("new_customer"),
        F.count_if(F.col("later_rows") > 0).alias("repeat_customer"),
    )
    return per.select(
        "timing",
        "age_group",
        F.col("new_customer").cast("bigint"),
        F.col("repeat_customer").cast("bigint"),
    )


def customer_spend_by_period(
    spark: SparkSession, tables: ShopTables | str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Per customer and period: order rows, unreturned rows and their sales value."""
    t = ShopTables.resolve(spark, tables)
    flagged = with_period(with_returned_flag(t.shop_orders, t.order_returns), campaign)
    priced = priced_groups(
        flagged, t.products, by=["customer_id", "timing", "returned"], how="left", attributes=()
    )
    kept = ~F.col("returned")
    return priced.groupBy("customer_id", "timing").agg(
        F.sum("rows").cast("bigint").alias("orders"),
        F.sum(F.when(kept, F.col("rows")).otherwise(0)).cast("bigint").alias("net_orders"),
        F.coalesce(F.sum(F.when(kept, F.col("amount"))), F.lit(0)).cast(MONEY).alias("net_sales"),
    )


def new_customer_retention(
    spark: SparkSession, tables: ShopTables | str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Customers acquired in each period and how many of them ordered again later."""
    t = ShopTables.resolve(spark, tables)
    spans = (
        t.shop_orders.where(F.col("order_timestamp").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_timestamp").alias("first"), F.max("order_timestamp").alias("last"))
    )
    per = spans.groupBy(sale_period("first", campaign).alias("first_timing")).agg(
        count_rows("new_customers"),
        F.count_if(F.col("last") > F.col("first")).alias("retained_customers"),
    )
    return per.select(
        "first_timing",
        F.col("new_customers").cast("bigint"),
        F.col("retained_customers").cast("bigint"),
        round_ratio(F.col("retained_customers") * 100, "new_customers", 2).alias(
            "retention_percentage"
        ),
    )


def customer_first_orders(
    spark: SparkSession, tables: ShopTables | str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Per customer: first order time, its period, orders placed at that instant, and all orders.

    Built from two aggregations (per customer and instant, then per customer)
    so a bulk buyer's rows are reduced map-side instead of sorted in one task.
    """
    t = ShopTables.resolve(spark, tables)
    per_instant = (
        t.shop_orders.where(F.col("order_timestamp").isNotNull())
        .groupBy("customer_id", "order_timestamp")
        .agg(F.count_distinct("order_id").alias("n"))
    )
    per = per_instant.groupBy("customer_id").agg(
        F.min(F.struct("order_timestamp", "n")).alias("first"),
        F.sum("n").alias("total_orders"),
    )
    first_ts = F.col("first").getField("order_timestamp")
    return per.select(
        "customer_id",
        first_ts.alias("first_order_timestamp"),
        sale_period(first_ts, campaign).alias("first_timing"),
        F.col("first").getField("n").cast("bigint").alias("first_orders"),
        F.col("total_orders").cast("bigint"),
    )


def repeat_purchase_gaps(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """How many times customers waited N whole days between consecutive distinct order times."""
    t = ShopTables.resolve(spark, tables)
    gaps = consecutive_gaps(t.shop_orders, "customer_id", "order_timestamp")
    return gaps.groupBy(whole_days("previous", "order_timestamp").alias("gap_days")).agg(
        count_rows("gaps")
    ).select(F.col("gap_days").cast("bigint"), F.col("gaps").cast("bigint"))


def order_facts(
    spark: SparkSession, tables: ShopTables | str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """One enriched row per order: period, product, price, returns, delivery and customer type.

    Feed replays are identical copies, so one row per order_id is kept.  The
    customer's first order time comes from a map-side-reduced aggregate that
    is joined back; adaptive execution splits the partition of a very large
    customer if that join is skewed.
    """
    t = ShopTables.resolve(spark, tables)
    orders = t.shop_orders.dropDuplicates(["order_id"])
    firsts = t.shop_orders.groupBy("customer_id").agg(F.min("order_timestamp").alias("first"))
    catalogue = t.products.select(
        "product_id", product_name().alias("product_name"), "price"
    )
    joined = (
        orders.join(catalogue, "product_id", "left")
        .join(return_counts(t.order_returns), "order_id", "left")
        .join(firsts, "customer_id", "left")
    )
    returns_n = F.coalesce(F.col("return_count"), F.lit(0)).cast("bigint")
    ts = F.col("order_timestamp")
    customer_type = F.when(ts == F.col("first"), F.lit(NEW)).when(ts > F.col("first"), F.lit(REPEAT))
    return joined.select(
        "order_id",
        "customer_id",
        "order_timestamp",
        sale_period("order_timestamp", campaign).alias("timing"),
        "product_name",
        "price",
        returns_n.alias("return_count"),
        (returns_n > 0).alias("is_returned"),
        is_late().alias("is_late"),
        whole_days("expected_delivery_timestamp", "actual_delivery_timestamp").alias("delay_days"),
        customer_type.alias("customer_type"),
    )
