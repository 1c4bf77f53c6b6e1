"""A tiny shop whose expected report rows are worked out by hand.

All rows are made up for the tests.  Orders 1, 2, 5 and 6 sit on the edges of
the sale window, orders 3 and 4 tie as a customer's first order, order 5 is
returned twice, order 6 has an unknown product and no delivery, and order 8
belongs to an unknown customer.
"""

from __future__ import annotations

from datetime import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession

from salewatch.sources.tables import SCHEMAS, ShopTables

SHOPPERS = [
    (1, "Male", 18, "400001"),
    (2, "Female", 30, "400001"),
    (3, "Female", 45, "560001"),
    (4, "Other", 60, "560001"),
    (5, "Male", 17, "700001"),
    (6, "Male", None, "700001"),
]
PRODUCTS = [
    (10, "TV", "Alpha", D("1005000.00")),
    (11, "TV", "Beta", D("1009000.00")),
    (12, "Bag", "Alpha", D("500000.00")),
    (13, "Bag", "Gamma", D("250000.00")),
]


def _ts(text):
    return dt.fromisoformat(text) if text else None


def _order(oid, cid, pid, ts, exp, act, pay, partner, pin):
    return (oid, cid, pid, _ts(ts), _ts(exp), _ts(act), pay, partner, pin, _ts(ts))


ORDERS = [
    _order(1, 1, 10, "2024-09-08 23:59:59", "2024-09-12 12:00:00", "2024-09-12 12:00:00", "UPI", "P1", "400001"),
    _order(2, 1, 11, "2024-09-09 00:00:00", "2024-09-12 23:00:00", "2024-09-13 01:00:00", "UPI", "P1", "400001"),
    _order(3, 2, 12, "2024-09-09 10:00:00", "2024-09-12 10:00:00", "2024-09-14 09:00:00", "COD", "P2", "400001"),
    _order(4, 2, 13, "2024-09-09 10:00:00", "2024-09-12 10:00:00", "2024-09-10 11:00:00", "COD", "P2", "400001"),
    _order(5, 2, 10, "2024-09-19 23:59:59", "2024-09-22 12:00:00", "2024-09-24 12:00:00", "UPI", "P1", "560001"),
    _order(6, 3, 99, "2024-09-20 00:00:00", "2024-09-23 12:00:00", None, "UPI", "P2", "560001"),
    _order(7, 3, 13, "2024-09-21 10:00:00", "2024-09-24 12:00:00", "2024-09-23 12:00:00", "COD", "P1", "560001"),
    _order(8, 9, 12, "2024-09-22 10:00:00", "2024-09-25 12:00:00", "2024-09-25 13:00:00", "UPI", "P1", "700001"),
]
RETURNS = [
    (100, 4, "Packaging", None),
    (101, 5, "No Longer Needed", None),
    (102, 5, "Packaging", None),
]
LINES = [(1, 10), (1, 11), (1, 12), (2, 11), (6, 99)]
CALENDAR = [(f"9/{d}/2024",) for d in range(1, 29)]


def golden_tables(spark: SparkSession) -> ShopTables:
    rows = {
        "shoppers": SHOPPERS,
        "products": PRODUCTS,
        "shop_orders": ORDERS,
        "order_lines": LINES,
        "order_returns": RETURNS,
        "calendar_days": CALENDAR,
    }
    frames = {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()}
    return ShopTables(spark, frames=frames)


M = D  # readability alias for money and percent literals

# Expected rows per report; row order matters only for reports with a sort.
EXPECTED = {
    "customer_gender_share": [("Male", M("50.00")), ("Female", M("33.33")), ("Other", M("16.67"))],
    "customer_age_distribution": [
        ("18-30", 2, M("33.33")), ("41-50", 1, M("16.67")), ("51-60", 1, M("16.67")), ("60+", 2, M("33.33")),
    ],
    "customer_age_gender_pivot": [
        ("18-30", 1, 1, None), ("41-50", None, 1, None), ("51-60", None, None, 1), ("60+", 2, None, None),
    ],
    "customers_by_pincode": [("400001", 2), ("560001", 2), ("700001", 2)],
    "order_basket_types": [(1, 10, "Bag,TV"), (2, 11, "TV"), (6, 99, None)],
    "orders_by_period": [("pre", 1, 1, 1), ("during", 2, 4, 2), ("post", 3, 3, 1)],
    "net_sales_by_period": [("pre", M("1005000.00")), ("during", M("1509000.00")), ("post", M("750000.00"))],
    "net_sales_per_day_by_period": [
        ("pre", M("1.01"), M("1.01")), ("during", M("1.51"), M("1.51")), ("post", M("0.75"), M("0.25")),
    ],
    "peak_hours_by_period": [
        ("pre", 23, 1), ("during", 10, 2), ("during", 0, 1), ("during", 23, 1), ("post", 10, 2), ("post", 0, 1),
    ],
    "payment_daily_orders_pivot": [("UPI", 1, 1, 1), ("COD", None, 2, 1)],
    "delivery_sla_overall": [(M("37.5000"), M("50.0000"))],
    "delivery_sla_by_period": [
        ("pre", M("100.00"), M("0.00")), ("during", M("25.00"), M("75.00")), ("post", M("33.33"), M("33.33")),
    ],
    "late_share_by_partner": [("P1", M("75.00")), ("P2", M("25.00"))],
    "delay_day_histogram": [(0, 50), (1, 25), (2, 25)],
    "top_late_pincodes": [("400001", 2, M("50.00")), ("560001", 1, M("25.00")), ("700001", 1, M("25.00"))],
    "weekly_orders": [(35, 0), (36, 4), (37, 3), (38, 1)],
    "top_products_by_period": [
        ("pre", "TV-Alpha", M("1.01")), ("during", "TV-Beta", M("1.01")), ("during", "Bag-Alpha", M("0.50")),
        ("post", "Bag-Alpha", M("0.50")), ("post", "Bag-Gamma", M("0.25")),
    ],
    "pareto_products": [("TV-Alpha", M("1.01")), ("TV-Beta", M("1.01"))],
    "top_brands_by_type": [
        ("TV", "Alpha", M("1.01")), ("TV", "Beta", M("1.01")), ("Bag", "Alpha", M("1.00")), ("Bag", "Gamma", M("0.25")),
    ],
    "brand_extremes_by_type": [("TV", "Beta", "Beta"), ("Bag", "Alpha", "Gamma")],
    "product_rank_by_gender": [
        ("Male", "TV-Alpha", M("1.01"), 1), ("Male", "TV-Beta", M("1.01"), 1), ("Female", "Bag-Alpha", M("0.50"), 1),
        ("Female", "Bag-Gamma", M("0.25"), 2), (None, "Bag-Alpha", M("0.50"), 1),
    ],
    "product_extremes_by_age": [
        ("18-30", "TV-Beta", "Bag-Alpha", M("1.01"), M("0.50")),
        ("31-45", "Bag-Gamma", "Bag-Gamma", M("0.25"), M("0.25")),
        ("55+", "Bag-Alpha", "Bag-Alpha", M("0.50"), M("0.50")),
    ],
    "return_loss_by_period": [
        ("pre", M("0.00"), M("1.01"), M("0.00")), ("during", M("2.26"), M("3.77"), M("59.96")),
        ("post", M("0.00"), M("0.75"), M("0.00")),
    ],
    "return_reason_share": [("during", "Packaging", M("66.67")), ("during", "No Longer Needed", M("33.33"))],
    "top_products_by_return_reason": [
        ("Packaging", "Bag-Gamma", 1), ("Packaging", "TV-Alpha", 1), ("No Longer Needed", "TV-Alpha", 1),
    ],
    "top_return_reasons_by_period": [("during", "Packaging", 2), ("during", "No Longer Needed", 1)],
    "late_returns_for_reason": [("during", 1, 1, M("100.0000"))],
    "top_return_pincodes_by_period": [("during", "560001", 2), ("during", "400001", 1)],
    "return_hotspot_delivery_times": [("during", "560001", 4, 2), ("during", "400001", 1, -1)],
    "new_repeat_by_period": [
        ("pre", 1, 0, M("1.01"), None), ("during", 1, 2, M("0.50"), M("1.01")), ("post", 2, 0, M("0.75"), None),
    ],
    "weekly_new_repeat": [(35, 0, 0), (36, 2, 1), (37, 1, 2), (38, 1, 0)],
    "top_products_by_customer_type": [
        ("pre", "new_customer", "TV-Alpha", 1), ("during", "new_customer", "Bag-Alpha", 1),
        ("during", "new_customer", "Bag-Gamma", 1), ("during", "repeat_customer", "TV-Alpha", 1),
        ("during", "repeat_customer", "TV-Beta", 1), ("post", "new_customer", "Bag-Alpha", 1),
        ("post", "new_customer", "Bag-Gamma", 1),
    ],
    "new_repeat_by_age": [("pre", "18-30", 1, 0), ("during", "18-30", 1, 2), ("post", "31-45", 1, 1)],
}
