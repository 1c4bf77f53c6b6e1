"""Bundle rules against all subsets of small baskets that the test makes up."""

from __future__ import annotations

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import numpy as np

from salewatch.plans.baskets import product_bundle_rules
from salewatch.sources import ShopTables
from salewatch.sources.tables import SCHEMAS

#: two ids share a name, one name has a comma, and three ids have no name
PRODUCTS = [(1, "TV", "A"), (2, "TV", "A"), (3, "Bag", "B,C"), (4, "Shoe", "Ö"), (5, None, "X"), (6, "Hat", None), (7, "Pen", "D"), (8, "Cup", "E")]


def _rounded(value: Decimal) -> Decimal:
    return value.quantize(Decimal("0.0001"), ROUND_HALF_UP)


def test_rules_are_those_of_all_subsets(spark):
    rng = np.random.default_rng(2)
    lines = [(order, int(p)) for order in range(400) for p in rng.choice(9, rng.integers(1, 7), p=[0.02, 0.3, 0.1, 0.2, 0.1, 0.05, 0.03, 0.15, 0.05])]
    lines += [(999, None), (998, 77)] + lines[:50]
    frames = {
        "order_lines": spark.createDataFrame(lines, SCHEMAS["order_lines"]),
        "products": spark.createDataFrame([(*p, None) for p in PRODUCTS], SCHEMAS["products"]),
    }
    found = {(r[0], r[1]): tuple(r[2:]) for r in product_bundle_rules(spark, ShopTables(spark, frames=frames), "0.02").collect()}

    name = {i: f"{t}-{b}" for i, t, b in PRODUCTS if t and b}
    baskets = {}
    for order, product in lines:
        if product in name:
            baskets.setdefault(order, set()).add(name[product])
    held = Counter(c for items in baskets.values() for n in range(1, 7) for c in combinations(sorted(items), n))
    total, expected = len(baskets), {}
    for items, n in held.items():
        if len(items) > 1 and n * 50 >= total:
            for item in items:
                others = tuple(i for i in items if i != item)
                confidence = Decimal(n) / held[others]
                expected[",".join(others), item] = (n, _rounded(confidence), _rounded(confidence * total / held[item,]))
    assert any(len(items) > 2 and n * 50 >= total for items, n in held.items())
    assert found == expected


def test_no_baskets(spark):
    frames = {name: spark.createDataFrame([], SCHEMAS[name]) for name in ("order_lines", "products")}
    assert product_bundle_rules(spark, ShopTables(spark, frames=frames)).count() == 0
