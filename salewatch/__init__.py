"""salewatch: Spark-native analytics for an online shop's sales campaign.

The library answers how a shop performs before, during and after a sale
window: customers, orders, revenue, payment methods, deliveries, products,
returns and new versus repeat buyers.  Every report is a lazy Spark
DataFrame built from built-in functions, so Catalyst prunes columns, pushes
filters into the Parquet scan and plans the shuffles.
"""

from salewatch.campaign import Campaign, DEFAULT_CAMPAIGN
from salewatch.sources.tables import ShopTables

__all__ = ["Campaign", "DEFAULT_CAMPAIGN", "ShopTables"]
