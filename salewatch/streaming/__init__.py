"""Continuously updated counters and alerts over the order and return feeds (Structured Streaming)."""

from salewatch.streaming.changes import ChangeLog
from salewatch.streaming.counters import (
    STATE_STORE_CONF,
    folders,
    hourly_orders,
    late_by_partner,
    net_sales_by_period,
    orders_by_period,
    run_to_end,
    start_hourly_orders,
    start_late_by_partner,
    start_net_sales_by_period,
    start_orders_by_period,
)
from salewatch.streaming.feeds import read_feed
from salewatch.streaming.first_orders import FirstOrders, new_customers_by_day, start_new_customers_by_day
from salewatch.streaming.overdue import OverdueAlerts, overdue_alerts, start_overdue_alerts

__all__ = [
    "STATE_STORE_CONF",
    "ChangeLog",
    "FirstOrders",
    "OverdueAlerts",
    "folders",
    "hourly_orders",
    "late_by_partner",
    "net_sales_by_period",
    "new_customers_by_day",
    "orders_by_period",
    "overdue_alerts",
    "read_feed",
    "run_to_end",
    "start_hourly_orders",
    "start_late_by_partner",
    "start_net_sales_by_period",
    "start_new_customers_by_day",
    "start_orders_by_period",
    "start_overdue_alerts",
]
