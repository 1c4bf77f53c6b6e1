"""Names of the campaign reports and the functions that build them.

Every function takes ``(spark, tables)``; period reports also accept a
``campaign``.  ``CAMPAIGN_REPORTS`` is the standard set written by a full
report run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from salewatch.plans import approx, baskets, customers, delivery, demographics, geography, products, quality, returns, sales
from salewatch.plans import forecast, loyalty, summary, uplift

Report = Callable[..., DataFrame]

# The standard campaign reports, in reading order.
CAMPAIGN_REPORTS: dict[str, Report] = {
    "customer_gender_share": demographics.customer_gender_share,
    "customer_age_distribution": demographics.customer_age_distribution,
    "customer_age_gender_pivot": demographics.customer_age_gender_pivot,
    "customers_by_pincode": demographics.customers_by_pincode,
    "order_basket_types": baskets.order_basket_types,
    "orders_by_period": sales.orders_by_period,
    "net_sales_by_period": sales.net_sales_by_period,
    "net_sales_per_day_by_period": sales.net_sales_per_day_by_period,
    "peak_hours_by_period": sales.peak_hours_by_period,
    "payment_daily_orders_pivot": sales.payment_daily_orders_pivot,
    "delivery_sla_overall": delivery.delivery_sla_overall,
    "delivery_sla_by_period": delivery.delivery_sla_by_period,
    "late_share_by_partner": delivery.late_share_by_partner,
    "delay_day_histogram": delivery.delay_day_histogram,
    "top_late_pincodes": delivery.top_late_pincodes,
    "weekly_orders": sales.weekly_orders,
    "top_products_by_period": products.top_products_by_period,
    "pareto_products": products.pareto_products,
    "top_brands_by_type": products.top_brands_by_type,
    "brand_extremes_by_type": products.brand_extremes_by_type,
    "product_rank_by_gender": products.product_rank_by_gender,
    "product_extremes_by_age": products.product_extremes_by_age,
    "return_loss_by_period": returns.return_loss_by_period,
    "return_reason_share": returns.return_reason_share,
    "top_products_by_return_reason": returns.top_products_by_return_reason,
    "top_return_reasons_by_period": returns.top_return_reasons_by_period,
    "late_returns_for_reason": returns.late_returns_for_reason,
    "top_return_pincodes_by_period": returns.top_return_pincodes_by_period,
    "return_hotspot_delivery_times": returns.return_hotspot_delivery_times,
    "new_repeat_by_period": customers.new_repeat_by_period,
    "weekly_new_repeat": customers.weekly_new_repeat,
    "top_products_by_customer_type": customers.top_products_by_customer_type,
    "new_repeat_by_age": customers.new_repeat_by_age,
}

# Further reports on the same tables.
EXTRA_REPORTS: dict[str, Report] = {
    "order_value_by_payment_method": sales.order_value_by_payment_method,
    "return_reasons_by_product_type": returns.return_reasons_by_product_type,
    "customer_spend_by_period": customers.customer_spend_by_period,
    "new_customer_retention": customers.new_customer_retention,
    "daily_orders_and_sales": sales.daily_orders_and_sales,
    "weekly_net_sales": sales.weekly_net_sales,
    "payment_share_by_period": sales.payment_share_by_period,
    "campaign_uplift": sales.campaign_uplift,
    "partner_late_rate_by_period": delivery.partner_late_rate_by_period,
    "pincode_late_rate": delivery.pincode_late_rate,
    "delivery_time_by_partner": delivery.delivery_time_by_partner,
    "hourly_orders_by_period": sales.hourly_orders_by_period,
    "order_facts": customers.order_facts,
    "customer_first_orders": customers.customer_first_orders,
    "validate_order_feed": quality.validate_order_feed,
    "quarantine_invalid_orders": quality.quarantine_invalid_orders,
    "orphan_reference_counts": quality.orphan_reference_counts,
    "calendar_days_parsed": quality.calendar_days_parsed,
    "multi_campaign_orders": sales.multi_campaign_orders,
    "sales_by_age_gender": products.sales_by_age_gender,
    "late_orders_by_partner_pincode": delivery.late_orders_by_partner_pincode,
    "repeat_purchase_gaps": customers.repeat_purchase_gaps,
    "product_type_sales_share": products.product_type_sales_share,
    "brand_sales_by_period": products.brand_sales_by_period,
    "basket_type_pairs": baskets.basket_type_pairs,
    "basket_size_distribution": baskets.basket_size_distribution,
    "return_rate_by_product_type": returns.return_rate_by_product_type,
    "return_rate_by_period": returns.return_rate_by_period,
    "return_lag_by_reason": returns.return_lag_by_reason,
    "weekly_return_rate": returns.weekly_return_rate,
    "standardize_category_values": quality.standardize_category_values,
    "approx_distinct_customers_by_period": approx.approx_distinct_customers_by_period,
    "approx_distinct_customers_by_pincode": approx.approx_distinct_customers_by_pincode,
    "approx_delay_percentiles": approx.approx_delay_percentiles,
    "approx_top_late_pincodes": approx.approx_top_late_pincodes,
    "city_region_rollup": geography.city_region_rollup,
    "campaign_findings_summary": summary.campaign_findings_summary,
    "product_bundle_rules": baskets.product_bundle_rules,
    "customer_value_scores": loyalty.customer_value_scores,
    "next_order_after_return": loyalty.next_order_after_return,
    "time_to_second_order": loyalty.time_to_second_order,
    "parcels_in_transit": delivery.parcels_in_transit,
    "trailing_return_rate": returns.trailing_return_rate,
    "campaign_uplift_range": uplift.campaign_uplift_range,
    "demand_forecast": forecast.demand_forecast,
    "regional_product_demand": geography.regional_product_demand,
}

ALL_REPORTS: dict[str, Report] = {**CAMPAIGN_REPORTS, **EXTRA_REPORTS}

# Reports whose rows come back in a defined order: report -> sort columns.
ORDERED_BY: dict[str, list[str]] = {
    "customer_gender_share": ["percentage"],
    "customer_age_distribution": ["age_group"],
    "order_basket_types": ["order_id"],
    "delay_day_histogram": ["day_delay"],
    "weekly_orders": ["week_no"],
    "return_reason_share": ["timing"],
    "weekly_new_repeat": ["week_no"],
    "weekly_net_sales": ["week_no"],
    "weekly_return_rate": ["week_no"],
}
