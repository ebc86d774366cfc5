"""Report and build queries over a data set folder.

Every function takes ``(spark, folder)`` and returns a DataFrame; the
folder holds the input tables described in ``tiffin.sources.tables``.
Queries over staging or the warehouse read the tables of one refresh
(``tiffin.plans.warehouse_build``), built on first use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin import schema as S
from tiffin.operators import approx, collation, feed, marts, quality, reports, staging, warehouse
from tiffin.plans.warehouse_build import DEFAULT_RUN_CLOCK, build
from tiffin.session import configure
from tiffin.sources import tables


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return tables.order_feed(spark, folder)


# Feed checks and parsers -------------------------------------------------


def feed_header_validation(spark: SparkSession, folder: str) -> DataFrame:
    return feed.header_validation(tables.feed_files(spark, folder), _feed(spark, folder))


def map_source_columns(spark: SparkSession, folder: str) -> DataFrame:
    return feed.map_source_columns(_feed(spark, folder))


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    return feed.blank_to_null(_feed(spark, folder))


def parse_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return feed.parse_amounts(_feed(spark, folder))


def parse_distance_km(spark: SparkSession, folder: str) -> DataFrame:
    return feed.parse_distance_km(_feed(spark, folder))


def parse_order_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return feed.parse_order_timestamp(_feed(spark, folder))


def conform_staging(spark: SparkSession, folder: str) -> DataFrame:
    return feed.conform_staging(_feed(spark, folder), tables.feed_files(spark, folder))


def feed_parse_errors(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_parse_errors(_feed(spark, folder), tables.feed_files(spark, folder))


def exact_duplicate_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return feed.exact_duplicate_feed_lines(_feed(spark, folder))


def reupload_diff(spark: SparkSession, folder: str) -> DataFrame:
    return feed.reupload_diff(tables.feed_files(spark, folder), _feed(spark, folder))


# Staging -----------------------------------------------------------------


def staging_table(spark: SparkSession, folder: str) -> DataFrame:
    """The whole staging table after every landed date is loaded."""
    return build(spark, folder).staging


def latest_order_versions(spark: SparkSession, folder: str) -> DataFrame:
    return staging.latest_order_versions(build(spark, folder).staging)


def conflicting_order_versions(spark: SparkSession, folder: str) -> DataFrame:
    return staging.conflicting_order_versions(build(spark, folder).staging)


def sample_orders_for_audit(spark: SparkSession, folder: str) -> DataFrame:
    return staging.sample_for_audit(build(spark, folder).staging, fraction=0.01, seed=7)


# Quality reports -----------------------------------------------------------


def dq_row_count_by_load_date(spark: SparkSession, folder: str) -> DataFrame:
    return quality.row_count_by_load_date(build(spark, folder).staging)


def dq_duplicate_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_order_ids(build(spark, folder).staging)


def dq_null_critical_fields(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_critical_fields(build(spark, folder).staging)


def dq_numeric_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return quality.numeric_ranges(build(spark, folder).staging)


def dq_status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return quality.status_distribution(build(spark, folder).staging)


def dq_delivery_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return quality.delivery_distribution(build(spark, folder).staging)


def dq_check_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_summary(build(spark, folder).staging)


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_arrival_profile(build(spark, folder).staging)


def cancellation_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cancellation_reason_summary(build(spark, folder).staging)


def staging_load_report(spark: SparkSession, folder: str) -> DataFrame:
    built = build(spark, folder)
    return quality.load_report(tables.feed_files(spark, folder), _feed(spark, folder), built.staging, built.fact)


# Warehouse -----------------------------------------------------------------


def dim_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    return build(spark, folder).dim_restaurant


def dim_restaurant_history(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.restaurant_history(build(spark, folder).staging)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return build(spark, folder).dim_customer


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    return build(spark, folder).fact


def warehouse_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    w = build(spark, folder)
    return warehouse.integrity_check(w.fact, w.dim_restaurant, w.dim_customer)


def dim_restaurant_upsert(spark: SparkSession, folder: str) -> DataFrame:
    prior = tables.restaurant_dim_prior(spark, folder)
    return warehouse.restaurant_upsert(prior, build(spark, folder).dim_restaurant, DEFAULT_RUN_CLOCK)


def dim_customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    prior = tables.customer_dim_prior(spark, folder)
    return warehouse.customer_upsert(prior, build(spark, folder).dim_customer, DEFAULT_RUN_CLOCK)


# Marts and headline metrics ---------------------------------------------


def mart_daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    return marts.daily_orders(build(spark, folder).fact)


def mart_daily_orders_collated(spark: SparkSession, folder: str) -> DataFrame:
    return marts.daily_orders_collated(build(spark, folder).fact)


def mart_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    return marts.hourly_demand(build(spark, folder).fact)


def mart_restaurant_performance(spark: SparkSession, folder: str) -> DataFrame:
    w = build(spark, folder)
    return marts.restaurant_performance(w.fact, w.dim_restaurant)


def mart_delivery_sla(spark: SparkSession, folder: str) -> DataFrame:
    return marts.delivery_sla(build(spark, folder).fact)


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return marts.kpi_summary(build(spark, folder).fact)


def kpi_peak_order_hour(spark: SparkSession, folder: str) -> DataFrame:
    return marts.peak_order_hour(build(spark, folder).fact)


def kpi_restaurant_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return marts.top_restaurants_by_revenue(mart_restaurant_performance(spark, folder), n=10)


def kpi_restaurant_branch_count(spark: SparkSession, folder: str) -> DataFrame:
    return marts.branch_count(build(spark, folder).dim_restaurant)


def collation_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of dimensions and marts that change when text is compared without case and trailing spaces."""
    return collation.collation_differences(build(spark, folder).staging)


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    w = build(spark, folder)
    return marts.reconciliation(w.fact, w.dim_restaurant)


# Reports over the fact --------------------------------------------------


def complaint_tag_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.complaint_tag_distribution(build(spark, folder).fact)


def discount_totals_daily(spark: SparkSession, folder: str) -> DataFrame:
    return reports.discount_totals_daily(build(spark, folder).fact)


def order_ready_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    w = build(spark, folder)
    return reports.order_ready_accuracy(w.fact, w.dim_restaurant)


def dish_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dish_popularity(build(spark, folder).fact)


def dishes_ordered_together(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dishes_ordered_together(build(spark, folder).fact)


def kitchen_load_peaks(spark: SparkSession, folder: str) -> DataFrame:
    built = build(spark, folder)
    return reports.kitchen_load_peaks(built.fact, built.dim_restaurant)


def weekday_hour_demand(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekday_hour_demand(build(spark, folder).fact)


def daily_status_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_status_pivot(build(spark, folder).fact)


def revenue_rollup_by_location(spark: SparkSession, folder: str) -> DataFrame:
    w = build(spark, folder)
    return reports.revenue_rollup_by_location(w.fact, w.dim_restaurant)


def restaurant_revenue_rank_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.restaurant_revenue_rank_by_city(mart_restaurant_performance(spark, folder))


def rolling_7day_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rolling_7day_revenue(build(spark, folder).fact)


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    w = build(spark, folder)
    return reports.customer_order_summary(w.fact, w.dim_customer)


def customer_order_sequence(spark: SparkSession, folder: str) -> DataFrame:
    w = build(spark, folder)
    return reports.customer_order_sequence(w.fact, w.dim_customer)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_cohort_retention(build(spark, folder).fact)


def unusual_demand_days(spark: SparkSession, folder: str) -> DataFrame:
    w = build(spark, folder)
    return reports.unusual_demand_days(w.fact, w.dim_restaurant)


def rejected_order_followup(spark: SparkSession, folder: str) -> DataFrame:
    w = build(spark, folder)
    return reports.rejected_order_followup(w.fact, w.dim_restaurant, w.dim_customer)


# Distribution summaries ---------------------------------------------------


def approx_distinct_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_customers_daily(build(spark, folder).fact)


def wait_percentiles_by_partner(spark: SparkSession, folder: str) -> DataFrame:
    return approx.wait_percentiles_by_partner(build(spark, folder).fact)


def approx_wait_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_wait_percentiles(build(spark, folder).fact)


def approx_top_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    w = build(spark, folder)
    return approx.top_restaurants(w.fact, w.dim_restaurant)


# Learned models -------------------------------------------------------------


__all__ = [n for n, f in list(globals().items()) if callable(f) and getattr(f, "__module__", None) == __name__ and not n.startswith("_")]
