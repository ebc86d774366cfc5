"""The four marts and the headline metrics over the order fact.

All are grouped aggregates over the fact table (partial aggregation on the
map side, one shuffle of partial rows).  Averages are truncated at six
places and rates rounded half up, exactly, in decimal arithmetic; revenue
includes every status, as the marts have always reported it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.measures import count_where, money_sum, percent, truncated_avg

WAIT_THRESHOLD_MINUTES = 10
DELIVERED = "Delivered"


def _delivered_exact() -> Column:
    return F.col("order_status") == F.lit(DELIVERED)


def _delivered_collated() -> Column:
    """Equal to 'Delivered' ignoring letter case and trailing spaces."""
    return F.rtrim(F.lower(F.col("order_status"))) == F.lit(DELIVERED.lower())


def _daily(fact: DataFrame, delivered: Column) -> DataFrame:
    return fact.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("total_amount").alias("total_revenue"),
        truncated_avg("total_amount").alias("avg_order_value"),
        truncated_avg("distance_km").alias("avg_distance_km"),
        truncated_avg("kpt_duration_minutes").alias("avg_kpt_minutes"),
        truncated_avg("rider_wait_time_minutes").alias("avg_rider_wait_minutes"),
        count_where(delivered).alias("delivered_orders"),
        count_where(F.col("order_status").isNotNull() & ~delivered).alias("non_delivered_orders"),
    )


def daily_orders(fact: DataFrame) -> DataFrame:
    """Per order date: orders, revenue, service times, delivered and other orders."""
    return _daily(fact, _delivered_exact())


def daily_orders_collated(fact: DataFrame) -> DataFrame:
    """As ``daily_orders``, with status compared ignoring case and trailing spaces."""
    return _daily(fact, _delivered_collated())


def hourly_demand(fact: DataFrame) -> DataFrame:
    """Per hour of day, pooled over all dates."""
    return fact.groupBy("order_hour").agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("total_amount").alias("total_revenue"),
        truncated_avg("total_amount").alias("avg_order_value"),
        truncated_avg("kpt_duration_minutes").alias("avg_kpt_minutes"),
        truncated_avg("rider_wait_time_minutes").alias("avg_rider_wait_minutes"),
    )


def restaurant_performance(fact: DataFrame, dim_r: DataFrame) -> DataFrame:
    """Per restaurant with orders: its dimension attributes and order measures.

    Aggregates by restaurant key first (map-side combine, so a restaurant
    holding a large share of orders is cheap), then joins the one-row-per-
    restaurant result to the dimension.
    """
    per_key = fact.groupBy("restaurant_key").agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("total_amount").alias("total_revenue"),
        truncated_avg("total_amount").alias("avg_order_value"),
        truncated_avg("rating").alias("avg_rating"),
        truncated_avg("kpt_duration_minutes").alias("avg_kpt_minutes"),
        truncated_avg("rider_wait_time_minutes").alias("avg_rider_wait_minutes"),
    )
    return per_key.join(dim_r, "restaurant_key").select(
        "restaurant_id",
        "restaurant_name",
        "subzone",
        "city",
        "total_orders",
        "total_revenue",
        "avg_order_value",
        "avg_rating",
        "avg_kpt_minutes",
        "avg_rider_wait_minutes",
    )


def delivery_sla(fact: DataFrame, wait_threshold: int = WAIT_THRESHOLD_MINUTES) -> DataFrame:
    """Per date, hour and delivery partner, with the share of long rider waits."""
    high = F.col("rider_wait_time_minutes") > F.lit(wait_threshold)
    return (
        fact.groupBy("order_date", "order_hour", "delivery_partner")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            truncated_avg("distance_km").alias("avg_distance_km"),
            truncated_avg("kpt_duration_minutes").alias("avg_kpt_minutes"),
            truncated_avg("rider_wait_time_minutes").alias("avg_rider_wait_minutes"),
            count_where(high).alias("high_rider_wait_orders"),
        )
        .withColumn("high_rider_wait_rate_pct", percent(F.col("high_rider_wait_orders"), F.col("total_orders")))
    )


def kpi_summary(fact: DataFrame, wait_threshold: int = WAIT_THRESHOLD_MINUTES) -> DataFrame:
    """One row of headline figures computed from the fact rows themselves."""
    high = F.col("rider_wait_time_minutes") > F.lit(wait_threshold)
    return fact.agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("total_amount").alias("total_revenue"),
        truncated_avg("total_amount").alias("avg_order_value"),
        truncated_avg("rider_wait_time_minutes").alias("avg_rider_wait_minutes"),
        F.count_if(high).alias("_high"),
    ).select(
        "total_orders",
        "total_revenue",
        "avg_order_value",
        "avg_rider_wait_minutes",
        percent(F.col("_high"), F.col("total_orders")).alias("high_rider_wait_rate_pct"),
    )


def peak_order_hour(fact: DataFrame) -> DataFrame:
    """The busiest non-NULL hour; the earliest hour wins a tie.  At most 24 rows are ranked."""
    per_hour = fact.filter(F.col("order_hour").isNotNull()).groupBy("order_hour").agg(
        F.count(F.lit(1)).alias("total_orders")
    )
    return per_hour.orderBy(F.desc("total_orders"), F.asc("order_hour")).limit(1)


def top_restaurants_by_revenue(performance: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-revenue restaurants with their rank (a top-k report)."""
    order = [F.desc_nulls_last("total_revenue"), F.asc("restaurant_id")]
    top = performance.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("revenue_rank"),
        "restaurant_id",
        "restaurant_name",
        "subzone",
        "city",
        "total_orders",
        "total_revenue",
    )


def branch_count(dim_r: DataFrame) -> DataFrame:
    """Distinct restaurant ids per exact restaurant name (NULL names form a row)."""
    return dim_r.groupBy("restaurant_name").agg(F.count_distinct("restaurant_id").alias("branch_count"))


def reconciliation(fact: DataFrame, dim_r: DataFrame) -> DataFrame:
    """Orders and revenue of the fact table and of each mart, side by side."""

    def totals(df: DataFrame, source: str, revenue: bool = True) -> DataFrame:
        rev = money_sum("total_revenue") if revenue else F.lit(None).cast("decimal(22,2)")
        return df.agg(F.sum("total_orders").cast("long").alias("total_orders"), rev.alias("total_revenue")).select(
            F.lit(source).alias("source"), "total_orders", "total_revenue"
        )

    fact_row = fact.agg(
        F.count(F.lit(1)).alias("total_orders"), money_sum("total_amount").alias("total_revenue")
    ).select(F.lit("fact").alias("source"), "total_orders", "total_revenue")
    return (
        fact_row.unionByName(totals(daily_orders(fact), "daily_orders"))
        .unionByName(totals(hourly_demand(fact), "hourly_demand"))
        .unionByName(totals(restaurant_performance(fact, dim_r), "restaurant_performance"))
        .unionByName(totals(delivery_sla(fact), "delivery_sla", revenue=False))
    )
