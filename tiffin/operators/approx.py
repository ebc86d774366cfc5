"""Distribution summaries: distinct counts, percentiles and heavy hitters.

The approximate ones use Spark's mergeable sketches (HyperLogLog++ for
distinct counts, the Greenwald-Khanna quantile summary for percentiles),
which aggregate map-side, so their cost is one pass with a small shuffle of
sketches whatever the skew.  The exact percentiles count rows per distinct
wait value first, so their windows run over value counts, not over orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERCENTILES = (50, 90, 99)


def approx_distinct_customers_daily(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per order date, with the exact row count.

    Customer keys and ids are one-to-one, so the keys are counted without a
    join to the customer dimension.
    """
    return fact.groupBy("order_date").agg(
        F.approx_count_distinct("customer_key", rsd=rsd).cast("double").alias("approx_customers"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def wait_percentiles_by_partner(fact: DataFrame) -> DataFrame:
    """Exact p50, p90 and p99 of rider wait per delivery partner.

    The q-th percentile is the smallest wait v with at least q% of the
    group's waits at or below v, compared in integers (100 x rank >= q x n).
    Rows are first counted per (partner, wait value); the cumulative counts
    then run over that table, whose size is bounded by the distinct wait
    values, so a partner holding most orders is no harder than any other.
    """
    values = (
        fact.filter(F.col("rider_wait_time_minutes").isNotNull())
        .groupBy("delivery_partner", "rider_wait_time_minutes")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    by_value = Window.partitionBy("delivery_partner").orderBy("rider_wait_time_minutes")
    cum = values.select(
        "delivery_partner",
        "rider_wait_time_minutes",
        F.sum("_n").over(by_value.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("_n").over(Window.partitionBy("delivery_partner")).alias("_total"),
    )
    aggs = [F.first("_total").alias("wait_count")]
    for q in PERCENTILES:
        aggs.append(
            F.min(F.when(F.col("_cum") * 100 >= F.col("_total") * q, F.col("rider_wait_time_minutes")))
            .cast("decimal(10,2)")
            .alias(f"p{q}")
        )
    return cum.groupBy("delivery_partner").agg(*aggs).select(
        "delivery_partner", F.col("wait_count").cast("long"), "p50", "p90", "p99"
    )


def approx_wait_percentiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of rider wait per date and partner (rank error <= n / accuracy)."""
    wait = F.col("rider_wait_time_minutes").cast("double")
    q = F.percentile_approx(wait, [0.5, 0.9, 0.99], accuracy)
    return (
        fact.filter(F.col("rider_wait_time_minutes").isNotNull())
        .groupBy("order_date", "delivery_partner")
        .agg(F.count(F.lit(1)).alias("wait_count"), q.alias("_q"))
        .select(
            "order_date",
            "delivery_partner",
            "wait_count",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def top_restaurants(fact: DataFrame, dim_r: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Restaurants with at least ``min_share`` of all fact rows, with their order counts.

    One pass: per-restaurant counts are combined map-side (one partial row
    per restaurant per task), so a restaurant with a tenth of all orders
    costs nothing extra.  The grand total is the sum of those counts, one row
    that is joined to them, and the threshold test is exact.
    """
    per_key = fact.groupBy("restaurant_key").agg(F.count(F.lit(1)).alias("_n"))
    total = per_key.agg(F.sum("_n").alias("_total"))
    heavy = per_key.join(F.broadcast(total), F.col("_n") >= F.lit(min_share) * F.col("_total"))
    return heavy.join(dim_r.select("restaurant_key", "restaurant_id"), "restaurant_key").select(
        "restaurant_id", F.col("_n").cast("double").alias("approx_orders")
    )
