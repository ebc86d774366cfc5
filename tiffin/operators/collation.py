"""The dimensions and marts as a database would build them that ignores letter case and trailing spaces.

Such a database joins, groups and compares text by the Unicode root collation at
secondary strength: case doesn't count, accents do.  Here only the distinct
spellings of a column are compared in this way.  Rows then take the smallest of
all equal spellings, so that all large joins and groupings stay exact ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.operators import marts
from tiffin.operators import warehouse as wh

COLLATION = "UNICODE_CI_RTRIM"


def _same(column: str | Column) -> Column:
    return F.collate(column, COLLATION)


def one_spelling(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with each value of ``column`` replaced by the smallest spelling that equals it."""
    spellings = rows.select(column).where(F.col(column).isNotNull()).distinct()
    smallest = F.min(column).over(Window.partitionBy(_same(column)))
    shown = spellings.select(F.col(column).alias("spelling"), smallest.alias("shown"))
    joined = rows.join(shown, F.col(column) == F.col("spelling"), "left")
    return joined.withColumn(column, F.col("shown")).drop("spelling", "shown")


def restaurants(stg: DataFrame) -> DataFrame:
    """restaurant_id with its largest name, subzone and city by the collation; ids have one spelling already."""
    details = wh.RESTAURANT_DETAILS
    known = stg.where(F.col("restaurant_id").isNotNull()).select("restaurant_id", *details).distinct()
    ids = Window.partitionBy("restaurant_id")
    # Equal spellings of the largest value are told apart afterwards, by their code points.
    largest = known.select("*", *(F.max(_same(c)).over(ids).alias(f"largest_{c}") for c in details))
    return largest.groupBy("restaurant_id").agg(*(F.min(F.when(_same(c) == F.col(f"largest_{c}"), F.col(c))).alias(c) for c in details))


def _orders(stg: DataFrame) -> DataFrame:
    """What the marts read of the order fact, with the restaurant's id as its key."""
    return (
        stg.where("restaurant_id IS NOT NULL AND customer_id IS NOT NULL")
        .transform(wh.derive_order_time)
        .withColumnsRenamed({"restaurant_id": "restaurant_key", "delivery": "delivery_partner", "distance": "distance_km", "total": "total_amount"})
    )


def delivery_sla(fact: DataFrame) -> DataFrame:
    """The delivery mart with modes grouped by the collation; each group shows its smallest spelling."""
    group = ["order_date", "order_hour", "delivery_partner"]
    grouped = one_spelling(fact.withColumn("written", F.col("delivery_partner")), "delivery_partner")
    written = grouped.groupBy(*group).agg(F.min("written").alias("written")).alias("w")
    mart = marts.delivery_sla(grouped).alias("m")
    matches = [F.col(f"m.{c}").eqNullSafe(F.col(f"w.{c}")) for c in group]
    return mart.join(written, matches).select("m.*", "w.written").withColumn("delivery_partner", F.col("written")).drop("written")


def builds(stg: DataFrame, collated: bool) -> dict[str, DataFrame]:
    """Both dimensions, without keys, and the four marts, built from staging rows."""
    customers = stg.where("customer_id IS NOT NULL").select("customer_id").distinct()
    if collated:
        stg = one_spelling(stg, "restaurant_id")  # no mart shows customers, so only their dimension needs their spelling
        customers = one_spelling(customers, "customer_id").distinct()
        delivered = F.when(_same("order_status") == _same(F.lit(marts.DELIVERED)), F.lit(marts.DELIVERED))
        stg = stg.withColumn("order_status", F.coalesce(delivered, "order_status"))
    dim_r, fact = restaurants(stg) if collated else wh.largest_details(stg), _orders(stg)
    return {
        "dim_restaurant": dim_r,
        "dim_customer": customers,
        "daily_orders": marts.daily_orders(fact),
        "hourly_demand": marts.hourly_demand(fact),
        "restaurant_performance": marts.restaurant_performance(fact, dim_r.withColumn("restaurant_key", F.col("restaurant_id"))),
        "delivery_sla": delivery_sla(fact) if collated else marts.delivery_sla(fact),
    }


def collation_differences(stg: DataFrame) -> DataFrame:
    """For each table, how many rows it has under exact and under collated comparison, and how many differ.

    Rows are counted with their repeats; NULLs are equal.  All columns but
    surrogate keys and created_at are compared, exactly.
    """
    exact, source = builds(stg, collated=False), builds(stg, collated=True)

    def counted(name: str) -> DataFrame:
        sides = [
            build[name].withColumns({"exact": F.lit(int(build is exact)), "source": F.lit(int(build is source))}) for build in (exact, source)
        ]
        rows = sides[0].unionByName(sides[1]).groupBy(*exact[name].columns).agg(F.sum("exact").alias("e"), F.sum("source").alias("s"))
        counts = {"exact_rows": F.col("e"), "source_rows": F.col("s")}
        counts |= {"only_exact": F.greatest(F.col("e") - F.col("s"), F.lit(0)), "only_source": F.greatest(F.col("s") - F.col("e"), F.lit(0))}
        sums = [F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(label) for label, value in counts.items()]
        return rows.agg(*sums).select(F.lit(name).alias("table_name"), *counts)

    return reduce(DataFrame.unionByName, map(counted, exact))
