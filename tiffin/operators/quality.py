"""Data-quality reports over the whole staging table.

They only report: nothing is filtered and no load is stopped.  Each report
is a single aggregate over the table (the global ones are one pass with no
shuffle beyond the final merge of partial rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.measures import sum_where
from tiffin.operators import feed


def _missing(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == F.lit(""))


def row_count_by_load_date(stg: DataFrame) -> DataFrame:
    """Rows per load date, newest first."""
    return stg.groupBy("load_date").agg(F.count(F.lit(1)).alias("row_count")).orderBy(F.desc("load_date"))


def duplicate_order_ids(stg: DataFrame) -> DataFrame:
    """Order ids seen more than once, with all their occurrences ('' and NULL included)."""
    return (
        stg.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .filter(F.col("duplicate_count") > 1)
    )


def null_critical_fields(stg: DataFrame) -> DataFrame:
    """Rows missing order id, restaurant id, customer id (NULL or '') or order time."""
    return stg.agg(
        sum_where(_missing("order_id")).alias("null_order_id_count"),
        sum_where(_missing("restaurant_id")).alias("null_restaurant_id_count"),
        sum_where(_missing("customer_id")).alias("null_customer_id_count"),
        sum_where(F.col("order_placed_at").isNull()).alias("null_order_placed_at_count"),
    )


def numeric_ranges(stg: DataFrame) -> DataFrame:
    """Rows with negative total, subtotal or distance, and ratings outside 0-5."""
    return stg.agg(
        sum_where(F.col("total") < 0).alias("negative_total_count"),
        sum_where(F.col("bill_subtotal") < 0).alias("negative_bill_subtotal_count"),
        sum_where(F.col("distance") < 0).alias("negative_distance_count"),
        sum_where((F.col("rating") < 0) | (F.col("rating") > 5)).alias("invalid_rating_count"),
    )


def status_distribution(stg: DataFrame) -> DataFrame:
    """Rows per exact status value, largest first."""
    return stg.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count")).orderBy(F.desc("order_count"))


def delivery_distribution(stg: DataFrame) -> DataFrame:
    """Rows per exact delivery value, largest first."""
    return stg.groupBy("delivery").agg(F.count(F.lit(1)).alias("order_count")).orderBy(F.desc("order_count"))


def check_summary(stg: DataFrame) -> DataFrame:
    """All staging checks as seven (check_name, value) rows.

    One aggregate pass computes the row count and the NULL and range
    counts; the three distinct-value counts come from their own grouped
    aggregates, which reduce to a handful of rows before the final count.
    """
    base = stg.agg(
        F.count(F.lit(1)).alias("row_count"),
        (
            sum_where(_missing("order_id"))
            + sum_where(_missing("restaurant_id"))
            + sum_where(_missing("customer_id"))
            + sum_where(F.col("order_placed_at").isNull())
        ).alias("null_critical_fields"),
        (
            sum_where(F.col("total") < 0)
            + sum_where(F.col("bill_subtotal") < 0)
            + sum_where(F.col("distance") < 0)
        ).alias("negative_amounts"),
        sum_where((F.col("rating") < 0) | (F.col("rating") > 5)).alias("invalid_rating"),
    )
    names = ["row_count", "null_critical_fields", "negative_amounts", "invalid_rating"]
    pairs = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("value")) for n in names])
    rows = base.select(F.explode(pairs).alias("c")).select("c.check_name", "c.value")

    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("long").alias("value")).select(F.lit(name).alias("check_name"), "value")

    return (
        rows.unionByName(counted(duplicate_order_ids(stg), "duplicate_order_ids"))
        .unionByName(counted(stg.select("order_status").distinct(), "status_values"))
        .unionByName(counted(stg.select("delivery").distinct(), "delivery_values"))
    )


def load_report(feed_files: DataFrame, order_feed: DataFrame, stg: DataFrame, fact: DataFrame) -> DataFrame:
    """What became of every landed file: loaded or rejected, why, and how many rows arrived.

    A file is rejected if required headers are missing or any of its cells
    can't be loaded.  All counts are aggregated per file before they are
    joined.
    """
    landing = feed.current_landing(feed_files).select("feed_file_id", "path", F.col("landed_date").alias("load_date"))
    headers = feed.header_validation(feed_files, order_feed).select("feed_file_id", "data_lines", "missing_headers", "accepted")
    cells = feed.feed_parse_errors(order_feed, feed_files).groupBy("feed_file_id").agg(F.count(F.lit(1)).alias("bad_cells"))

    def arrived(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(F.col("source_file_name").alias("path"), "load_date").agg(F.count(F.lit(1)).alias(name))

    def count(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0).cast("long")).alias(name)

    return (
        landing.join(headers, "feed_file_id")
        .join(cells, "feed_file_id", "left")
        .join(arrived(stg, "staged_rows"), ["path", "load_date"], "left")
        .join(arrived(fact, "fact_rows"), ["path", "load_date"], "left")
        .select(
            "path",
            "load_date",
            "data_lines",
            F.when(F.col("accepted") & F.col("bad_cells").isNull(), "loaded").otherwise("rejected").alias("status"),
            "missing_headers",
            count("bad_cells"),
            count("staged_rows"),
            count("fact_rows"),
        )
    )
