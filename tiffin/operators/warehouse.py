"""Star-schema build: restaurant and customer dimensions, the order fact,
surrogate keys, integrity checks and key-preserving dimension merges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin import schema as S

_ROW_INDEX_BITS = 33
_KEY_BUCKETS = 1 << 14

RESTAURANT_DETAILS = ["restaurant_name", "subzone", "city"]


def _clock(clock: dt.datetime) -> Column:
    return F.lit(clock).cast(T.TimestampNTZType())


def dense_keys(df: DataFrame, order_cols: list[str], key: str, start: Column | int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` in the order of ``order_cols``.

    A distributed row numbering: rows are range-partitioned on the sort
    key, sorted within each partition and tagged with their partition and
    position; the tagged rows are checkpointed (the range boundaries come
    from sampling, so every later read must see the same partitions).  Per
    partition counts then give each partition its offset.  The offsets table
    has one row per partition, so broadcasting it is bounded by the
    partition count; no step puts all rows in one task.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id().cast("long"))
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    from tiffin.session import checkpoint_root

    checkpoint_root(spark)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    start_col = start if isinstance(start, Column) else F.lit(start)
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), _ROW_INDEX_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(key, (start_col + F.col("_off") + local).cast("long"))
        .drop("_pid", "_mid", "_off")
    )


def row_keys(df: DataFrame, key: str) -> DataFrame:
    """A unique bigint per row that depends on the rows alone, without a global sort.

    Rows fall into a fixed number of buckets by a hash of their content, so
    repeated keys do not pile into one task and session settings do not
    matter.  Buckets are counted before any row is shuffled; the counts give
    each bucket its offset (one row per bucket, a bounded broadcast).  Within
    a bucket rows are numbered in the order of a second hash; equal rows are
    interchangeable.
    """
    cols = df.columns
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(*cols), F.lit(_KEY_BUCKETS)))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed.groupBy("_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    )
    order = Window.partitionBy("_bucket").orderBy(F.xxhash64(F.lit(key), *cols), *cols)
    return (
        bucketed.withColumn("_i", F.row_number().over(order))
        .join(F.broadcast(offsets), "_bucket")
        .withColumn(key, (F.col("_off") + F.col("_i")).cast("long"))
        .drop("_bucket", "_i", "_off")
    )


def _largest_by(rows: DataFrame, *keys: str) -> DataFrame:
    """The largest name, subzone and city of every non-NULL restaurant id, by ``keys``.

    Spark sorts all rows to find the largest text of each group, but not to count
    them.  So equal details are counted together first, which leaves few rows to
    shuffle and sort.  (Without the use of the count, Spark would leave that step out.)
    """
    known = rows.filter(F.col("restaurant_id").isNotNull())
    different = known.groupBy(*keys, *RESTAURANT_DETAILS).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 0")
    return different.groupBy(*keys).agg(*[F.max(c).alias(c) for c in RESTAURANT_DETAILS])


def restaurant_days(stg: DataFrame) -> DataFrame:
    """The largest name, subzone and city of every non-NULL restaurant id on each load date."""
    return _largest_by(stg, "restaurant_id", "load_date")


def largest_details(rows: DataFrame) -> DataFrame:
    """One row per non-NULL restaurant id with the largest name, subzone and city.

    Each attribute is its own maximum, so a row may combine values that
    never appeared together; the aggregate combines map-side, so a hot
    restaurant costs few partial rows per task.
    """
    return _largest_by(rows, "restaurant_id")


def dim_restaurant(stg: DataFrame, clock: dt.datetime) -> DataFrame:
    """The restaurants of ``stg`` with their largest details, keyed in the order of their ids."""
    keyed = dense_keys(largest_details(stg), ["restaurant_id"], "restaurant_key")
    return keyed.select("restaurant_key", "restaurant_id", *RESTAURANT_DETAILS, _clock(clock).alias("created_at"))


def restaurant_history(stg: DataFrame) -> DataFrame:
    """The periods in which a restaurant kept its name, subzone and city.

    The details of a load date are chosen as in the dimension.  A period lasts
    until the next one begins; dates without rows don't end it.
    """
    daily = restaurant_days(stg).withColumn("details", F.struct(*RESTAURANT_DETAILS))
    dates = Window.partitionBy("restaurant_id").orderBy("load_date")
    return (
        daily.withColumn("same", F.col("details").eqNullSafe(F.lag("details").over(dates)))
        .filter("not same")
        .select(
            "restaurant_id",
            F.row_number().over(dates).alias("version"),
            *RESTAURANT_DETAILS,
            F.col("load_date").alias("valid_from"),
            F.lead("load_date").over(dates).alias("valid_to"),
        )
    )


def dim_customer(stg: DataFrame, clock: dt.datetime) -> DataFrame:
    """One row per distinct non-NULL customer id, ``''`` included."""
    ids = stg.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    keyed = dense_keys(ids, ["customer_id"], "customer_key")
    return keyed.select("customer_key", "customer_id", _clock(clock).alias("created_at"))


def derive_order_time(df: DataFrame) -> DataFrame:
    """Adds ``order_date`` and ``order_hour`` (0-23) of ``order_placed_at``."""
    return df.withColumn("order_date", F.to_date("order_placed_at")).withColumn(
        "order_hour", F.hour("order_placed_at").cast("int")
    )


def fact_orders(stg: DataFrame, dim_r: DataFrame, dim_c: DataFrame, clock: dt.datetime) -> DataFrame:
    """Every staging row with both ids, natural ids swapped for dimension keys.

    No status filter and no deduplication.  Rows get their keys before the joins,
    as numbering counts them first and would otherwise run the joins twice.
    The restaurant dimension is small and is broadcast by Spark's size check;
    the customer dimension may be large, and its join relies on adaptive skew
    handling for hot ids such as ``''``.
    """
    renamed = {"delivery": "delivery_partner", "distance": "distance_km", "total": "total_amount"}
    derived = {"order_key", "restaurant_key", "customer_key", "order_date", "order_hour", "loaded_at", *renamed.values()}
    copied = [name for name in S.FACT_COLUMNS if name not in derived]
    rows = stg.where("restaurant_id IS NOT NULL AND customer_id IS NOT NULL").select(
        "restaurant_id", "customer_id", *copied, *(F.col(old).alias(new) for old, new in renamed.items())
    )
    return (
        row_keys(rows, "order_key")
        .join(dim_r.select("restaurant_id", "restaurant_key"), "restaurant_id")
        .join(dim_c.select("customer_id", "customer_key"), "customer_id")
        .transform(derive_order_time)
        .withColumn("loaded_at", _clock(clock))
        .select(*S.FACT_COLUMNS)
    )


def integrity_check(fact: DataFrame, dim_r: DataFrame, dim_c: DataFrame) -> DataFrame:
    """Ten constraint rows with the number of rows breaking each.

    Primary keys count rows whose key is NULL or shared; not-null checks
    count NULLs, all of a table in one pass; foreign keys count fact rows
    without a dimension row, after counting the fact by key.
    """
    def pk(df: DataFrame, table: str, key: str) -> DataFrame:
        shared = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col(key).isNull() | (F.col("n") > 1))
        return total(shared, f"pk_{table}")

    def total(counts: DataFrame, name: str) -> DataFrame:
        violations = F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")
        return counts.agg(violations).select(F.lit(name).alias("constraint_name"), "violations")

    def nulls(df: DataFrame, table: str, *columns: str) -> DataFrame:
        counts = [
            F.struct(
                F.lit(f"nn_{table}_{name}").alias("constraint_name"),
                F.count_if(F.col(name).isNull()).cast("long").alias("violations"),
            )
            for name in columns
        ]
        return df.agg(F.array(*counts).alias("checks")).select(F.inline("checks"))

    def fk(key: str, dim: DataFrame, name: str) -> DataFrame:
        used = fact.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        return total(used.join(dim.select(key), key, "left_anti"), f"fk_fact_orders_{name}")

    return (
        pk(dim_r, "dim_restaurant", "restaurant_key")
        .unionByName(pk(dim_c, "dim_customer", "customer_key"))
        .unionByName(pk(fact, "fact_orders", "order_key"))
        .unionByName(nulls(dim_r, "dim_restaurant", "restaurant_id"))
        .unionByName(nulls(dim_c, "dim_customer", "customer_id"))
        .unionByName(nulls(fact, "fact_orders", "order_id", "restaurant_key", "customer_key"))
        .unionByName(fk("restaurant_key", dim_r, "restaurant"))
        .unionByName(fk("customer_key", dim_c, "customer"))
    )


def _next_key(prior: DataFrame, key: str) -> int:
    """One past the largest key of the previous build (a single scalar)."""
    top = prior.agg(F.max(key)).first()[0]
    return 1 + (top or 0)


def restaurant_upsert(prior: DataFrame, new: DataFrame, clock: dt.datetime) -> DataFrame:
    """Merge a rebuilt restaurant dimension into the previous one, keeping keys.

    Ids in both keep their key and ``created_at`` and take the new
    attributes; ids only in the previous build stay as they are; new ids get
    keys after the previous maximum, in code-point order of the id.
    """
    p = prior.select("restaurant_key", "restaurant_id", "restaurant_name", "subzone", "city", "created_at")
    n = new.select("restaurant_id", "restaurant_name", "subzone", "city")
    both = p.alias("p").join(n.alias("n"), "restaurant_id").select(
        "p.restaurant_key", "restaurant_id", "n.restaurant_name", "n.subzone", "n.city", "p.created_at"
    )
    only_prior = p.join(n.select("restaurant_id"), "restaurant_id", "left_anti")
    only_new = n.join(p.select("restaurant_id"), "restaurant_id", "left_anti")
    keyed = dense_keys(only_new, ["restaurant_id"], "restaurant_key", start=_next_key(p, "restaurant_key")).select(
        "restaurant_key",
        "restaurant_id",
        "restaurant_name",
        "subzone",
        "city",
        _clock(clock).alias("created_at"),
    )
    cols = ["restaurant_key", "restaurant_id", "restaurant_name", "subzone", "city", "created_at"]
    return both.select(*cols).unionByName(only_prior.select(*cols)).unionByName(keyed.select(*cols))


def customer_upsert(prior: DataFrame, new: DataFrame, clock: dt.datetime) -> DataFrame:
    """Merge a rebuilt customer dimension into the previous one, keeping keys."""
    p = prior.select("customer_key", "customer_id", "created_at")
    only_new = new.select("customer_id").join(p.select("customer_id"), "customer_id", "left_anti")
    keyed = dense_keys(only_new, ["customer_id"], "customer_key", start=_next_key(p, "customer_key")).select(
        "customer_key",
        "customer_id",
        _clock(clock).alias("created_at"),
    )
    return p.unionByName(keyed)
