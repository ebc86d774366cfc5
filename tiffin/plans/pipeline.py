"""The batch chain over catalog tables: create staging, load dates, publish
mart views.  ``tiffin.plans.warehouse_versions`` builds the warehouse in between.

Tables live in the session catalog:

* ``<staging_db>.stg_food_delivery_orders``  Parquet, partitioned by
  ``load_date``; a load replaces exactly one date's partition
* ``<staging_db>.rejected_files``  the files that a date's load left out, with
  the reason, partitioned in the same way
* ``<warehouse_db>.dim_restaurant`` / ``dim_customer`` / ``fact_orders``
  views of the latest published warehouse version
* ``<mart_db>.daily_orders`` / ``hourly_demand`` / ``restaurant_performance``
  / ``delivery_sla``  views that recompute from the warehouse on every read

Writes go to folders under a location the caller names (on a cluster, a
shared filesystem).  A load writes a date's rows to a new folder and then
points the partition at it, so readers see the old rows or the new ones, and a
load that fails or stops leaves the old ones.  Replaced files stay where they
are, for readers that still use them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin import schema as S
from tiffin.operators import feed
from tiffin.operators import staging as stg_ops
from tiffin.plans.warehouse_versions import STAGING_TABLE, ddl_columns
from tiffin.session import configure, new_run_dir
from tiffin.sources.csv_ranges import files_of, landed_lines
from tiffin.sources.csv_scan import relative_path
from tiffin.sources.landing import _fs, landing_inventory

REJECTED_TABLE = "rejected_files"
QUARANTINE_TABLE = "quarantined_lines"
MISSING_HEADERS = "missing headers: "

def create_staging_table(spark: SparkSession, location: str, staging_db: str = "staging") -> DataFrame:
    """Create the staging namespace and table if absent; widen legacy columns.

    An existing table whose ``items_in_order`` is an integer (an older
    layout) is copied, with the column as text, to a new table under
    ``location``.  Once that is complete, the old table gets a
    ``_pre_widen`` name and the copy takes the staging name.  A run that
    stopped between these two steps is finished by the next one.  Running
    again changes nothing.  Returns the table's rows.
    """
    configure(spark)
    table = f"{staging_db}.{STAGING_TABLE}"
    widened = f"{table}_widened"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {staging_db}")
    if not spark.catalog.tableExists(table):
        if spark.catalog.tableExists(widened):
            spark.sql(f"ALTER TABLE {widened} RENAME TO {table}")
        else:
            _create_staging(spark, table, location)
    items = spark.table(table).schema["items_in_order"].dataType
    if isinstance(items, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        spark.sql(f"DROP TABLE IF EXISTS {widened}")  # of a run that stopped; its files stay
        _create_staging(spark, widened, location)
        rows = stg_ops.conform_to_staging(spark.table(table)).hint("rebalance", "load_date")
        rows.select(*spark.table(widened).columns).write.insertInto(widened)
        spark.sql(f"ALTER TABLE {table} RENAME TO {table}_pre_widen_{uuid.uuid4().hex[:8]}")
        spark.sql(f"ALTER TABLE {widened} RENAME TO {table}")
    return spark.table(table).select(*S.STAGING_COLUMNS)


def _create_staging(spark: SparkSession, table: str, location: str) -> None:
    spark.sql(
        f"CREATE TABLE {table} ({ddl_columns(S.STAGING_SCHEMA)}) USING parquet PARTITIONED BY (load_date) "
        f"LOCATION '{location.rstrip('/')}/{STAGING_TABLE}-{uuid.uuid4().hex[:8]}'"
    )


def replace_partition(spark: SparkSession, rows: DataFrame, load_date: dt.date, table: str) -> int:
    """Make ``load_date``'s partition of ``table`` hold exactly ``rows``; returns the row count."""
    stored = _Stored.write(spark, rows.withColumn("load_date", F.lit(load_date)), [load_date], table)
    stored.show(load_date)
    return stored.rows


@dataclass
class _Stored:
    """Rows of some load dates in a new folder beside the table's own, which readers don't see yet."""

    spark: SparkSession
    table: str
    folder: str
    rows: int
    known: set[str]

    @classmethod
    def write(cls, spark: SparkSession, rows: DataFrame, load_dates: list[dt.date], table: str) -> _Stored:
        """Write ``rows``, all of them of ``load_dates``, and count them during that write."""
        configure(spark)
        described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
        home = described.filter("col_name = 'Location'").first()["data_type"].rstrip("/")
        folder = f"{home}-loads/{uuid.uuid4().hex}"
        written = Observation(f"loaded_{uuid.uuid4().hex[:8]}")
        counted = rows.select(*spark.table(table).columns).observe(written, F.count(F.lit(1)).alias("rows"))
        # Without this, every task would write a small file for each of its dates.
        together = counted.hint("rebalance", "load_date") if len(load_dates) > 1 else counted
        together.write.partitionBy("load_date").parquet(folder)
        known = {name for (name,) in spark.sql(f"SHOW PARTITIONS {table}").collect()}
        return cls(spark, table, folder, written.get["rows"], known)

    def show(self, load_date: dt.date) -> None:
        """Point the partition of ``load_date`` at its rows."""
        name = f"load_date={load_date.isoformat()}"
        change = "{} SET LOCATION" if name in self.known else "ADD {} LOCATION"
        partition = change.format(f"PARTITION (load_date = DATE '{load_date.isoformat()}')")
        self.spark.sql(f"ALTER TABLE {self.table} {partition} '{self.folder}/{name}'")
        self.spark.catalog.refreshTable(self.table)


def load_staging_date(
    spark: SparkSession,
    landing_root: str,
    load_date: dt.date,
    clock: dt.datetime,
    staging_db: str = "staging",
    changed: DataFrame | None = None,
) -> int:
    """Parse one date's landed files into staging (see ``load_staging_dates``); returns the number of rows that it then has."""
    return load_staging_dates(spark, landing_root, [load_date], clock, staging_db, changed)


def load_staging_dates(
    spark: SparkSession,
    landing_root: str,
    load_dates: list[dt.date],
    clock: dt.datetime,
    staging_db: str = "staging",
    changed: DataFrame | None = None,
    after_commit: Callable[[dt.date], None] | None = None,
) -> int:
    """Parse the landed files of some dates into staging in one job; returns the number of rows that these dates then have.

    Given ``changed`` (a table of paths), only these files are read.  The rows and
    rejections of the dates' other landed files stay as they are.

    Files that fail their checks are left out and listed with the reason in
    the table ``rejected_files``.  Each file is parsed a single time: its
    parsed lines are written to a new folder under the shared checkpoint
    location, which the check and the load both read.  Once the rows of all dates
    are written, readers get to see them date by date; ``after_commit`` is called
    after each.
    """
    configure(spark)
    stage = new_run_dir(spark, f"parsed-{load_dates[0].isoformat()}")
    lines, files = landed_lines(spark, landing_root, load_dates, only=changed)
    checked = stg_ops.checked_scan(lines, f"{stage}/lines")
    bad = stg_ops.failing_files(checked)
    staging, rejected = f"{staging_db}.{STAGING_TABLE}", f"{staging_db}.{REJECTED_TABLE}"
    home = spark.sql(f"DESCRIBE TABLE EXTENDED {staging}").filter("col_name = 'Location'").first()["data_type"]
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {rejected} (path STRING, reason STRING, rejected_at TIMESTAMP_NTZ, load_date DATE) "
        f"USING parquet PARTITIONED BY (load_date) LOCATION '{home.rstrip('/')}-rejected'"
    )
    missing = F.array_except(F.array(*map(F.lit, S.FEED_HEADERS)), "header")
    headless = files.where(F.col("has_lines") & (F.size(missing) > 0)).select(
        "path", F.concat(F.lit(MISSING_HEADERS), F.array_join(missing, ", ")).alias("reason")
    )
    reasons = headless.unionByName(
        bad.select("path", F.concat(F.col("bad_lines").cast("string"), F.lit(" lines with cells that don't parse or fit")).alias("reason"))
    )
    stamped = reasons.select(
        "*", F.lit(clock).cast(T.TimestampNTZType()).alias("rejected_at"), feed.landing_date(F.col("path")).alias("load_date")
    )
    rows = stg_ops.rows_from_scan(checked, bad, clock)
    if changed is not None:
        landed = files_of(spark, landing_root, *load_dates).select(relative_path(F.col("uri")).alias("path"))
        others = landed.join(changed, "path", "left_anti")
        of_days = F.col("load_date").isin(*load_dates)
        stamped = stamped.unionByName(spark.table(rejected).where(of_days).join(others, "path", "left_semi"))
        earlier = spark.table(staging).where(of_days).select(*S.STAGING_COLUMNS)
        rows = rows.unionByName(earlier.join(others, F.col("source_file_name") == F.col("path"), "left_semi"))
    rejections = _Stored.write(spark, stamped, load_dates, rejected)
    stored = _Stored.write(spark, rows, load_dates, staging)
    for day in load_dates:
        rejections.show(day)
        stored.show(day)
        if after_commit is not None:
            after_commit(day)
    return stored.rows


def load_all_dates(
    spark: SparkSession,
    landing_root: str,
    clock: dt.datetime,
    progress: str,
    staging_db: str = "staging",
    after_commit: Callable[[dt.date], None] | None = None,
    dates_per_load: int = 31,
) -> DataFrame:
    """Load every landed date, resumable: committed dates are recorded in ``progress``.

    A date is recorded (one folder per date, named by the run clock) only after
    its partition committed, so a restart with the same clock skips exactly the
    dates that finished and redoes the rest.  ``dates_per_load`` dates are parsed
    in one job; a stop loses at most their work.  Returns the whole staging table.
    """
    configure(spark)
    marks = f"{progress.rstrip('/')}/run={clock.strftime('%Y%m%dT%H%M%S')}"
    done = _committed(marks)

    def record(day: dt.date) -> None:
        filesystem, path = _fs(f"{marks}/load_date={day.isoformat()}")
        filesystem.create_dir(path, recursive=True)
        if after_commit is not None:
            after_commit(day)

    landed = landing_inventory(spark, landing_root).select("load_date").distinct()
    days = sorted({row.load_date for row in landed.collect()} - done)
    for i in range(0, len(days), dates_per_load):
        load_staging_dates(spark, landing_root, days[i : i + dates_per_load], clock, staging_db, after_commit=record)
    return spark.table(f"{staging_db}.{STAGING_TABLE}").select(*S.STAGING_COLUMNS)


def recover_rejected_files(spark: SparkSession, landing_root: str, clock: dt.datetime, staging_db: str = "staging") -> DataFrame:
    """Load the good lines of files that were rejected for cells that don't parse or fit.

    Their other lines go to the table ``quarantined_lines``: path, the cells as
    written, and the failing columns with reasons.  Files without a required
    header stay rejected.  The good lines of a date's files join its earlier rows
    in one switch.  Files that already have rows in staging are left alone, so a
    second run adds nothing, and a stopped one can be repeated.  Load a date
    again first if its files have changed since.  Returns the staging table.
    """
    configure(spark)
    staging, quarantine = f"{staging_db}.{STAGING_TABLE}", f"{staging_db}.{QUARANTINE_TABLE}"
    home = spark.sql(f"DESCRIBE TABLE EXTENDED {staging}").filter("col_name = 'Location'").first()["data_type"]
    cells = ", ".join(f"`{name}` STRING" for name in S.FEED_NAMES)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quarantine} (path STRING, {cells}, errors ARRAY<STRUCT<column_name: STRING, cell_value: STRING, "
        f"reason: STRING>>, quarantined_at TIMESTAMP_NTZ, load_date DATE) "
        f"USING parquet PARTITIONED BY (load_date) LOCATION '{home.rstrip('/')}-quarantined'"
    )
    rejected = spark.table(f"{staging_db}.{REJECTED_TABLE}").where(~F.startswith("reason", F.lit(MISSING_HEADERS)))
    loaded = spark.table(staging).select("load_date", F.col("source_file_name").alias("path")).distinct()
    still_out = rejected.join(loaded, ["load_date", "path"], "left_anti")
    long_path = F.struct(F.lit("source_file_name").alias("column_name"), F.col("path").alias("cell_value"), F.lit("length").alias("reason"))
    days = sorted(row.load_date for row in still_out.select("load_date").distinct().collect())
    if days:
        of_days = F.col("load_date").isin(*days)
        lines, _ = landed_lines(spark, landing_root, days, only=rejected.where(of_days).select("path"))
        folder = new_run_dir(spark, "recovered") + "/lines"
        feed.lines_with_errors(lines).withColumn(
            "errors", F.when(F.char_length("path") > S.SOURCE_FILE_MAX_LEN, F.array(long_path)).otherwise(F.col("errors"))
        ).write.parquet(folder)
        checked = spark.read.parquet(folder)
        written = [F.col(f"{name}__raw" if f"{name}__raw" in checked.columns else name).alias(name) for name in S.FEED_NAMES]
        stamp = F.lit(clock).cast(T.TimestampNTZType()).alias("quarantined_at")
        bad = checked.where("errors is not null").select("path", *written, "errors", stamp, feed.landing_date(F.col("path")).alias("load_date"))
        good = stg_ops.rows_from_scan(checked.where("errors is null"), loaded.where(of_days), clock)
        earlier = spark.table(staging).where(of_days).select(*S.STAGING_COLUMNS)
        quarantined = _Stored.write(spark, bad, days, quarantine)
        stored = _Stored.write(spark, earlier.unionByName(good), days, staging)
        for day in days:
            quarantined.show(day)
            stored.show(day)
    return spark.table(staging).select(*S.STAGING_COLUMNS)


def _committed(marks: str) -> set[dt.date]:
    filesystem, path = _fs(marks)
    found = filesystem.get_file_info(FileSelector(path, allow_not_found=True))
    return {dt.date.fromisoformat(x.base_name.removeprefix("load_date=")) for x in found if x.base_name.startswith("load_date=")}


def _avg(col: str) -> str:
    """Average truncated toward zero at 6 places, in decimal arithmetic."""
    q = f"(sum({col}) / nullif(count({col}), 0))"
    return f"CAST({q} - {q} % 0.000001BD AS DECIMAL(38,6))"


def _rate(num: str, den: str) -> str:
    a = f"(20000L * ({num}) + ({den}))"
    b = f"(2L * nullif({den}, 0))"
    return f"CAST(CAST(({a} - {a} % {b}) div {b} AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2))"


def mart_view_sql(warehouse_db: str = "warehouse") -> dict[str, str]:
    """Spark SQL of the four mart views over the warehouse views."""
    fact = f"{warehouse_db}.fact_orders"
    dim = f"{warehouse_db}.dim_restaurant"
    return {
        "daily_orders": (
            f"SELECT order_date, count(*) AS total_orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue, "
            f"{_avg('total_amount')} AS avg_order_value, {_avg('distance_km')} AS avg_distance_km, "
            f"{_avg('kpt_duration_minutes')} AS avg_kpt_minutes, {_avg('rider_wait_time_minutes')} AS avg_rider_wait_minutes, "
            f"count_if(order_status = 'Delivered') AS delivered_orders, "
            f"count_if(order_status <> 'Delivered') AS non_delivered_orders FROM {fact} GROUP BY order_date"
        ),
        "hourly_demand": (
            f"SELECT order_hour, count(*) AS total_orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue, "
            f"{_avg('total_amount')} AS avg_order_value, {_avg('kpt_duration_minutes')} AS avg_kpt_minutes, "
            f"{_avg('rider_wait_time_minutes')} AS avg_rider_wait_minutes FROM {fact} GROUP BY order_hour"
        ),
        "restaurant_performance": (
            f"SELECT d.restaurant_id, d.restaurant_name, d.subzone, d.city, f.total_orders, f.total_revenue, "
            f"f.avg_order_value, f.avg_rating, f.avg_kpt_minutes, f.avg_rider_wait_minutes FROM ("
            f"SELECT restaurant_key, count(*) AS total_orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue, "
            f"{_avg('total_amount')} AS avg_order_value, {_avg('rating')} AS avg_rating, "
            f"{_avg('kpt_duration_minutes')} AS avg_kpt_minutes, {_avg('rider_wait_time_minutes')} AS avg_rider_wait_minutes "
            f"FROM {fact} GROUP BY restaurant_key) f JOIN {dim} d ON f.restaurant_key = d.restaurant_key"
        ),
        "delivery_sla": (
            f"SELECT order_date, order_hour, delivery_partner, count(*) AS total_orders, "
            f"{_avg('distance_km')} AS avg_distance_km, {_avg('kpt_duration_minutes')} AS avg_kpt_minutes, "
            f"{_avg('rider_wait_time_minutes')} AS avg_rider_wait_minutes, "
            f"count_if(rider_wait_time_minutes > 10) AS high_rider_wait_orders, "
            f"{_rate('count_if(rider_wait_time_minutes > 10)', 'count(*)')} AS high_rider_wait_rate_pct "
            f"FROM {fact} GROUP BY order_date, order_hour, delivery_partner"
        ),
    }


def publish_mart_views(spark: SparkSession, warehouse_db: str = "warehouse", mart_db: str = "mart") -> DataFrame:
    """Create or replace the four mart views; returns (view_name, row_count) read through them."""
    configure(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {mart_db}")
    for name, sql in mart_view_sql(warehouse_db).items():
        spark.sql(f"CREATE OR REPLACE VIEW {mart_db}.{name} AS {sql}")
    counts = [(name, spark.table(f"{mart_db}.{name}").count()) for name in mart_view_sql(warehouse_db)]
    return spark.createDataFrame(counts, "view_name string, row_count long")
