"""Typed staging rows: legacy widening, the load of landed feed files, and
staging-level deduplication views.

The staging table holds one row per accepted feed line per load date, plus
the rows of earlier loads.  Building it is a narrow per-line projection
joined to a small per-file table (which upload is landed at each path and
whether the file passed its checks), so it needs no shuffle of the lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin import schema as S
from tiffin.functions import parsing as P
from tiffin.operators import feed
from tiffin.session import checkpoint_root


def conform_to_staging(df: DataFrame) -> DataFrame:
    """Select the 32 staging columns in order, cast to their staging types.

    An integer ``items_in_order`` (the older layout stored an item count)
    becomes its plain decimal digits as text; NULL stays NULL.
    """
    cols = []
    for field in S.STAGING_SCHEMA.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def widen_legacy(legacy: DataFrame) -> DataFrame:
    """Staging rows of the older layout in the current layout."""
    return conform_to_staging(legacy)


def loaded_rows(
    feed_files: DataFrame,
    order_feed: DataFrame,
    clock: dt.datetime,
    load_date: dt.date | None = None,
    stage_dir: str | None = None,
) -> DataFrame:
    """Staging rows of every accepted line of the current landing.

    Each landed line is parsed once, with a flag for failing cells.  Given
    ``stage_dir``, the parsed lines are written there, by load date, and the
    per-file check (a map-side combined aggregate over the flags) runs once.  The
    rows are then those of the written lines whose files are accepted, so that
    they needn't be written again.  A file is
    accepted when its header names every required column (or it has no
    lines), no cell fails and its path fits.  ``load_date`` restricts the
    load to one date's folder.  Repeated lines stay repeated;
    ``source_file_name`` is the landed path and ``loaded_at`` the run clock.
    """
    landing = feed.current_landing(feed_files).select(
        "feed_file_id", "path", F.col("landed_date").alias("load_date"), "header"
    )
    if load_date is not None:
        landing = landing.filter(F.col("load_date") == F.lit(load_date))
    files = F.broadcast(landing.select("feed_file_id", "path", "load_date"))  # one row per landed file
    lines = order_feed.join(files, "feed_file_id")
    if feed.read_by_few(order_feed):
        lines = lines.hint("rebalance", "load_date")
    parsed = feed.parsed_lines(lines)
    flagged = parsed.withColumn(
        "_bad", feed.line_error_flag(parsed) | (F.char_length(F.col("path")) > F.lit(S.SOURCE_FILE_MAX_LEN))
    )
    if stage_dir is not None:
        flagged.write.mode("errorifexists").partitionBy("load_date").parquet(stage_dir)
        flagged = flagged.sparkSession.read.parquet(stage_dir)
    per_file = flagged.groupBy("feed_file_id").agg(F.max("_bad").alias("_file_bad"))
    required = feed.required_headers()
    accepted = (
        landing.select("feed_file_id", (F.size(F.array_except(required, F.col("header"))) == 0).alias("_header_ok"))
        .join(per_file, "feed_file_id")
        .filter(F.col("_header_ok") & ~F.col("_file_bad"))
        .select("feed_file_id")
    )
    if stage_dir is not None:
        checkpoint_root(order_feed.sparkSession)
        accepted = accepted.checkpoint()
    rows = flagged.join(F.broadcast(accepted), "feed_file_id")
    typed = rows.select(
        *[
            (P.blank_to_null(F.col(c.name)) if c.rule == "optional" else F.col(c.name)).alias(c.name)
            for c in S.FEED_COLUMNS
        ],
        F.col("path").alias("source_file_name"),
        "load_date",
        F.lit(clock).cast(T.TimestampNTZType()).alias("loaded_at"),
    )
    return conform_to_staging(typed)


def landed_dates(feed_files: DataFrame) -> DataFrame:
    """Distinct load dates that have a landed file."""
    return feed.current_landing(feed_files).select(F.col("landed_date").alias("load_date")).distinct()


def staging_all_dates(
    feed_files: DataFrame,
    order_feed: DataFrame,
    legacy: DataFrame,
    clock: dt.datetime,
    stage_dir: str | None = None,
) -> DataFrame:
    """The staging table after loading every landed date over the existing rows.

    A landed date's partition is replaced by that date's accepted lines
    (none when every file was rejected); the existing rows of other dates
    are kept unchanged.
    """
    kept = widen_legacy(legacy).join(F.broadcast(landed_dates(feed_files)), "load_date", "left_anti")
    return conform_to_staging(kept).unionByName(loaded_rows(feed_files, order_feed, clock, stage_dir=stage_dir))


def latest_order_versions(stg: DataFrame) -> DataFrame:
    """Each order id keeps the distinct rows of its latest load date.

    Rows with an empty or NULL order id are kept as they are.  The window is
    partitioned by order id, which is near-unique; the hot empty and NULL
    ids never enter it.
    """
    has_id = F.col("order_id").isNotNull() & (F.col("order_id") != "")
    keyed = stg.filter(has_id)
    latest = F.max("load_date").over(Window.partitionBy("order_id"))
    kept = keyed.withColumn("_latest", latest).filter(F.col("load_date") == F.col("_latest")).drop("_latest")
    return kept.distinct().unionByName(stg.filter(~has_id | F.col("order_id").isNull()))


def conflicting_order_versions(stg: DataFrame) -> DataFrame:
    """Order ids whose rows hold two or more different contents."""
    has_id = F.col("order_id").isNotNull() & (F.col("order_id") != "")
    keyed = stg.filter(has_id)
    versions = (
        keyed.groupBy(*S.CONTENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("version_count"), F.sum("_rows").cast("long").alias("row_count"))
        .filter(F.col("version_count") >= 2)
    )
    dates = (
        keyed.select("order_id", "load_date")
        .distinct()
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("load_date_count"))
    )
    return versions.join(dates, "order_id").select("order_id", "version_count", "row_count", "load_date_count")


def sample_for_audit(stg: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible sample: each row is kept independently with probability ``fraction``.

    A hash of the row's content, the seed and its number among identical rows
    decides, so the same rows are kept however the table is stored or read.
    """
    numbered = (
        stg.groupBy(*stg.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(*stg.columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))).alias("_i"))
    )
    draw = F.shiftrightunsigned(F.xxhash64(*stg.columns, "_i", F.lit(seed)), 11)  # 53 random bits
    return numbered.filter(draw < F.lit(int(fraction * (1 << 53)))).select(*stg.columns)


def checked_scan(scanned: DataFrame, stage_dir: str) -> DataFrame:
    """Scanned CSV lines (path, 29 text cells) parsed, with a flag for lines that fail.

    They are written to ``stage_dir`` and read back, so that the CSV is read
    and parsed a single time.
    """
    parsed = feed.parsed_lines(scanned)
    long_path = F.char_length(F.col("path")) > F.lit(S.SOURCE_FILE_MAX_LEN)
    parsed.withColumn("_bad", feed.line_error_flag(parsed) | long_path).write.parquet(stage_dir)
    return scanned.sparkSession.read.parquet(stage_dir)


def failing_files(checked: DataFrame) -> DataFrame:
    """Paths of checked files with failing lines, and the number of these (bad_lines)."""
    return checked.filter("_bad").groupBy("path").agg(F.count(F.lit(1)).alias("bad_lines"))


def rows_from_scan(checked: DataFrame, bad: DataFrame, clock: dt.datetime) -> DataFrame:
    """Staging rows of checked lines, without the files of ``bad``; the load date is that of the path."""
    typed = checked.join(bad, "path", "left_anti").select(
        *[
            (F.nullif(F.col(c.name), F.lit("")) if c.rule == "optional" else F.col(c.name)).alias(c.name)
            for c in S.FEED_COLUMNS
        ],
        F.col("path").alias("source_file_name"),
        feed.landing_date(F.col("path")).alias("load_date"),
        F.lit(clock).cast(T.TimestampNTZType()).alias("loaded_at"),
    )
    return conform_to_staging(typed)
