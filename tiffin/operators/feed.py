"""Feed-level checks and cell parsers over uploaded feed lines.

Inputs are the upload metadata (``feed_files``: one row per uploaded file)
and the feed lines (``order_feed``: one row per data line, the 29 cells as
written).  All work is per line or per file; the only shuffles are small
per-file aggregates, which Spark combines map-side, so a file holding a
large share of all lines does not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin import schema as S
from tiffin.functions import parsing as P

LINE_KEY = ["feed_file_id", "line_no"]


def required_headers() -> Column:
    return F.array(*[F.lit(h) for h in S.FEED_HEADERS])


def landing_date(path: Column) -> Column:
    """The date of the ``load_date=YYYY-MM-DD`` folder of a landed path."""
    return F.to_date(F.regexp_extract(path, r"load_date=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1))


def current_landing(feed_files: DataFrame) -> DataFrame:
    """The upload that sits at each path after all uploads are applied.

    Uploads apply in ``uploaded_at`` order (ties: larger ``feed_file_id``
    last); a zero-byte upload (no header) is rejected, so the path keeps its
    earlier file.  One row per landed path with that upload's metadata.
    """
    nonempty = feed_files.filter(F.size("header") > 0)
    latest = Window.partitionBy("path").orderBy(F.desc("uploaded_at"), F.desc("feed_file_id"))
    return (
        nonempty.withColumn("_rank", F.row_number().over(latest))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
        .withColumn("landed_date", landing_date(F.col("path")))
    )


def lines_per_file(order_feed: DataFrame) -> DataFrame:
    """(feed_file_id, data_lines): partial-aggregated count of lines per file."""
    return order_feed.groupBy("feed_file_id").agg(F.count(F.lit(1)).alias("data_lines"))


def header_validation(feed_files: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Check each upload's header against the 29 required headers by exact name.

    A file is accepted when no required header is missing, or when it has no
    data lines (a zero-byte or header-only file loads nothing).
    """
    req = required_headers()
    counts = lines_per_file(order_feed)
    return (
        feed_files.select("feed_file_id", "header")
        .join(counts, "feed_file_id", "left")
        .select(
            "feed_file_id",
            F.array_sort(F.array_except(req, F.coalesce(F.col("header"), F.array().cast("array<string>")))).alias(
                "missing_headers"
            ),
            F.filter(F.col("header"), lambda h: ~F.array_contains(req, h)).alias("extra_headers"),
            (F.col("header") == req).alias("in_order"),
            F.coalesce(F.col("data_lines"), F.lit(0)).cast("long").alias("data_lines"),
        )
        .withColumn("accepted", (F.size("missing_headers") == 0) | (F.col("data_lines") == 0))
    )


def map_source_columns(order_feed: DataFrame) -> DataFrame:
    """The nine pass-through text columns, exactly as written."""
    return order_feed.select(*LINE_KEY, *S.KEEP_COLUMNS)


def blank_to_null(order_feed: DataFrame) -> DataFrame:
    """The six optional text columns with exactly ``''`` turned into NULL."""
    return order_feed.select(*LINE_KEY, *[P.blank_to_null(F.col(c)).alias(c) for c in S.OPTIONAL_COLUMNS])


def read_by_few(order_feed: DataFrame) -> bool:
    """Whether fewer than half as many tasks as there are cores would read lines of ``order_feed``.

    A row group is read by one task, however many lines it has, so a small table can leave most cores idle.
    """
    readers = order_feed.select(F.spark_partition_id()).distinct().count()  # reads no column
    return 2 * readers < order_feed.sparkSession.sparkContext.defaultParallelism


def spread_out(order_feed: DataFrame) -> DataFrame:
    """``order_feed``, dealt out to all cores if few tasks would read, and then parse, all of its lines.

    The lines of larger tables stay where they are read, as shuffling them costs more than it gains.
    """
    return order_feed.hint("rebalance") if read_by_few(order_feed) else order_feed


def parsed_lines(order_feed: DataFrame) -> DataFrame:
    """Feed lines with typed amounts, distance and order time plus ``<col>__bad`` flags."""
    keep = [c for c in order_feed.columns if c not in P.PARSED_COLUMNS]
    return P.parse_cells(order_feed, keep)


def _bad_names(flags: list[tuple[str, Column]]) -> Column:
    """Sorted names whose flag is true (names are listed in ascending order)."""
    ordered = sorted(flags)
    joined = F.concat_ws(",", *[F.when(bad, F.lit(name)) for name, bad in ordered])
    return F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, ","))


def parse_amounts(order_feed: DataFrame) -> DataFrame:
    """The twelve numeric columns as decimals, with the names of unparseable cells."""
    parsed = parsed_lines(spread_out(order_feed.select(*LINE_KEY, *S.AMOUNT_COLUMNS, "distance", "order_placed_at")))
    return parsed.select(
        *LINE_KEY,
        *S.AMOUNT_COLUMNS,
        _bad_names([(c, F.col(f"{c}__bad")) for c in S.AMOUNT_COLUMNS]).alias("bad_columns"),
    )


def parse_distance_km(order_feed: DataFrame) -> DataFrame:
    parsed = parsed_lines(spread_out(order_feed.select(*LINE_KEY, *S.AMOUNT_COLUMNS, "distance", "order_placed_at")))
    return parsed.select(*LINE_KEY, F.col("distance").alias("distance_km"), F.col("distance__bad").alias("bad"))


def parse_order_timestamp(order_feed: DataFrame) -> DataFrame:
    parsed = parsed_lines(spread_out(order_feed.select(*LINE_KEY, *S.AMOUNT_COLUMNS, "distance", "order_placed_at")))
    return parsed.select(*LINE_KEY, "order_placed_at", F.col("order_placed_at__bad").alias("bad"))


def _length_checks() -> Column:
    """Array of (column_name, char_length) for cells above their length limit."""
    checks = [
        F.when(
            P.char_length(F.col(c)) > F.lit(limit),
            F.struct(F.lit(c).alias("column_name"), P.char_length(F.col(c)).cast("int").alias("char_length")),
        )
        for c, limit in S.LENGTH_LIMITS.items()
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def _too_long() -> Column:
    """True when any length-limited cell of the line is over its limit."""
    over = [P.char_length(F.col(c)) > F.lit(limit) for c, limit in S.LENGTH_LIMITS.items()]
    out = over[0]
    for o in over[1:]:
        out = out | o
    return F.coalesce(out, F.lit(False))


def conform_staging(order_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Cells (and file paths) longer than their staging column allows."""
    limited = order_feed.select(*LINE_KEY, *S.LENGTH_LIMITS)
    cells = (
        limited.filter(_too_long())
        .select(*LINE_KEY, F.explode(_length_checks()).alias("v"))
        .select(*LINE_KEY, "v.column_name", "v.char_length")
    )
    long_paths = feed_files.filter(P.char_length(F.col("path")) > S.SOURCE_FILE_MAX_LEN).select(
        "feed_file_id", P.char_length(F.col("path")).cast("int").alias("char_length")
    )
    paths = order_feed.select(*LINE_KEY).join(long_paths, "feed_file_id").select(
        *LINE_KEY, F.lit("source_file_name").alias("column_name"), "char_length"
    )
    return cells.unionByName(paths)


def line_error_flag(parsed: DataFrame) -> Column:
    """True when any parsed cell of the line is bad or a length-limited cell is too long."""
    out = _too_long()
    for c in P.PARSED_COLUMNS:
        out = out | F.col(f"{c}__bad")
    return out


def lines_with_errors(lines: DataFrame) -> DataFrame:
    """Parsed lines with ``errors``: an array of column_name, cell_value and reason of each cell that fails.

    It is NULL for good lines.  The cells of parsed columns are kept as written in ``<col>__raw``.
    """
    parsed = parsed_lines(lines.withColumns({f"{c}__raw": F.col(c) for c in P.PARSED_COLUMNS}))

    def err(column: str, value: Column, reason: str, flag: Column) -> Column:
        return F.when(
            flag,
            F.struct(F.lit(column).alias("column_name"), value.alias("cell_value"), F.lit(reason).alias("reason")),
        )

    errors = [err(c, F.col(f"{c}__raw"), "amount", F.col(f"{c}__bad")) for c in S.AMOUNT_COLUMNS]
    errors.append(err("distance", F.col("distance__raw"), "distance", F.col("distance__bad")))
    errors.append(err("order_placed_at", F.col("order_placed_at__raw"), "timestamp", F.col("order_placed_at__bad")))
    errors += [
        err(c, F.col(c), "length", F.coalesce(P.char_length(F.col(c)) > F.lit(limit), F.lit(False)))
        for c, limit in S.LENGTH_LIMITS.items()
    ]
    return parsed.withColumn("errors", F.when(line_error_flag(parsed), F.array_compact(F.array(*errors))))


def feed_parse_errors(order_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Every cell that makes its file fail to load, with the reason."""
    cells = spread_out(order_feed).select(*LINE_KEY, *S.AMOUNT_COLUMNS, "distance", "order_placed_at", *S.LENGTH_LIMITS)
    # No row filter before the explode: a filter on parsed values would be
    # pushed below the parsing projections and parse every cell twice; the
    # explode of a missing error list already drops the good lines.
    failing = (
        lines_with_errors(cells)
        .select(*LINE_KEY, F.explode("errors").alias("e"))
        .select(*LINE_KEY, "e.column_name", "e.cell_value", "e.reason")
    )
    long_paths = feed_files.filter(P.char_length(F.col("path")) > S.SOURCE_FILE_MAX_LEN).select("feed_file_id")
    paths = order_feed.select(*LINE_KEY).join(long_paths, "feed_file_id").select(
        *LINE_KEY,
        F.lit("source_file_name").alias("column_name"),
        F.lit(None).cast("string").alias("cell_value"),
        F.lit("length").alias("reason"),
    )
    return failing.unionByName(paths)


def exact_duplicate_feed_lines(order_feed: DataFrame) -> DataFrame:
    """Groups of two or more identical lines within one feed file.

    Lines are compared by a SHA-256 digest of all 29 cells (each with its length,
    NULL equal to NULL), so that digests are shuffled instead of whole lines; a hot
    file spreads over the distinct line contents rather than landing in one task.
    """
    cells = [F.coalesce(F.concat(F.char_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in S.FEED_NAMES]
    return (
        order_feed.select("feed_file_id", "line_no", F.unhex(F.sha2(F.concat(*cells), 256)).alias("content"))
        .groupBy("feed_file_id", "content")
        .agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("feed_file_id", "first_line_no", "copies")
    )


def reupload_diff(feed_files: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Lines added and removed by the newest upload of a path against the one before.

    Lines compare as multisets of the 29 cells.  Each distinct line content
    is counted once per upload (a map-side combined aggregate), then the two
    uploads' counts are joined on the content; no line is paired with more
    than its own content group.
    """
    order = Window.partitionBy("path").orderBy(F.desc("uploaded_at"), F.desc("feed_file_id"))
    ranked = (
        feed_files.select("feed_file_id", "path", "uploaded_at")
        .withColumn("_rank", F.row_number().over(order))
        .withColumn("_uploads", F.count(F.lit(1)).over(Window.partitionBy("path")))
        .filter((F.col("_uploads") >= 2) & (F.col("_rank") <= 2))
    )
    pairs = (
        ranked.groupBy("path")
        .agg(
            F.max(F.when(F.col("_rank") == 1, F.col("feed_file_id"))).alias("new_feed_file_id"),
            F.max(F.when(F.col("_rank") == 2, F.col("feed_file_id"))).alias("old_feed_file_id"),
        )
    )
    side = ranked.select("feed_file_id", "path", "_rank")
    counted = (
        order_feed.join(side, "feed_file_id")
        .groupBy("path", *S.FEED_NAMES)
        .agg(
            F.count_if(F.col("_rank") == 1).alias("n_new"),
            F.count_if(F.col("_rank") == 2).alias("n_old"),
        )
    )
    per_path = counted.groupBy("path").agg(
        F.sum(F.greatest(F.col("n_new") - F.col("n_old"), F.lit(0))).cast("long").alias("added_lines"),
        F.sum(F.greatest(F.col("n_old") - F.col("n_new"), F.lit(0))).cast("long").alias("removed_lines"),
        F.sum(F.least("n_new", "n_old")).cast("long").alias("unchanged_lines"),
    )
    return pairs.join(per_path, "path", "left").select(
        "path",
        "new_feed_file_id",
        "old_feed_file_id",
        F.coalesce("added_lines", F.lit(0)).cast("long").alias("added_lines"),
        F.coalesce("removed_lines", F.lit(0)).cast("long").alias("removed_lines"),
        F.coalesce("unchanged_lines", F.lit(0)).cast("long").alias("unchanged_lines"),
    )
