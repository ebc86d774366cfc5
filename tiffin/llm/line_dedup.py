"""Repeated runs of lines, found with a suffix array over line ids.

Every line gets an id.  Suffixes of the documents' line sequences are ranked
by their first 1, 2, 4, ... lines: the rank of a block of 2n lines comes from
sorting the pairs of ranks of its two halves.  Suffixes of equal rank share
their first n lines; they are the intervals of a suffix array in which the
longest common prefix is at least n.  In each interval the earliest place is
the original and all others are later copies.  A block that occurs once can't
be the start of a longer repeat and drops out, so rounds shrink quickly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tiffin.llm.columns import identity, let
from tiffin.session import new_run_dir

#: A repeated run with fewer words stays: such lines repeat by chance.
MIN_WORDS = 5

RUNS = "array<struct<start: int, stop: int>>"


def _stored(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _ranked(blocks: DataFrame, folder: str) -> DataFrame:
    """Rank the repeated blocks by (a, b): doc, at, rank, and whether each is a later copy."""
    groups = (
        blocks.groupBy("a", "b")
        .agg(F.count("*").alias("n"), F.min(F.struct("doc", "at")).alias("first"))
        .where("n > 1")
        .orderBy("a", "b")
        .select("a", "b", "first", F.monotonically_increasing_id().alias("rank"))  # follows the sorted order
    )
    later = F.struct("doc", "at") != F.col("first")
    return blocks.join(_stored(groups, folder), ["a", "b"]).select("doc", "at", "rank", later.alias("later"))


def repeated_runs(documents: DataFrame) -> DataFrame:
    """Maximal runs of lines that occur earlier: doc, start and stop (0-based, stop excluded).

    ``documents`` has the columns doc (orderable; earlier documents are
    smaller) and lines.  Overlapping repeats are one run.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "line-runs")
    lines = documents.select("doc", F.posexplode("lines").alias("at", "line"))
    line = F.trim("line")
    blocks = lines.select("doc", "at", F.xxhash64(line).alias("a"), F.xxhash64(F.lit("line"), line).alias("b"))
    size = 1
    while True:
        ranked = _ranked(blocks, f"{folder}/groups/{size}")
        if size == 1:
            ranked = ranked.distinct()  # rows that repeat a document
        # The folder's name gives all later reads the column size.
        ranked.write.parquet(f"{folder}/ranked/size={size}")
        every = spark.read.schema(StructType([*ranked.schema.fields, StructField("size", IntegerType())])).parquet(f"{folder}/ranked")
        ranked = every.where(F.col("size") == size)
        if ranked.isEmpty():
            break
        half = ranked.select("doc", (F.col("at") - F.col("size")).alias("at"), F.col("rank").alias("b"))
        blocks = ranked.select("doc", "at", F.col("rank").alias("a")).join(half, ["doc", "at"])
        size *= 2
    copies = every.where("later").select("doc", "at", (F.col("at") + F.col("size")).alias("stop"))
    order = Window.partitionBy("doc").orderBy("at", "stop")
    before = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        copies.groupBy("doc", "at")
        .agg(F.max("stop").alias("stop"))
        .withColumn("opens", F.coalesce(F.col("at") >= before, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("opens").over(order))
        .groupBy("doc", "run")
        .agg(F.min("at").alias("start"), F.max("stop").alias("stop"))
        .drop("run")
    )


def _without(lines: Column, runs: Column) -> Column:
    """The lines outside the sorted runs."""

    def gap(i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get(runs, i - 1)["stop"])
        stop = F.when(i == F.size(runs), F.size(lines)).otherwise(F.get(runs, i)["start"])
        return F.slice(lines, start + 1, stop - start)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(runs)), gap))


def dedup_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with later copies of repeated line runs cut from the text.

    A run is removed from every place but its first, in order of doc_id and
    line, if it has ``min_words`` words or more.  Lines are compared without
    surrounding spaces.  Adds n_lines and n_removed (bigint), replacing such
    columns where they exist; all others stay.

    A null text stays null and has no lines; a text of which every line is
    removed becomes empty.  A null doc_id comes before all others.  Rows that
    repeat both doc_id and text are one document and all keep its result.
    """
    doc = identity()
    lines = F.split("text", "\n")
    runs = (
        repeated_runs(documents.select(doc.alias("doc"), lines.alias("lines")))
        .groupBy("doc")
        .agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("runs"))
    )
    long_enough = lambda line: lambda run: (
        F.regexp_count(F.array_join(F.slice(line, run["start"] + 1, run["stop"] - run["start"]), "\n"), F.lit(r"\S+"))
        >= min_words
    )
    others = [name for name in documents.columns if name not in ("n_lines", "n_removed")]
    rows = documents.select(doc.alias("doc"), F.struct(*(f"`{name}`" for name in others)).alias("row"))
    cut = rows.join(runs, "doc", "left").select(
        "row",
        let(
            F.split("row.text", "\n"),
            lambda line: let(
                F.filter(F.coalesce("runs", F.array().cast(RUNS)), long_enough(line)),
                lambda run: F.struct(F.size(line).alias("lines"), F.when(F.size(run) > 0, _without(line, run)).alias("kept")),
            ),
        ).alias("cut"),
    )
    text = F.when(F.col("cut.kept").isNull(), F.col("row.text")).otherwise(F.array_join("cut.kept", "\n"))
    has_text = F.col("row.text").isNotNull()
    removed = F.when(has_text & F.col("cut.kept").isNotNull(), F.col("cut.lines") - F.size("cut.kept")).otherwise(0)
    return cut.select(
        *(text.alias("text") if name == "text" else F.col(f"row.`{name}`") for name in others),
        F.when(has_text, F.col("cut.lines")).otherwise(0).cast("bigint").alias("n_lines"),
        removed.cast("bigint").alias("n_removed"),
    )
