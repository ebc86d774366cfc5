"""Benchmark passages inside training documents, found by winnowing.

Texts are cut into words and hashed in runs of five words.  Each window of ten
words keeps the least of its six run hashes as its fingerprint.  A passage of
ten or more words that a document shares with a benchmark item has the same
fingerprints in both, whatever surrounds it, so none is missed.  Windows whose
fingerprint occurs in the benchmark are then compared word by word, and the
matches of a document are merged to the spans they cover.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.columns import each, identity, let
from tiffin.session import checkpoint_root

WINDOW_WORDS = 10
RUN_WORDS = 5
#: Benchmark fingerprints sent to every executor at once (8 bytes each); more are taken in turns.
FINGERPRINTS_AT_ONCE = 4_000_000

#: Runs of a-z, 0-9 and all characters beyond ASCII, in lower-cased text.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same words before A-Z are lower-cased.
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words() -> Column:
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _fingerprints(words: Column, width: int) -> Column:
    """The fingerprint of each window of ``width`` words."""
    run = RUN_WORDS if width == WINDOW_WORDS else width
    runs = each(F.size(words) - (run - 1), lambda i: F.xxhash64(F.slice(words, i, run)))
    if width == run:
        return runs
    inner = width - run + 1
    return let(runs, lambda r: each(F.size(r) - (inner - 1), lambda i: F.array_min(F.slice(r, i, inner))))


def _windows(texts: DataFrame, width: int) -> DataFrame:
    """A row per window of ``width`` words: its 0-based position and its fingerprint."""
    marks = let(F.col("words"), lambda words: _fingerprints(words, width))
    return texts.select("id", "words", F.posexplode(marks).alias("at", "fingerprint"))


def _content(width: int) -> Column:
    return F.concat_ws(" ", F.slice("words", F.col("at") + 1, width))


def benchmark_windows(documents: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The windows of benchmark items in documents, and in the items themselves.

    The first table has id (the document's identity), at, width and window;
    the second has item, width and window.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(identity().alias("id"), _words().alias("words"))
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), _words().alias("words")).where(F.size("words") > 0)
    widths = items.select(F.least(F.size("words"), F.lit(WINDOW_WORDS)).alias("width")).distinct()
    found, wanted = [], []
    for width in sorted({WINDOW_WORDS} | {row["width"] for row in widths.collect()}):  # ten at most
        long_enough = F.size("words") >= width if width == WINDOW_WORDS else F.size("words") == width
        own = _windows(items.where(long_enough), width)
        wanted.append(own.select(F.col("id").alias("item"), F.lit(width).alias("width"), _content(width).alias("window")))
        marks = own.select("fingerprint").distinct().checkpoint()
        turns = max(1, -(-marks.count() // FINGERPRINTS_AT_ONCE))
        for turn in range(turns):
            some = F.broadcast(marks.where(F.pmod("fingerprint", F.lit(turns)) == turn))
            near = _windows(texts, width).join(some, "fingerprint", "left_semi")
            found.append(near.select("id", "at", F.lit(width).alias("width"), _content(width).alias("window")))
    every = reduce(DataFrame.unionByName, wanted).distinct().checkpoint()
    return reduce(DataFrame.unionByName, found).join(every, ["width", "window"], "left_semi").checkpoint(), every


def _covered() -> Column:
    """How many words the windows in ``spans`` cover together."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n"))

    def add(done: Column, span: Column) -> Column:
        end = F.greatest(done["end"], span["end"])
        return F.struct(end.alias("end"), (done["n"] + end - F.greatest(done["end"], span["at"])).alias("n"))

    return F.aggregate(F.array_sort("spans"), start, add, lambda done: done["n"])


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document occurs in the benchmark.

    Returns doc_id, n_words, n_hit (words inside a window of ten consecutive
    words of an item, or inside a whole item of fewer words), n_items (items
    with such windows), items_sha256 (of their sorted item_ids joined by
    commas) and contaminated (n_hit above 0).

    Null and empty texts have no words and match nothing, on either side; an
    item without item_id still makes words count as hit, but isn't listed.
    Repeated rows each get a row with the same result.  An empty benchmark
    leaves every document clean.
    """
    hits, wanted = benchmark_windows(documents, benchmark)
    report = documents.select("doc_id", identity().alias("id"), F.coalesce(F.regexp_count("text", F.lit(ANY_CASE_WORD)), F.lit(0)).cast("bigint").alias("n_words"))
    spans = hits.groupBy("id").agg(F.collect_list(F.struct("at", (F.col("at") + F.col("width")).alias("end"))).alias("spans"))
    pairs = hits.select("id", "width", "window").distinct().join(wanted, ["width", "window"])
    named = pairs.where("item is not null").select("id", "item").distinct().groupBy("id")
    listed = named.agg(F.count("*").alias("n_items"), F.array_join(F.array_sort(F.collect_list("item")), ",").alias("items"))
    counts = spans.select("id", _covered().alias("n_hit")).join(listed, "id", "left")
    return report.join(counts, "id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
        F.sha2(F.coalesce("items", F.lit("")), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a window of a benchmark item."""
    hits, _ = benchmark_windows(documents, benchmark)
    found = documents.select(identity().alias("id"), F.struct(*(f"`{c}`" for c in documents.columns)).alias("row"))
    return found.join(hits.select("id").distinct(), "id", "left_anti").select("row.*")
