"""Mix the sources of a corpus to target weights by pivotal rounding.

Each source has a target number of words, so each of its documents is wanted a
certain, usually fractional, number of times.  The whole part is taken as it
is.  The fractional parts are rounded together: two documents meet, and one
hands its probability to the other at random until one of them is 0 or 1;
the other one meets the next.  This keeps every document's expected count and
nearly fixes the total.  Groups of documents are rounded side by side, and the
document that each group leaves open goes on to the next level of a tree.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.columns import chosen_once, identity
from tiffin.llm.texts import mix
from tiffin.session import checkpoint_root

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"
#: Documents, or open documents of groups, that are rounded in one group.
GROUP_ROWS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """source, source_size, n_docs and target of each source.

    Sources in order of their name, null last, get the weights in turn and
    share the words of all sources by weight.  No target goes above
    ``max_copies`` times the source's size; the others share the excess.
    """
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
        .orderBy(F.col("source").asc_nulls_last())
        .select("*", F.monotonically_increasing_id().alias("id"))
        .checkpoint()
    )
    part = F.shiftright("id", 33)  # the partition; the lower bits count its rows
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sources.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    place = (F.col("before") + F.col("id").bitwiseAND(F.lit((1 << 33) - 1))) % len(weights)
    weighed = (
        sources.join(parts, part == parts["part"])
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), place.cast("int")).cast("double"))
        .withColumn("most", F.col("source_size") * float(max_copies))
        .select("source", "source_size", "n_docs", "weight", "most")
        .checkpoint()
    )
    total, weight = weighed.agg(F.sum("source_size"), F.sum("weight")).first()
    level, before_level = (total or 0) / (weight or 1), -1.0
    while level > before_level:  # ends when no further source is above its limit
        full = F.col("most") <= F.lit(level) * F.col("weight")
        taken, weight = weighed.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        before_level, level = level, (total - (taken or 0)) / weight if weight else level
    return weighed.select("source", "source_size", "n_docs", F.least("most", F.lit(level) * F.col("weight")).alias("target"))


def round_pairs(chance: np.ndarray, draw: np.ndarray) -> tuple[np.ndarray, int]:
    """Round all but one of the chances to 0 or 1: the chances after it, and the open one's place (-1: none)."""
    out, at = chance.tolist(), -1
    for i, (q, u) in enumerate(zip(out, draw.tolist(), strict=True)):
        if at < 0:
            at = i if 0 < q < 1 else -1
            continue
        p = out[at]
        both = p + q
        if both < 1:
            keeps, out[at], out[i] = u * both < p, 0.0, 0.0
            at = at if keeps else i
            out[at] = both
        else:
            first = u * (2 - both) < 1 - q
            out[at], out[i] = (1.0, both - 1) if first else (both - 1, 1.0)
            at = i if first else at
        if not 1e-9 < out[at] < 1 - 1e-9:
            out[at], at = float(round(out[at])), -1
    return np.array(out), at


def _rounder(level: int, last: bool):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "draw"], ascending=[False, True], ignore_index=True)
        draw = mix(group["draw"].to_numpy().view(np.uint64) + np.uint64(level)) / 2.0**64
        chance, at = round_pairs(group["chance"].to_numpy(), draw)
        if at >= 0 and last:
            chance[at] = float(mix(np.array([group["draw"][at] ^ 0x5851F42D4C957F2D]).view(np.uint64))[0] / 2.0**64 < chance[at])
        return group.assign(chance=chance, open=(np.arange(len(group)) == at) & (not last))

    return run


def mix_sources(
    documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 0
) -> DataFrame:
    """How often the mix takes each document.

    Returns id (the document's identity: doc_id and a hash of the text), source, size (words of the text), source_size and target
    (words of its source, and how many of them are wanted), copies and taken
    (copies times size).  Equal input and seed give equal results, however
    the rows are stored.

    Null and empty texts have size 0 and nothing to take.  A null source is a
    source of its own.  Repeated rows are documents of their own, each with
    its own count.
    """
    checkpoint_root(documents.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sizes = documents.select(identity().alias("id"), "source", size.alias("size")).checkpoint()
    targets = source_targets(sizes, weights, max_copies)
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    every = (
        sizes.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .drop("s")
        .withColumn("whole", F.floor(wanted + 1e-12))
        .withColumn("chance", F.greatest(wanted - F.col("whole"), F.lit(0.0)))
        .withColumn("draw", F.xxhash64("id", F.lit(seed)))
        .withColumn("part", F.pmod("draw", F.ceil(F.col("n_docs") / GROUP_ROWS)))
        .withColumn("open", (F.col("chance") > 0) & (F.col("size") > 0))
    )
    schema = every.schema
    done = [every.where("not open").withColumn("chance", F.lit(0.0))]
    most = targets.agg(F.max("n_docs")).first()[0] or 0
    levels = 1 + max(0, math.ceil(math.log(max(1, most / GROUP_ROWS), GROUP_ROWS)))
    rest = every.where("open")
    for level in range(levels):
        last = level == levels - 1
        rounded = rest.groupBy("source", "part").applyInPandas(_rounder(level, last), schema).checkpoint()
        done.append(rounded.where("not open"))
        rest = rounded.where("open").withColumn("part", F.floor(F.col("part") / GROUP_ROWS))
    copies = F.col("whole") + F.col("chance").cast("bigint")
    return reduce(DataFrame.unionByName, done).select(
        "id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def mixed(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """The documents that the mix takes, with the column copies: how often each is to be read.

    Rows that repeat a document are joined to one with the sum of their copies.
    """
    taken = mix_sources(documents, weights, max_copies, seed).groupBy("id")
    counts = taken.agg(F.count("*").alias("n"), F.sum("copies").alias("copies")).where("copies > 0")
    return chosen_once(documents.drop("copies"), counts)
