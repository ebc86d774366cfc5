"""A uniform shuffle of documents into shards of exact sizes.

The documents are written once as they are read, with their part (the task that
read them) and place in it.  A communication matrix then says how many documents
of each part go to each shard.  It is drawn as if all documents had been shuffled
at once (a multivariate hypergeometric distribution), so shard sizes are exact
and every arrangement is equally likely.  No process holds the matrix: parts are
halved again and again, each half gets its share of every shard, and a task
follows only the halves that lead to its part.  Each part deals its
documents out in random order, they are exchanged, and shards are shuffled again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.session import new_run_dir

#: Documents of a shard that are put in order by one task.
GROUP_ROWS = 1 << 16
_PLACE_BITS = 33


def hypergeometric(good: int, bad: int, drawn: int, rng: np.random.Generator) -> int:
    """How many of ``drawn`` items are good, for numbers of any size.

    Probabilities are summed over all counts within 12 standard deviations.
    """
    total = good + bad
    mean, most = drawn * good / max(total, 1), min(good, drawn)
    spread = 12 * (mean * (bad / max(total, 1)) * (total - drawn) / max(total - 1, 1)) ** 0.5 + 12
    first = max(0, drawn - bad, int(mean - spread))
    n = np.arange(first, min(most, int(mean + spread)) + 1, dtype=float)
    steps = np.log((good - n[:-1]) * (drawn - n[:-1])) - np.log(n[1:] * (bad - drawn + n[1:]))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    sums = np.cumsum(np.exp(logs - logs.max()))
    return first + int(np.searchsorted(sums, rng.random() * sums[-1], "right"))


def _share(shards: np.ndarray, drawn: int, rng: np.random.Generator) -> np.ndarray:
    """How many of ``drawn`` documents go to each shard, of the places left in ``shards``."""
    share, left = np.zeros_like(shards), int(shards.sum())
    for i, places in enumerate(shards.tolist()):
        left -= places
        share[i] = hypergeometric(places, left, drawn, rng)
        drawn -= int(share[i])
    return share


def matrix_row(parts: np.ndarray, shards: np.ndarray, part: int, seed: int) -> np.ndarray:
    """How many documents of ``part`` go to each shard.

    ``parts`` and ``shards`` hold the sizes of all of them.  Calls with equal
    arguments agree, so the rows of all parts add up to ``shards``.
    """
    first, last, left = 0, len(parts), shards
    while last - first > 1:
        middle = (first + last) // 2
        share = _share(left, int(parts[first:middle].sum()), np.random.default_rng([seed, first, last]))
        if part < middle:
            last, left = middle, share
        else:
            first, left = middle, left - share
    return left


def shuffle_into_shards(documents: DataFrame, shards: int, seed: int = 1) -> DataFrame:
    """``documents`` with ``shard`` (from 0) and ``slot`` (the place in its shard, from 0).

    Shard sizes differ by one at most; with fewer documents than shards, some stay
    empty.  Any columns are taken as they are, nulls and repeated rows included;
    columns named shard or slot are replaced.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "shards") + "/parts"
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    row = F.struct(*(f"`{name}`" for name in documents.columns if name not in ("shard", "slot")))
    documents.select(row.alias("row"), F.spark_partition_id().alias("part"), place.alias("place")).write.parquet(folder)
    written = spark.read.parquet(folder)

    sizes = sorted(written.groupBy("part").count().collect())  # a number for each task that read documents
    parts, at = np.array([n for _, n in sizes], np.int64), {part: i for i, (part, _) in enumerate(sizes)}
    total = int(parts.sum())
    wanted = np.full(shards, total // shards, np.int64)
    wanted[: total % shards] += 1
    groups = -(-int(wanted[0]) // GROUP_ROWS) or 1

    @F.pandas_udf("shard int, part_of_shard int, rank bigint")
    def dealt(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        current = None
        for part, place in batches:
            found = np.zeros((3, len(part)), np.int64)
            for number in part.unique():
                if number != current:
                    current, rng = number, np.random.default_rng([seed, number])
                    row = matrix_row(parts, wanted, at[number], seed)
                    order = rng.permutation(np.repeat(np.arange(shards, dtype=np.int32), row))
                    ranks = rng.integers(0, 1 << 62, len(order))
                here = (part == number).to_numpy()
                places = place.to_numpy()[here]
                found[0, here], found[2, here] = order[places], ranks[places]
            found[1] = found[2] // -(-(1 << 62) // groups)
            yield pd.DataFrame({"shard": found[0], "part_of_shard": found[1], "rank": found[2]})

    group = ["shard", "part_of_shard"]
    counts = written.select(dealt("part", "place").alias("to")).groupBy(*(f"to.{name}" for name in group)).count()
    earlier = Window.partitionBy("shard").orderBy("part_of_shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*group, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    placed = written.select("row", "part", "place", dealt("part", "place").alias("to")).select("row", "part", "place", "to.*")
    number = F.row_number().over(Window.partitionBy(*group).orderBy("rank", "part", "place"))
    numbered = placed.withColumn("number", number).join(starts, group)
    return numbered.select("row.*", "shard", (F.col("start") + F.col("number") - 1).alias("slot"))
