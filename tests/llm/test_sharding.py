from __future__ import annotations

from collections import Counter
from math import comb

import numpy as np

from tiffin.llm.sharding import hypergeometric, matrix_row, shuffle_into_shards


def test_draws_follow_the_distribution():
    rng = np.random.default_rng(3)
    found = Counter(hypergeometric(7, 9, 6, rng) for _ in range(20_000))
    for n in range(7):
        share = comb(7, n) * comb(9, 6 - n) / comb(16, 6)
        assert abs(found[n] / 20_000 - share) < 0.015
    assert hypergeometric(0, 5, 5, rng) == hypergeometric(5, 0, 0, rng) == hypergeometric(0, 0, 0, rng) == 0
    large = [hypergeometric(10**10, 3 * 10**10, 4 * 10**6, rng) for _ in range(50)]
    assert abs(np.mean(large) - 10**6) < 1000 and np.std(large) > 300


def test_matrix_has_exact_sums():
    parts, shards = np.array([0, 5, 17, 1, 40, 3]), np.array([17, 17, 16, 16])
    matrix = np.array([matrix_row(parts, shards, i, 9) for i in range(len(parts))])
    assert (matrix.sum(1) == parts).all() and (matrix.sum(0) == shards).all() and matrix.min() >= 0


def test_shards_are_exact_and_rows_are_kept(spark, documents, odd_rows, monkeypatch):
    monkeypatch.setattr("tiffin.llm.sharding.GROUP_ROWS", 3)
    given = documents(odd_rows).withColumnRenamed("runs", "shard").repartition(5)
    found = shuffle_into_shards(given, 7)
    rows = found.collect()
    kept = [name for name in given.columns if name != "shard"]
    assert found.columns == [*kept, "shard", "slot"]
    assert Counter(map(tuple, found.select(*kept).collect())) == Counter(map(tuple, given.select(*kept).collect()))
    slots = {shard: sorted(r.slot for r in rows if r.shard == shard) for shard in range(7)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert {len(found) for found in slots.values()} <= {len(rows) // 7, len(rows) // 7 + 1}
    assert rows == found.collect()


def test_places_do_not_depend_on_the_order_read(spark):
    given, places = spark.range(40, numPartitions=4), np.zeros(40)
    for seed in range(12):
        for id, shard, slot in shuffle_into_shards(given, 2, seed).collect():
            places[id] += 20 * shard + slot
    parts = places.reshape(4, 10).mean(1) / 12
    assert np.abs(parts - 19.5).max() < 4.5  # over four standard deviations


def test_few_or_no_documents(spark, documents):
    assert shuffle_into_shards(documents([]), 4).count() == 0
    found = shuffle_into_shards(documents([(1, None), (2, "")]), 4).collect()
    assert len({r.shard for r in found}) == 2 and {r.slot for r in found} == {0}
