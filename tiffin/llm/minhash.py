"""MinHash fingerprints of documents, and how alike documents are by them.

A text is the set of its runs of five words.  Each run has a 32-bit hash, which
128 random permutations (multiply by an odd number and add) map to other
numbers.  The fingerprint has 16 bits of a hash of the least number under each permutation.  The
share of equal places in two fingerprints estimates the Jaccard similarity of
the two sets.

Near-duplicates are found by bands of the fingerprint.  Texts that agree in all
places of some band are candidates if their whole fingerprints agree well too;
pages that share no more than their menus do not.  Candidates are linked if
their sets are similar enough themselves.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tiffin.llm.components import components
from tiffin.llm.texts import Words, encoded, mix, pieces, run_hashes
from tiffin.session import checkpoint_root

SHINGLE_WORDS = 5
PERMUTATIONS = 128
#: Bytes of text whose shingles are hashed at once, so that they stay in the processor's cache.
BYTES_AT_ONCE = 1 << 18
#: Jaccard similarity from which two texts are near-duplicates.
SIMILARITY = 0.8
#: Places in a band.  Texts of similarity 0.8 share one of the 25 bands in all but 5 of 100,000 cases.
BAND_PLACES = 5
#: Texts of one band that a task holds at once.
BAND_TEXTS = 50_000
#: Texts, and runs of words in them, that are compared with each other at once.
TILE_TEXTS = 1_000
TILE_SHINGLES = 4_000_000

_RNG = np.random.default_rng(7)
_FACTORS = _RNG.integers(0, 2**32, PERMUTATIONS, dtype=np.uint32) | np.uint32(1)
_OFFSETS = _RNG.integers(0, 2**32, PERMUTATIONS, dtype=np.uint32)


def _shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of words of all texts, some repeated, and where those of each text begin."""
    words = Words(texts)
    counts, firsts = np.diff(words.first), words.first[:-1]
    hashes = words.hashes()
    shingles = np.zeros(len(hashes), np.uint64)
    runs = run_hashes(hashes, SHINGLE_WORDS)
    shingles[: len(runs)] = runs
    for i in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):  # a text of few words is one shingle
        shingles[firsts[i]] = run_hashes(hashes[firsts[i] : firsts[i] + counts[i]], int(counts[i]))[0]
    text = np.repeat(np.arange(len(texts)), counts)
    over = np.arange(len(hashes)) - firsts[text] > np.maximum(counts - SHINGLE_WORDS, 0)[text]
    shingles[over] = shingles[firsts[text[over]]]  # runs into the next text don't count
    return shingles, words.first


def _least(texts: list[bytes]) -> np.ndarray:
    shingles, first = _shingles(texts)
    out = np.full((len(texts), PERMUTATIONS), 0xFFFF, np.uint16)
    full = np.flatnonzero(np.diff(first))
    if not len(full):
        return out
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(PERMUTATIONS):
        least = np.minimum.reduceat(x * _FACTORS[i] + _OFFSETS[i], first[full])
        out[full, i] = mix(least.astype(np.uint64)) & np.uint64(0xFFFF)  # those of long texts differ in few bits
    return out


def signatures(texts: list[bytes]) -> np.ndarray:
    """A row of 128 numbers of 16 bits for each text; all are 65535 if it has no words."""
    found, start, size = [np.zeros((0, PERMUTATIONS), np.uint16)], 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BYTES_AT_ONCE or i == len(texts) - 1:
            found.append(_least(texts[start : i + 1]))
            start, size = i + 1, 0
    return np.concatenate(found)


def _packed(signature: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in signature.astype(">u2")], pa.binary())


def _edited(text: str, after: str) -> str:
    """The text with its last quarter replaced by the beginning of the one after it."""
    n = len(text) // 4
    return text[: len(text) - n] + after[:n]


RESULT = (
    "n_chars bigint, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"
)


def _compare(ids: list, texts: list[str]) -> list[pa.Array]:
    """Results for all texts but the last, each compared with the next."""
    raw = signatures([t.encode() for t in texts])
    edited = [_edited(a, b).encode() for a, b in zip(texts, texts[1:], strict=False)]
    changed = signatures(edited)
    return [
        pa.array(ids[:-1]),
        pa.array([len(t) for t in texts[:-1]], pa.int64()),
        pa.array([hashlib.sha256(t).digest() for t in edited], pa.binary()),
        _packed(raw[:-1]),
        _packed(changed),
        pa.array((raw[:-1] == changed).mean(axis=1)),
        pa.array((raw[:-1] == raw[1:]).mean(axis=1)),
    ]


def _in_turn(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Pieces of consecutive rows; each begins with the last row of the one before."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            ids.append(doc_id)
            texts.append(text or "")
            size += len(texts[-1])
            if size > 2_000_000 and len(ids) > 1:
                yield ids, texts
                ids, texts, size = ids[-1:], texts[-1:], 0
    yield ids, texts


def fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited version of it.

    In the edited text, the last quarter (rounded down) is replaced by as many
    characters from the beginning of the next document in order of doc_id; the
    first one follows the last.  Returns doc_id, n_chars, edited_sha256,
    fingerprint and edited_fingerprint (512 hex digits each), and near_edited
    and near_next: how alike the document is to the edited text and to the
    next document, from 0 to 1.

    A null text counts as empty; texts without words are all alike.  A null
    doc_id comes first, and rows that share a doc_id are ordered by a hash of
    their text.  A single document is its own next one.
    """
    checkpoint_root(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *(field.split()[0] for field in RESULT.split(", "))]

    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Results within a partition; its first and last rows come along with their texts."""
        first = None
        for ids, texts in _in_turn(batches):
            if first is None and ids:
                first = (ids[0], texts[0])
            if len(ids) > 1:
                none = pa.nulls(len(ids) - 1)
                yield pa.RecordBatch.from_arrays([*_compare(ids, texts), none.cast(pa.string()), none.cast(pa.bool_())], [*names, "edge", "last"])
        if first:
            ends = [pa.array([first[0], ids[-1]], documents_type), *(pa.nulls(2, t) for t in result_types)]
            yield pa.RecordBatch.from_arrays([*ends, pa.array([first[1], texts[-1]], pa.string()), pa.array([False, True])], [*names, "edge", "last"])

    documents_type = to_arrow_type(documents.schema["doc_id"].dataType)
    result_types = [pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.float64(), pa.float64()]
    order = ["doc_id", "tie"]
    ranged = documents.select("doc_id", "text", F.xxhash64("text").alias("tie")).repartitionByRange(*order).sortWithinPartitions(*order)
    found = (
        ranged.select("doc_id", "text")
        .mapInArrow(inside, f"doc_id {kind}, {RESULT}, edge string, last boolean")
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    # Two rows for each partition: its last document meets the first one of the next partition.
    edges = found.where("last is not null").select("doc_id", "edge", "last", "part")
    firsts = edges.where("not last").select(F.col("part").alias("at"), F.col("edge").alias("after"))
    round_trip = Window.orderBy("at")
    following = firsts.select(
        F.lag("at").over(round_trip).alias("before"), F.max("at").over(Window.partitionBy()).alias("end"), "after"
    )
    pairs = edges.where("last").join(following, F.col("part") == F.coalesce("before", "end")).select("doc_id", "edge", "after")

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, after in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                result = _compare([doc_id, None], [text, after])
                yield pa.RecordBatch.from_arrays([pa.array([doc_id], documents_type), *result[1:]], names)

    results = found.where("last is null").select(*names).unionByName(pairs.mapInArrow(across, f"doc_id {kind}, {RESULT}"))
    digests = {name: F.lower(F.hex(name)) for name in ("edited_sha256", "fingerprint", "edited_fingerprint")}
    return results.withColumns(digests)


def _bands(signature: np.ndarray) -> np.ndarray:
    """A hash of each band of each signature, different for equal bands at different places."""
    count = PERMUTATIONS // BAND_PLACES
    places = signature[:, : count * BAND_PLACES].reshape(len(signature), count, BAND_PLACES).astype(np.uint64)
    out = np.tile(np.arange(1, count + 1, dtype=np.uint64), (len(signature), 1))
    for i in range(BAND_PLACES):
        out = mix((out << np.uint64(16)) + places[:, :, i] ^ out >> np.uint64(48))
    return out.view(np.int64)


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many numbers each two of the sets have in common."""
    out = np.zeros((len(sets), len(sets)))
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, code, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(n > 1) - 1
    owner, code = owner[n[code] > 1], column[code[n[code] > 1]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    width = 4096
    for start in range(0, int(code[-1]) + 1 if len(code) else 0, width):
        i, j = np.searchsorted(code, [start, start + width])
        holds = np.zeros((len(sets), min(width, int(code[-1]) + 1 - start)), np.float32)
        holds[owner[i:j], code[i:j] - start] = 1
        out += holds @ holds.T
    return out


def _linked(near: np.ndarray) -> np.ndarray:
    """The first member of the group of each row of a symmetric table of links."""
    label = np.arange(len(near))
    while True:
        least = np.minimum(label, np.where(near, label, len(near)).min(axis=1))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _alike(key: np.ndarray, prints: np.ndarray, least: int) -> np.ndarray:
    """An earlier or the same row for each, connecting rows of equal (sorted) keys whose prints agree in ``least`` places."""
    group = at = np.arange(len(key))
    for shift in range(1, len(key)):  # rows that lie 1, 2, ... apart
        at = at[at + shift < len(key)]
        at = at[key[at] == key[at + shift]]
        if not len(at):
            break
        apart = at[group[at] != group[at + shift]]
        near = apart[(prints[apart] == prints[apart + shift]).sum(axis=1) >= least]
        while len(near):
            a, b = group[near], group[near + shift]
            joined = np.arange(len(key))
            joined[np.maximum(a, b)] = np.minimum(a, b)
            while (joined[joined] != joined).any():
                joined = joined[joined]
            group = joined[group]
            near = near[group[near] != group[near + shift]]  # one of several links of a group counts at a time
    return group


def _candidates(texts: DataFrame, similarity: float) -> DataFrame:
    """node and component of all texts that are likely to have near-duplicates; ``texts`` has node and text.

    Two texts of a band are connected if their fingerprints agree in as many
    places as those of similar texts do in all but 3 of 100,000 cases.
    """
    least = math.floor(PERMUTATIONS * similarity - 4 * math.sqrt(PERMUTATIONS * similarity * (1 - similarity)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, 1):
            found = signatures(encoded(piece.column(1)))
            bands = _bands(found)
            starts = pa.array(np.arange(len(bands) + 1, dtype=np.int32) * bands.shape[1])
            column = pa.ListArray.from_arrays(starts, pa.array(bands.ravel()))
            prints = pa.array([row.tobytes() for row in found.astype(np.uint8)], pa.binary())  # 8 bits of each place
            yield pa.RecordBatch.from_arrays([piece.column(0), column, prints], ["node", "bands", "print"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, node, prints = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, PERMUTATIONS), np.uint8)
        for batch in chain(batches, [None]):
            if batch is not None:
                key = np.concatenate([key, np.asarray(batch.column(0))])
                node = np.concatenate([node, np.asarray(batch.column(1))])
                more = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, PERMUTATIONS)
                prints = np.concatenate([prints, more])
            whole = len(key) if batch is None else int(np.searchsorted(key, key[-1])) if len(key) else 0  # the last one may go on
            if whole:
                first = _alike(key[:whole], prints[:whole], least)
                linked = np.flatnonzero(first != np.arange(whole))
                yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[first[linked]])], ["a", "b"])
                key, node, prints = key[whole:], node[whole:], prints[whole:]

    found = texts.select("node", "text").mapInArrow(run, "node bigint, bands array<bigint>, print binary")
    distinct = found.groupBy("node").agg(F.first("bands").alias("bands"), F.first("print").alias("print")).checkpoint()
    dealt = distinct.select("node", F.explode("bands").alias("band"))
    # The texts of a large band are dealt out to parts, and each two parts meet.
    parts = F.when(F.col("n") > BAND_TEXTS, F.ceil(F.col("n") / BAND_TEXTS * 2)).otherwise(1)
    shared = dealt.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band", parts.alias("parts"))
    part = F.pmod("node", "parts")
    others = F.when(F.col("parts") == 1, F.array(part)).otherwise(F.array_remove(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1), part))
    met = dealt.join(shared, "band").select("node", "band", part.alias("part"), F.explode(others).alias("other"))
    keyed = met.select("node", F.xxhash64("band", F.least("part", "other"), F.greatest("part", "other")).alias("key"))
    rows = keyed.join(distinct.select("node", "print"), "node").select("key", "node", "print")
    found = components(rows.repartition("key").sortWithinPartitions("key").mapInArrow(links, "a bigint, b bigint"))
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())


def _compared(texts: DataFrame, candidates: DataFrame, similarity: float) -> DataFrame:
    """Texts compared with all others of their component: node, first (a text it is linked with, or itself) and n_links.

    A component of many texts is cut into parts, and each two parts are
    compared in a task of their own; a text then has a row for each part.
    """

    def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, 2):
            shingles, first = _shingles(encoded(piece.column(2)))
            sets = [np.unique(shingles[i:j]) for i, j in zip(first, first[1:], strict=False)]
            columns = [pa.array([x.tobytes() for x in sets], pa.binary()), pa.array([len(x) for x in sets], pa.int64())]
            yield pa.RecordBatch.from_arrays([piece.column(0), piece.column(1), *columns], ["node", "component", "shingles", "n"])

    def compare(table: pa.Table) -> pa.Table:
        node, part = table["node"].to_numpy(), table["part"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        size, both = np.array([len(x) for x in sets]), _shared(sets)
        either = size[:, None] + size - both
        near = np.where(either > 0, both / np.maximum(either, 1), 1.0) >= similarity
        near &= (part[:, None] != part) | (table["low"][0].as_py() == table["high"][0].as_py())
        np.fill_diagonal(near, False)
        return pa.table({"node": node, "first": node[_linked(near)], "n_links": near.sum(axis=1)})

    sets = (
        texts.join(candidates, "node")
        .select("node", "component", "text")
        .mapInArrow(shingle_sets, "node bigint, component bigint, shingles binary, n bigint")
        .groupBy("node")
        .agg(*(F.first(name).alias(name) for name in ("component", "shingles", "n")))
        .checkpoint()
    )
    parts = sets.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / TILE_TEXTS * 2, F.sum("n") / TILE_SHINGLES * 2, F.lit(1.0))).alias("parts")
    )
    parts = parts.withColumn("parts", F.when(F.col("parts") > 2, F.col("parts")).otherwise(1))
    tiles = (
        sets.join(parts, "component")
        .withColumn("part", F.expr("pmod(node, parts)"))
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
        .select("node", "shingles", "component", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )
    return tiles.groupBy("component", "low", "high").applyInArrow(compare, "node bigint, first bigint, n_links bigint")


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, class_id and n_links of every document.

    Two texts are linked if the Jaccard similarity of their sets of word runs
    is at least ``similarity``; n_links is the number of other distinct texts
    that a text is linked with.  A class holds all documents that links reach
    from one another, equal texts included; class_id is its smallest doc_id,
    or null if none of its documents has one.  A null text counts as empty;
    texts without words are all alike.  Repeated rows each get a row.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("node", F.xxhash64("text"))
    compared = _compared(texts, _candidates(texts, similarity), similarity).checkpoint()
    links = compared.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    group = components(compared.select(F.col("node").alias("a"), F.col("first").alias("b")))
    named = (
        texts.select("doc_id", "node")
        .join(links.join(group, "node", "left"), "node", "left")
        .select("doc_id", F.coalesce("component", "node").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )
    first = named.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return named.join(first, "component").select("doc_id", "class_id", "n_links")
