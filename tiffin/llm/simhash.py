"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if it is set in over half the hashes
of the text's word shingles.  Documents whose fingerprints differ in at most a
few bits are linked.  The search deals the distinct fingerprints out by the
values of two of six bit blocks: when four bits differ, two blocks are left
untouched, so every link is found in some bucket.  The buckets of a task share
an index.  Within a bucket, fingerprints are sorted by their rank in the Gray
code, where neighbours differ in few bits.  Upper index nodes hold the bits
that all fingerprints below them share; a node whose shared bits already
differ too much from a fingerprint, or that lies outside its bucket, is dropped
with everything below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.columns import chosen_once, identity
from tiffin.llm.components import components
from tiffin.llm.texts import encoded, pieces
from tiffin.session import checkpoint_root

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_FAN = 16
_PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, as a signed 64-bit integer."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    hashes = np.fromiter((digest(line[i:j], SEED) for i, j in spans), np.uint64, len(words) - last)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at : at + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """id (the document's identity) and fingerprint (a bigint) of every document.

    Words are separated by ASCII white space, with A-Z lower-cased.  A text
    with fewer words than a shingle is one shingle; null and empty texts have
    fingerprint 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, 1):
            found = [fingerprint(x, shingle_words) for x in encoded(piece.column(1))]
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(found, pa.int64())], ["id", "fingerprint"])

    texts = documents.select(identity().alias("id"), "text")
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, fingerprint bigint")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _index(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels of nodes from the leaves up: shared bit values, and which bits are shared."""
    ones, zeros = codes, ~codes
    levels = [(ones, ones | zeros)]
    while len(ones) > 1:
        cuts = np.arange(0, len(ones), _FAN)
        ones, zeros = np.bitwise_and.reduceat(ones, cuts), np.bitwise_and.reduceat(zeros, cuts)
        levels.append((ones, ones | zeros))
    return levels


def bucket_links(key: np.ndarray, codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all codes within ``distance`` bits that have the same key.

    Rows are distinct, sorted by key, and in Gray order within a key.
    Neighbours in that order are linked first and form runs; between two runs,
    one link is returned for each part of the search that finds any.
    """
    n = len(codes)
    same = key[1:] == key[:-1]
    close = same & (np.bitwise_count(codes[1:] ^ codes[:-1]) <= distance)
    run = np.concatenate([[0], np.cumsum(~close)])
    left, right = [np.flatnonzero(close)], [np.flatnonzero(close) + 1]
    ends = np.append(np.flatnonzero(~same), n - 1)
    later = run[np.repeat(ends, np.diff(ends, prepend=-1))] > run  # the others have no more runs in their bucket
    searching = np.flatnonzero(later)
    levels = _index(codes)
    step = max(1, _PAIRS_AT_ONCE // (_FAN * 8))
    for at in range(0, len(searching), step):
        query = searching[at : at + step]
        node = np.zeros(len(query), np.int64)
        for height in range(len(levels) - 1, -1, -1):
            values, shared = levels[height]
            first, last = node * _FAN**height, np.minimum((node + 1) * _FAN**height, n) - 1
            keep = (run[last] > run[query]) & (key[first] <= key[query])  # later runs only: earlier ones have looked here
            keep &= np.bitwise_count((codes[query] ^ values[node]) & shared[node]) <= distance
            query, node = query[keep], node[keep]
            if height:
                below = len(levels[height - 1][0])
                query = np.repeat(query, _FAN)
                node = (node[:, None] * _FAN + np.arange(_FAN)).ravel()
                query, node = query[node < below], node[node < below]
        query, node = query[key[query] == key[node]], node[key[query] == key[node]]
        pairs = run[query] * np.int64(run[-1] + 1) + run[node]
        _, once = np.unique(pairs, return_index=True)
        left.append(query[once])
        right.append(node[once])
    return np.concatenate(left), np.concatenate(right)


def _blocks(count: int) -> list[int]:
    """Bit masks that cut 64 bits into ``count`` blocks."""
    edges = [round(i * 64 / count) for i in range(count + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]


def fingerprint_links(codes: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links a, b that connect fingerprints of at most ``distance`` differing bits.

    ``codes`` has one distinct non-null bigint column, fingerprint.
    """
    masks = [sum(pair) for pair in combinations(_blocks(distance + 2), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    dealt = codes.select(
        "fingerprint",
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint")) for m in signed))).alias("part", "bits"),
    ).select(F.xxhash64("part", "bits").alias("bucket"), "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, code = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in chain(batches, [None]):
            if batch is not None:
                key = np.concatenate([key, np.asarray(batch.column(0))])
                code = np.concatenate([code, np.asarray(batch.column(1)).view(np.uint64)])
                whole = int(np.searchsorted(key, key[-1])) if len(key) else 0  # the last bucket may go on
            else:
                whole = len(key)
            if whole:
                yield _found(key[:whole], code[:whole], distance)
                key, code = key[whole:], code[whole:]

    return (
        dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "a bigint, b bigint").distinct()
    )


def _found(key: np.ndarray, code: np.ndarray, distance: int) -> pa.RecordBatch:
    order = np.lexsort([gray_rank(code), key])
    key, code = key[order], code[order]
    links = bucket_links(key, code, distance)
    return pa.RecordBatch.from_arrays([pa.array(code[rows].view(np.int64)) for rows in links], ["a", "b"])


def _grouped(documents: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """id, fingerprint and first (the least identity of its component) of every document."""
    checkpoint_root(documents.sparkSession)
    prints = fingerprints(documents, shingle_words).checkpoint()
    codes = prints.groupBy("fingerprint").agg(F.min("id").alias("first")).checkpoint()
    group = components(fingerprint_links(codes.select("fingerprint"), distance))
    named = codes.join(group, codes["fingerprint"] == group["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    first = named.groupBy("component").agg(F.min("first").alias("first"), F.min("first.doc_id").alias("component_id"))
    return prints.join(named.drop("first").join(first, "component").drop("component"), "fingerprint")


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    A component holds all documents that links reach from one another, equal
    fingerprints included; component_id is its smallest doc_id, or null if
    none of its documents has one.  Repeated rows each get a row; an empty
    table gives an empty result.
    """
    return _grouped(documents, shingle_words, distance).select(
        "id.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """``documents`` with only the first one, by doc_id, of each component."""
    grouped = _grouped(documents, shingle_words, distance)
    kept = grouped.where(F.col("id") == F.col("first")).groupBy("id").agg(F.count("*").alias("n"))
    return chosen_once(documents, kept)
