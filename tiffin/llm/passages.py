"""Passages that documents repeat from earlier ones, found with fixed blocks.

Every document is cut into blocks of seven words that don't overlap; these are
the index.  Every run of seven words, at any place, is looked up in it.  A
shared passage of thirteen words holds a whole block wherever the blocks of
its first document lie, so no such passage is missed.  The windows of
thirteen words around the hits are then compared themselves, which extends
the hits to exact repeats of thirteen words or more.

Texts are handled in chunks.  A chunk sends each hash once, packed with
others in one binary value for each bucket of hashes, and gets back those that
it has to look at.  A passage that very many documents share is thus sent once
for each chunk, not once for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.texts import Words, encoded, run_hashes

WINDOW_WORDS = 13
BLOCK_WORDS = (WINDOW_WORDS + 1) // 2
#: Bytes of text in a chunk, and chunks whose hashes make up a bucket.
CHUNK_BYTES = 8 << 20
CHUNKS_A_BUCKET = 3

_ANCHOR, _SHARED = np.uint64(1), np.uint64(2)  # flags in the lowest bits of a packed hash
_HASH = ~np.uint64(3)
_FORTY_BITS = np.uint64((1 << 40) - 4)


class Chunk:
    """The documents of a chunk in order of doc_id, and hashes of their runs of words."""

    def __init__(self, table: pa.Table):
        table = table.combine_chunks().sort_by([("rank", "ascending")])
        self.ids, self.rank = table["doc_id"], table["rank"].to_numpy()
        self.texts = encoded(table["text"].combine_chunks() if isinstance(table["text"], pa.ChunkedArray) else table["text"])
        self.words = Words(self.texts)
        self.hashes = self.words.hashes()
        self.counts = np.diff(self.words.first)
        self.doc = np.repeat(np.arange(len(self.texts)), self.counts)
        self.place = np.arange(len(self.doc)) - self.words.first[self.doc]

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of ``length`` words start that stay inside a document, and their hashes."""
        at = np.flatnonzero(self.place + length <= self.counts[self.doc])
        return at, run_hashes(self.hashes, length)[at]


def _once(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort order of hashes (equal ones in their order), and where each distinct one starts."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    return order, np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])


def _pack40(values: np.ndarray) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpack40(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 5, 8), np.uint8)
    out[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return out.reshape(-1).view("<u8")


def _rows(chunk: int, bucket: np.ndarray, pack, names: list[str]) -> pa.Table:
    """A row for each bucket; ``bucket`` is sorted and pack(i, j) gives the values of its entries i to j - 1."""
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)])
    rows = [(int(bucket[i]), chunk, *pack(i, j)) for i, j in zip(starts, [*starts[1:], len(bucket)], strict=True)]
    kinds = [pa.int64(), pa.int64(), *[pa.binary()] * (len(names) - 2)]
    return pa.table([pa.array(x, t) for x, t in zip(list(zip(*rows, strict=True)) or [[]] * len(names), kinds, strict=True)], names)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> np.uint64(40)).astype(np.int64) % buckets


def _send_blocks(table: pa.Table, buckets: int) -> pa.Table:
    """The distinct runs of a chunk: is it a block of some document, and do several documents have it?"""
    chunk = Chunk(table)
    at, hashes = chunk.runs(BLOCK_WORDS)
    order, first = _once(hashes)
    anchor = np.logical_or.reduceat(chunk.place[at[order]] % BLOCK_WORDS == 0, first) if len(first) else first
    doc = chunk.doc[at[order]]
    shared = doc[first] != doc[np.append(first[1:], len(doc))[: len(first)] - 1]
    values = hashes[order][first]
    bucket = _bucket(values, buckets)
    values = (values & _FORTY_BITS) | anchor * _ANCHOR | shared * _SHARED
    by_bucket = np.argsort(bucket, kind="stable")
    values = values[by_bucket]
    return _rows(table["chunk"][0].as_py(), bucket[by_bucket], lambda i, j: (_pack40(values[i:j]),), ["bucket", "chunk", "hashes"])


def _match_blocks(table: pa.Table) -> pa.Table:
    """For each chunk, its runs that are a block somewhere and occur in two documents or more."""
    parts = [_unpack40(x) for x in table["hashes"].to_pylist()]
    sizes = [len(p) for p in parts]
    values = np.concatenate(parts)
    order, first = _once(values & _HASH)
    flags = np.bitwise_or.reduceat(values[order], first)
    times = np.diff(np.append(first, len(values)))
    hit = ((flags & _ANCHOR) > 0) & ((times > 1) | ((flags & _SHARED) > 0))
    keep = np.zeros(len(values), bool)
    keep[order] = np.repeat(hit, times)
    cuts = np.cumsum([0, *sizes])
    found = [_pack40(values[i:j][keep[i:j]]) for i, j in zip(cuts, cuts[1:], strict=False)]
    return pa.table([table["chunk"], pa.array(found, pa.binary())], ["chunk", "hashes"])


def _windows(chunk: Chunk, hits: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Where the windows around the hits start, and their hashes."""
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(_unpack40, hits["hashes"].to_pylist())]) & _HASH)
    at, hashes = chunk.runs(BLOCK_WORDS)
    hit = np.zeros(len(chunk.doc) + 1, np.int64)
    if len(known):
        value = hashes & _FORTY_BITS
        hit[at[known[np.minimum(np.searchsorted(known, value), len(known) - 1)] == value] + 1] = 1
    hit = np.cumsum(hit)
    at, hashes = chunk.runs(WINDOW_WORDS)
    near = hit[at + WINDOW_WORDS - BLOCK_WORDS + 1] > hit[at]
    return at[near], hashes[near]


def _grouped_by_rank(hashes: np.ndarray, rank: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Hashes with a rank each, packed by runs of equal ranks."""
    order = np.argsort(rank, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(rank[order]) != 0)[: len(rank)])
    counts = np.diff(np.append(starts, len(rank))).astype(np.uint32)
    return hashes[order].tobytes(), rank[order][starts].tobytes(), counts.tobytes()


def _ranked(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for hashes, ranks, counts in zip(*(rows[c].to_pylist() for c in ("hashes", "ranks", "counts")), strict=True):
        yield np.frombuffer(hashes, np.uint64), np.repeat(np.frombuffer(ranks, np.int64), np.frombuffer(counts, np.uint32))


def _send_windows(table: pa.Table, hits: pa.Table, buckets: int) -> pa.Table:
    """The distinct windows around the hits of a chunk, each with its first document."""
    names = ["bucket", "chunk", "hashes", "ranks", "counts"]
    if not table.num_rows:
        return _rows(0, np.zeros(0, np.int64), None, names)
    chunk = Chunk(table)
    at, hashes = _windows(chunk, hits)
    order, first = _once(hashes)
    hashes, rank = hashes[order][first], chunk.rank[chunk.doc[at[order][first]]]
    bucket = _bucket(hashes, buckets)
    order = np.argsort(bucket, kind="stable")
    hashes, rank = hashes[order], rank[order]
    return _rows(table["chunk"][0].as_py(), bucket[order], lambda i, j: _grouped_by_rank(hashes[i:j], rank[i:j]), names)


def _match_windows(table: pa.Table) -> pa.Table:
    """For each chunk, its windows that an earlier document of another chunk has, with that document."""
    parts = list(_ranked(table))
    hashes, rank = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    order, first = _once(hashes)
    least = np.zeros(len(hashes), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(rank[order], first), np.diff(np.append(first, len(hashes))))
    cuts, rows = np.cumsum([0, *(len(p[0]) for p in parts)]), []
    for i, j in zip(cuts, cuts[1:], strict=False):
        later = least[i:j] < rank[i:j]
        rows.append(_grouped_by_rank(hashes[i:j][later], least[i:j][later]))
    columns = [pa.array(x, pa.binary()) for x in zip(*rows, strict=True)]
    return pa.table([table["chunk"], *columns], ["chunk", "hashes", "ranks", "counts"])


def _cut(table: pa.Table, hits: pa.Table, id_type: pa.DataType) -> pa.Table:
    """The documents of a chunk without the words of windows that an earlier document has."""
    names = ["doc_id", "text", "n_words", "n_removed"]
    if not table.num_rows:
        return pa.table([pa.array([], t) for t in (id_type, pa.string(), pa.int64(), pa.int64())], names)
    chunk = Chunk(table)
    at, hashes = chunk.runs(WINDOW_WORDS)
    rank = chunk.rank[chunk.doc[at]]
    order, first = _once(hashes)
    least = np.zeros(len(hashes), np.int64)
    least[order] = np.repeat(rank[order][first], np.diff(np.append(first, len(hashes))))  # rows are in order of rank
    found = list(_ranked(hits))
    if found:
        known, before = (np.concatenate([p[i] for p in found]) for i in (0, 1))
        by_hash = np.argsort(known)
        known, before = known[by_hash], before[by_hash]
        if len(known) and len(hashes):
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            same = known[place] == hashes
            least[same] = np.minimum(least[same], before[place[same]])
    edge = np.zeros(len(chunk.doc) + 1, np.int64)
    covered = at[least < rank]
    np.add.at(edge, covered, 1)
    np.add.at(edge, covered + WINDOW_WORDS, -1)
    gone = np.cumsum(edge)[:-1] > 0
    removed = np.bincount(chunk.doc[gone], minlength=len(chunk.texts))
    texts = []
    for i, text in enumerate(chunk.texts):
        words = text.split()
        if removed[i]:
            here = gone[chunk.words.first[i] : chunk.words.first[i + 1]]
            words = [words[k] for k in np.flatnonzero(~here)]
        texts.append(b" ".join(words).decode())
    columns = [chunk.ids, pa.array(texts, pa.string()), pa.array(chunk.counts, pa.int64()), pa.array(removed, pa.int64())]
    return pa.table(columns, names)


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """Documents without the words of passages that a document of smaller doc_id has.

    A word goes if it lies in a window of thirteen consecutive words that also
    starts in an earlier document; windows are judged on the texts as given.
    Returns doc_id, text (the words that stay, joined by one space), n_words
    and n_removed.

    Null and empty texts have no words.  A null doc_id comes before all
    others.  Rows with the same doc_id don't take words from each other.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = -(-size // CHUNK_BYTES) or 1
    buckets = -(-chunks // CHUNKS_A_BUCKET)
    rank = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63)))
    texts = documents.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk"), "doc_id", rank.alias("rank"), "text"
    )
    sent = "bucket bigint, chunk bigint, hashes binary"
    ranked = ", ranks binary, counts binary"
    blocks = (
        texts.groupBy("chunk")
        .applyInArrow(lambda t: _send_blocks(t, buckets), sent)
        .groupBy("bucket")
        .applyInArrow(_match_blocks, "chunk bigint, hashes binary")
    )
    windows = (
        texts.groupBy("chunk")
        .cogroup(blocks.groupBy("chunk"))
        .applyInArrow(lambda t, hits: _send_windows(t, hits, buckets), sent + ranked)
        .groupBy("bucket")
        .applyInArrow(_match_windows, f"chunk bigint, hashes binary{ranked}")
    )
    kind = documents.schema["doc_id"].dataType.simpleString()
    id_type = {"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.int64())
    return (
        texts.groupBy("chunk")
        .cogroup(windows.groupBy("chunk"))
        .applyInArrow(lambda t, hits: _cut(t, hits, id_type), f"doc_id {kind}, text string, n_words bigint, n_removed bigint")
    )
