"""Words and hashes of whole Arrow batches of texts, computed with numpy.

Python workers get texts in Arrow batches.  The functions here cut a batch
into pieces of bounded size and find and hash all words of a piece at once,
so that no Python statement runs per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a single longer text is handled alone.
PIECE_BYTES = 4 << 20

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_RNG = np.random.default_rng(20240229)
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP_CODES = _RNG.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def pieces(batches: Iterable[pa.RecordBatch], text: int, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches cut into slices of about ``size`` bytes of column ``text``."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), dtype=np.int64)
        at = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            before = at[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(at, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def encoded(column: pa.Array) -> list[bytes]:
    """The texts of a column as UTF-8 bytes; null is empty."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2^64."""
    out = np.full(n, np.uint64(base), np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Words:
    """The white-space separated words of some texts.

    ``starts`` and ``ends`` are byte positions in ``data``, the texts joined
    by line feeds; words ``first[i]`` to ``first[i + 1] - 1`` belong to text i.
    """

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        inside = ~_SPACE[self.data]
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.first = np.searchsorted(self.starts, begins)

    def hashes(self, most: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``most`` bytes."""
        n = len(self.data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * powers(_BASE, n), out=sums[1:])
        ends = self.ends if most is None else np.minimum(self.ends, self.starts + most)
        return mix((sums[ends] - sums[self.starts]) * powers(_INVERSE, n)[self.starts])


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive word hashes."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out += words[i : i + n] * _STEP_CODES[i % 64] ** np.uint64(1 + i // 64)
    return mix(out)
