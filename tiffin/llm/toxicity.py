"""Toxic documents, found by a chain of linear classifiers.

The categories are predicted one after the other.  Each has a logistic model
over the words and word beginnings that tell it apart best, and over the
probabilities of all categories before it.  To train on these, every category
is first predicted out of fold: for each fifth of the sample by a model that
hasn't seen it.  Otherwise later models would trust the earlier ones too much.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.texts import Words, encoded, pieces

#: Labelled documents that the models are fitted on at most, those of the lowest hash.
SAMPLE_ROWS = 8_000
#: Longer texts aren't sampled for fitting (they are judged like all others).
SAMPLE_TEXT_CHARS = 50_000
#: Words or beginnings that each category's model looks at.
FEATURES = 512
#: A feature must occur in so many documents of the sample.
LEAST_DOCUMENTS = 5
BEGINNING_BYTES = 7
FOLDS = 5
#: Standard deviations by which a feature's share of positive documents must stand out.
LEAST_SURPRISE = 3
#: Documents of this probability and above are toxic.
THRESHOLD = 0.3

#: A-Z becomes a-z; other ASCII characters but letters and digits become spaces.
_CLEAN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def _marks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The text number and hash of every word and word beginning."""
    words = Words([t.translate(_CLEAN) for t in texts])
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    return np.tile(text, 2), np.concatenate([words.hashes(), words.hashes(BEGINNING_BYTES) + np.uint64(1)])


@dataclass
class Link:
    """One category's model: sorted feature hashes, their weights, weights of earlier categories, and the offset."""

    marks: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    offset: float

    def predict(self, text: np.ndarray, marks: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Probabilities for ``len(before)`` texts, given their features."""
        score = self.offset + before @ self.earlier
        if len(self.marks):
            at = np.minimum(np.searchsorted(self.marks, marks), len(self.marks) - 1)
            known = self.marks[at] == marks
            once = np.unique(text[known] * np.int64(len(self.marks)) + at[known])
            score += np.bincount(once // len(self.marks), self.weights[once % len(self.marks)], len(before))
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression; the last column of x is the free offset."""
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


@dataclass
class Sample:
    """Features of the sampled texts: ``mark[i]``, a place in ``names``, occurs in text ``text[i]``."""

    names: np.ndarray
    text: np.ndarray
    mark: np.ndarray
    size: int

    @classmethod
    def of(cls, texts: list[bytes]) -> Sample:
        found = [np.unique(_marks([t])[1]) for t in texts]
        text = np.repeat(np.arange(len(texts), dtype=np.int32), [len(m) for m in found])
        names, at, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_inverse=True, return_counts=True)
        often = n >= LEAST_DOCUMENTS
        keep = often[at]
        return cls(names[often], text[keep], (np.cumsum(often) - 1)[at[keep]], len(texts))


def _fit(sample: Sample, before: np.ndarray, y: np.ndarray, rows: np.ndarray) -> Link:
    """Fit one category's model on the texts in ``rows`` (a mask)."""
    seen = rows[sample.text]
    text, mark, share = sample.text[seen], sample.mark[seen], y[rows].mean()
    n = np.bincount(mark, minlength=len(sample.names))
    surprise = np.abs(np.bincount(mark, y[text], len(n)) - n * share) / np.sqrt(n * share * (1 - share) + 1e-9)
    surprise[n < LEAST_DOCUMENTS] = 0
    best = np.sort(np.argsort(-surprise, kind="stable")[:FEATURES])
    best = best[surprise[best] > LEAST_SURPRISE]
    place = np.full(len(n), -1)
    place[best] = np.arange(len(best))
    used = place[mark] >= 0
    x = np.zeros((int(rows.sum()), len(best) + before.shape[1] + 1))
    x[(np.cumsum(rows) - 1)[text[used]], place[mark[used]]] = 1
    x[:, len(best) : -1], x[:, -1] = before[rows], 1
    w = _logistic(x, y[rows])
    return Link(sample.names[best], w[: len(best)], w[len(best) : -1], float(w[-1]))


def fit_chain(texts: list[bytes], labels: np.ndarray) -> tuple[list[Link], np.ndarray]:
    """The models of all categories (columns of ``labels``), and their out-of-fold probabilities."""
    sample = Sample.of(texts)
    marks, every = sample.names[sample.mark], np.ones(len(texts), bool)
    chain, before = [], np.zeros((len(texts), 0))
    for y in labels.T.astype(float):
        unseen = np.full(len(texts), y.mean() if len(y) else 0.0)
        for k in range(FOLDS):
            held = np.arange(len(texts)) % FOLDS == k
            if 0 < y[~held].sum() < (~held).sum():
                unseen[held] = _fit(sample, before, y, ~held).predict(sample.text, marks, before)[held]
        if 0 < y.sum() < len(y):
            chain.append(_fit(sample, before, y, every))
        else:  # nothing to tell apart
            chain.append(Link(marks[:0], np.zeros(0), np.zeros(before.shape[1]), 30.0 if y.any() else -30.0))
        before = np.column_stack([before, unseen])
    return chain, before


def fit(documents: DataFrame, labels: DataFrame, categories: list[str]) -> list[Link]:
    """Fit the chain on a sample of the labelled documents.

    ``labels`` has doc_id and the ``categories`` as columns of 0 and 1, in the
    order in which they are to be predicted.  Labels that are null, or of a
    doc_id that is null or not in ``documents``, aren't used.  Repeated rows count
    once.  One task fits the models; the sample's size is bounded.
    """
    known = labels.select("doc_id", *(F.col(c).cast("double").alias(f"y{i}") for i, c in enumerate(categories))).dropna()
    short = documents.where(F.length("text") <= SAMPLE_TEXT_CHARS).select("doc_id", "text", F.xxhash64("text").alias("digest"))
    key = [*known.columns, "digest"]
    # Only ids, labels and digests are shuffled to choose the sample; its texts are fetched afterwards.
    chosen = short.join(known, "doc_id").select(*key).distinct().orderBy(F.xxhash64("doc_id"), *key).limit(SAMPLE_ROWS)
    found = short.join(F.broadcast(chosen), ["doc_id", "digest"])
    sample = found.groupBy(*key).agg(F.first("text").alias("text")).select(*known.columns, "text")

    targets = known.columns[1:]

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(name, "ascending") for name in ("doc_id", "text")])
        labelled = np.column_stack([rows[c].to_numpy() for c in targets])
        chain, _ = fit_chain([t.encode() for t in rows["text"].to_pylist()], labelled)
        fields = [(i, link.marks.view(np.int64), link.weights, link.earlier, link.offset) for i, link in enumerate(chain)]
        return pa.Table.from_arrays([pa.array(list(x)) for x in zip(*fields, strict=True)], names)

    names = ["place", "marks", "weights", "earlier", "offset"]
    schema = "place bigint, marks array<bigint>, weights array<double>, earlier array<double>, offset double"
    links = sample.groupBy().applyInArrow(run, schema).orderBy("place").collect()
    chain = [
        Link(np.array(x.marks, np.int64).view(np.uint64), np.array(x.weights, float), np.array(x.earlier, float), x.offset)
        for x in links
    ]
    never = [Link(np.zeros(0, np.uint64), np.zeros(0), np.zeros(i), -30.0) for i in range(len(categories))]
    return chain or never


def _judged(chain: list[Link], texts: list[bytes]) -> np.ndarray:
    text, marks = _marks(texts)
    found = np.zeros((len(texts), 0))
    for link in chain:
        found = np.column_stack([found, link.predict(text, marks, found)])
    return found


def toxicity(documents: DataFrame, labels: DataFrame, categories: list[str], threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, probabilities (a map by category) and is_toxic of every document.

    is_toxic tells whether the last category reaches ``threshold``.  Every
    whole text is judged; only fitting (see ``fit``) looks at a sample of
    bounded size.  Without any positive labels nothing is toxic.  Null and
    empty texts are judged as texts without words.  Repeated rows each get the
    same result.
    """
    chain = fit(documents, labels, categories)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, 1):
            found = _judged(chain, encoded(piece.column(1)))
            columns = [piece.column(0), pa.array(found.tolist(), pa.list_(pa.float64())), pa.array(found[:, -1] >= threshold)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "found", "is_toxic"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    judged = documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, found array<double>, is_toxic boolean")
    names = F.array(*map(F.lit, categories))
    return judged.select("doc_id", F.map_from_arrays(names, "found").alias("probabilities"), "is_toxic")


def without_toxic(documents: DataFrame, labels: DataFrame, categories: list[str], threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` without the toxic ones."""
    chain, text = fit(documents, labels, categories), documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            yield piece.filter(pa.array(_judged(chain, encoded(piece.column(text)))[:, -1] < threshold))

    return documents.mapInArrow(run, documents.schema)
