"""The language of documents, by character models with interpolated Kneser-Ney smoothing.

Each language has a model of the next character given the three before it.  Spark
counts the sequences of all texts and smooths them: a sequence keeps its
discounted share, and what its context leaves goes to shorter sequences, which
count the characters they follow.  The shares are written to the shared folder as
arrays sorted by a hash of the sequence, where scoring tasks read them.  A text has
the language whose model gives the lowest cross-entropy per character.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.texts import mix, pieces
from tiffin.session import new_run_dir
from tiffin.sources.landing import _fs

ORDER = 4
DISCOUNT = 0.75
#: Share of the rest that goes to each character a language doesn't have.
UNSEEN = 2.0**-16
#: One in so many training texts is kept from the models that the confidence is calibrated with.
CALIBRATION_FOLDS = 5
#: Factors that the calibration chooses from.
SCALES = 2.0 ** np.arange(-4, 6)
#: A language is taken as sure from this calibrated probability on.
SURE = 0.9
UNKNOWN = "und"

_BETWEEN = " " * (ORDER - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def letters_only(text: Column) -> Column:
    """Lower-case letters and their marks in any script, with one space for all that lies between words."""
    return F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))


def _key(characters: list[np.ndarray], kind: int) -> np.ndarray:
    """A hash of sequences, given their first, second, ... characters."""
    key = mix(np.full(len(characters[0]) if characters else 1, np.uint64(kind + 1) << np.uint64(32)))
    for character in characters:
        key = (key + character) * _STEP
        key ^= key >> np.uint64(29)
    return mix(key)


@dataclass
class Sequences:
    """The sequences at all characters of some texts: ``text`` and ``which`` (a column of ``distinct``) at each."""

    text: np.ndarray
    which: np.ndarray
    distinct: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Sequences:
        joined = _BETWEEN + "".join(text + _BETWEEN for text in texts)
        code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        text = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) + len(_BETWEEN) for t in texts])
        at = len(_BETWEEN) + np.flatnonzero((code[len(_BETWEEN) :] != 32) | (code[len(_BETWEEN) - 1 : -1] != 32))
        back = [code[at - i] for i in reversed(range(ORDER))]
        _, first, which = np.unique(_key(back, 0), return_index=True, return_inverse=True)
        return cls(text[at - len(_BETWEEN)], which, np.array([c[first] for c in back]))


def count_sequences(documents: DataFrame) -> DataFrame:
    """How often each sequence of characters occurs in each language: lang, sequence and n, over all given rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, 1):
            by_language = defaultdict(list)
            for lang, text in zip(piece.column(0).to_pylist(), piece.column(1).to_pylist(), strict=True):
                by_language[lang].append(text)
            for lang, texts in by_language.items():
                found = Sequences.of(texts)
                joined = found.distinct.T.astype(np.uint32).tobytes().decode("utf-32-le", "surrogatepass")
                names = [joined[i : i + ORDER] for i in range(0, len(joined), ORDER)]
                counts = np.bincount(found.which, minlength=len(names))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(names), pa.string()), pa.array(names, pa.string()), pa.array(counts)], ["lang", "sequence", "n"])

    rows = documents.select("lang", letters_only(F.col("text"))).mapInArrow(run, "lang string, sequence string, n bigint")
    return rows.groupBy("lang", "sequence").agg(F.sum("n").alias("n"))


def smoothed(counts: DataFrame) -> DataFrame:
    """The shares of all sequences: lang, length, is_context, sequence and share.

    A character follows a context with the share of both together, plus the share
    that the context leaves times its probability after the context without its first
    character.
    """
    shares = None
    for length in range(ORDER, 0, -1):
        context = F.substring("sequence", 1, length - 1)
        contexts = counts.groupBy("lang", context.alias("context")).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
        own = counts.withColumn("context", context).join(contexts, ["lang", "context"])
        found = own.select("lang", F.lit(False).alias("is_context"), "sequence", ((F.col("n") - DISCOUNT) / F.col("total")).alias("share")).unionByName(
            contexts.select("lang", F.lit(True).alias("is_context"), F.col("context").alias("sequence"), (DISCOUNT * F.col("kinds") / F.col("total")).alias("share"))
        )
        found = found.withColumn("length", F.lit(length))
        shares = found if shares is None else shares.unionByName(found)
        if length > 1:
            counts = counts.groupBy("lang", F.substring("sequence", 2, length - 1).alias("sequence")).agg(F.count("*").alias("n"))
    return shares


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace sequences by their keys."""
    for batch in batches:
        length, is_context = (np.asarray(batch.column(i)) for i in (1, 2))
        keys, sequences = np.zeros(batch.num_rows, np.uint64), np.array(batch.column(3).to_pylist(), object)
        for n in range(1, ORDER + 1):
            for context in (False, True):
                here = np.flatnonzero((length == n) & (is_context == context))
                size = n - context
                code = np.frombuffer("".join(sequences[here]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
                if len(here):
                    keys[here] = _key(list(code.reshape(-1, size).T) if size else [], 2 * n + context)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys.view(np.int64)), batch.column(4)], ["lang", "key", "share"])


@dataclass
class Tables:
    """The models as a task reads them: sorted keys and their shares by language."""

    keys: list[np.ndarray]
    shares: list[np.ndarray]

    @classmethod
    def read(cls, folder: str, languages: list[str]) -> Tables:
        keys, shares = [], []
        for i in range(len(languages)):
            filesystem, path = _fs(f"{folder}/number={i}")
            table = pq.read_table(path, columns=["key", "share"], filesystem=filesystem, partitioning=None)
            key = table["key"].to_numpy()
            order = np.argsort(key, kind="stable")  # each file is sorted, so this only merges them
            keys.append(key[order])
            shares.append(table["share"].to_numpy()[order])
        return cls(keys, shares)

    def _share(self, i: int, key: np.ndarray, otherwise: float) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys[i], key), len(self.keys[i]) - 1)
        return np.where(self.keys[i][at] == key, self.shares[i][at], otherwise)

    def probabilities(self, distinct: np.ndarray) -> np.ndarray:
        """The probability of the last character of each sequence after the others, for each language."""
        found = np.full((len(self.keys), distinct.shape[1]), UNSEEN)
        for length in range(1, ORDER + 1):
            last = list(distinct[ORDER - length :])
            own, context = (_key(x, kind).view(np.int64) for x, kind in ((last, 2 * length), (last[:-1], 2 * length + 1)))
            for i in range(len(found)):
                found[i] = self._share(i, own, 0.0) + self._share(i, context, 1.0) * found[i]
        return found

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The cross-entropy of each text per character in each language, and its number of letters."""
        found = Sequences.of(texts)
        n = np.maximum(np.bincount(found.text, minlength=len(texts)), 1)
        scores = np.log(self.probabilities(found.distinct))
        sums = [np.bincount(found.text, score[found.which], len(texts)) for score in scores]
        return -np.array(sums).T / n[:, None], np.array([len(text) - text.count(" ") for text in texts])


@dataclass
class Models:
    """Where the tables of the models are, their languages, and how fast they get sure of a text."""

    folder: str
    languages: list[str]
    scale: float = 1.0

    @classmethod
    def of(cls, counts: DataFrame) -> Models:
        """Smooth ``counts`` and write the tables."""
        folder = new_run_dir(counts.sparkSession, "languages")
        counts.write.parquet(f"{folder}/counts")
        counts = counts.sparkSession.read.parquet(f"{folder}/counts")
        languages = sorted(row.lang for row in counts.select("lang").distinct().collect())
        shares = smoothed(counts).select("lang", "length", "is_context", "sequence", "share")
        number = (F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1) if languages else F.lit(0)
        hashed = shares.mapInArrow(_hashed, "lang string, key bigint, share double").withColumn("number", number)
        hashed.select("key", "share", "number").repartition("number").sortWithinPartitions("number", "key").write.partitionBy("number").parquet(f"{folder}/shares")
        return cls(f"{folder}/shares", languages)


def confidence(entropies: np.ndarray, letters: np.ndarray, scale: float) -> np.ndarray:
    """Calibrated probabilities: differences count more in longer texts, by the root of their length."""
    score = -entropies * scale * np.sqrt(np.maximum(letters, 1))[:, None]
    score = np.exp(score - score.max(axis=1, keepdims=True))
    return score / score.sum(axis=1, keepdims=True)


def _losses(documents: DataFrame, models: Models) -> dict[float, float]:
    """The logarithmic loss of the probabilities of all whole texts, summed up for each scale."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        losses, tables = np.zeros(len(SCALES)), None
        for piece in pieces(batches, 1):
            tables = tables or Tables.read(models.folder, models.languages)
            entropies, letters = tables.entropies(piece.column(1).to_pylist())
            truth = np.array([models.languages.index(lang) for lang in piece.column(0).to_pylist()])
            for i, scale in enumerate(SCALES):
                right = confidence(entropies, letters, scale)[np.arange(len(truth)), truth]
                losses[i] -= np.log(0.999 * right + 0.001 / len(models.languages)).sum()
        yield pa.RecordBatch.from_arrays([pa.array(SCALES), pa.array(losses)], ["scale", "loss"])

    scored = documents.select("lang", letters_only(F.col("text"))).mapInArrow(run, "scale double, loss double")
    return {row.scale: row.loss for row in scored.groupBy("scale").agg(F.sum("loss").alias("loss")).collect()}


def train(documents: DataFrame) -> Models | None:
    """Models of all languages in ``documents`` (columns text and lang); None without any text of a known language.

    All rows are counted.  The probabilities are calibrated on whole texts of
    one fold, scored by models of the other folds; equal texts are in the same
    fold.  The driver gets only the names of the languages and a sum for each scale.
    """
    usable = documents.where("lang is not null and text is not null")
    held_out = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0
    models = Models.of(count_sequences(usable))
    if not models.languages:
        return None
    seen = Models.of(count_sequences(usable.where(~held_out)))
    if seen.languages:
        losses = _losses(usable.where(held_out & F.col("lang").isin(seen.languages)), seen)
        models.scale = min(sorted(losses), key=losses.get, default=models.scale)
    return models


def detect_language(documents: DataFrame, models: Models | None) -> DataFrame:
    """doc_id, lang_pred, score (its calibrated probability) and sure of every document.

    The whole text is read.  Null texts and texts without a letter are ``und``
    with score 0, as are all texts without models.  Others always get the
    likeliest language; ``sure`` is false where the calibrated probability is
    too low to rely on it.  Equal cross-entropies go to the first language by
    name.  Repeated rows each get the same result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = None
        for piece in pieces(batches, 1):
            texts = [text or "" for text in piece.column(1).to_pylist()]
            lang, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if models:
                tables = tables or Tables.read(models.folder, models.languages)
                entropies, letters = tables.entropies(texts)
                best = entropies.argmin(axis=1)
                score = confidence(entropies, letters, models.scale)[np.arange(len(texts)), best] * (letters > 0)
                lang = [models.languages[i] if n else UNKNOWN for i, n in zip(best, letters, strict=True)]
            columns = [piece.column(0), pa.array(lang, pa.string()), pa.array(score), pa.array(score >= SURE)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "sure"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    text = F.when(F.col("text").rlike(r"\p{L}"), letters_only(F.col("text")))
    return documents.select("doc_id", text).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, sure boolean")
