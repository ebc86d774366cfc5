"""Token counts of documents, with a cache of counts by content.

The cache is a Parquet table of counts by two digests: one of the tokenizer
file, one of the normalised text.  Only texts that it doesn't hold are
encoded, each distinct one once, and their counts are appended.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.texts import encoded, pieces

CACHE = "tokenizer string, digest binary, n_tokens bigint"
#: Words whose counts a task remembers; those that aren't met again in as many new ones are forgotten.
REMEMBERED_WORDS = 100_000
#: Words encoded at once.
BATCH_WORDS = 10_000
PIECE_BYTES = 1 << 20

#: A letter or digit and one of these belong to different tokens in any tokenizer that keeps punctuation apart.
_MARKS = b".,;:!?*&%$#"


def _normalised() -> Column:
    """The text with every white-space character as a space."""
    return F.translate(F.coalesce("text", F.lit("")), "\t\n\x0b\f\r", "     ")


class WordCounts:
    """Token counts of words, each encoded when it is first met."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_str(tokenizer)
        self.encoder.no_truncation()
        self.encoder.no_padding()
        self.recent: dict[bytes, int] = {}
        self.older: dict[bytes, int] = {}

    def _learn(self, words: list[bytes]) -> None:
        """Add words to the recent ones."""
        known = {word: self.older[word] for word in words if word in self.older}
        self.recent.update(known)
        new = [word for word in words if word not in known]
        for at in range(0, len(new), BATCH_WORDS):
            part = new[at : at + BATCH_WORDS]
            found = self.encoder.encode_batch_fast([word.decode() for word in part], add_special_tokens=False)
            self.recent.update(zip(part, map(len, found), strict=True))

    def totals(self, texts: list[list[bytes]]) -> list[int]:
        """The number of tokens of each text, given its words."""
        if len(self.recent) > REMEMBERED_WORDS:
            self.recent, self.older = {}, self.recent
        new = {word for words in texts for word in words} - self.recent.keys()
        whole, joined = new & self.older.keys(), []
        for word in new - whole:
            stem = word.rstrip(_MARKS)
            if stem != word and stem[-1:].isalnum():
                joined.append((word, stem, word[len(stem) :]))
            else:
                whole.add(word)
        parts = {part for _, *both in joined for part in both}
        self._learn(list((whole | parts) - self.recent.keys()))
        self.recent.update((word, self.recent[stem] + self.recent[marks]) for word, stem, marks in joined)
        count = self.recent.__getitem__
        return [sum(map(count, words)) for words in texts]


def _encode(texts: DataFrame, tokenizer: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts(tokenizer)
        for piece in pieces(batches, 1, PIECE_BYTES):
            totals = counts.totals([text.split() for text in encoded(piece.column(1))])
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(totals, pa.int64())], ["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(run, "digest binary, n_tokens bigint")


def token_counts(documents: DataFrame, tokenizer_file: str, cache: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every document.

    ``tokenizer_file`` is a file of the tokenizers library whose tokenizer
    drops white space, never joins text across it and keeps punctuation apart
    from letters and digits, so that a text has the tokens of its words.  Beginning and end tokens aren't added.  ``cache`` is
    the folder of the cache table, which is created if it is missing.

    Null and empty texts have no bytes and no tokens.  Repeated rows each get
    the same result.
    """
    spark = documents.sparkSession
    tokenizer = Path(tokenizer_file).read_text(encoding="utf-8")
    version = hashlib.sha256(tokenizer.encode()).hexdigest()
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)  # so that there is a table to read

    def stored() -> DataFrame:
        counts = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
        return counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    texts = documents.select("doc_id", "text", F.unhex(F.sha2(_normalised(), 256)).alias("digest"))
    misses = texts.join(stored(), "digest", "left_anti").where("text is not null").dropDuplicates(["digest"])
    new = _encode(misses, tokenizer).select(F.lit(version).alias("tokenizer"), "digest", "n_tokens")
    new.write.mode("append").parquet(cache)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return (
        texts.select("doc_id", n_bytes.alias("n_bytes"), "digest")
        .join(stored(), "digest", "left")
        .select("doc_id", "n_bytes", F.coalesce("n_tokens", F.lit(0).cast("bigint")).alias("n_tokens"))
    )
