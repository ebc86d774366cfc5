"""The corpus operations applied to the tables of a data folder.

Every function takes the session and the folder that holds documents,
benchmark, labels, pages and embeddings as Parquet, and returns a result for all rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.llm import clustering, decontaminate, language, line_dedup, main_text, minhash, mixing, passages, sharding, simhash, toxicity
from tiffin.llm import token_counts as tokens
from tiffin.session import configure, new_run_dir

#: In the order of prediction: texts of low quality help to tell toxic ones.
TOXICITY_CATEGORIES = ["unusable", "toxic"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def line_dedup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without later copies of repeated line runs."""
    result = line_dedup.dedup_lines(table(spark, folder, "documents"))
    return result.select("doc_id", "text", "n_lines", "n_removed")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    mix = mixing.mix_sources(table(spark, folder, "documents"))
    return mix.select("id.doc_id", "size", "source_size", "target", "taken", "source", "copies")


def toxicity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels as categories to predict: unusable, then toxic."""
    return table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("unusable"), "toxic")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a classifier chain."""
    return toxicity.toxicity(
        table(spark, folder, "documents"), toxicity_labels(spark, folder), TOXICITY_CATEGORIES
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that occur in benchmark items."""
    return decontaminate.benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2048, starting from an empty cache."""
    documents = table(spark, folder, "documents")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = tokens.token_counts(documents, file, new_run_dir(spark, "token-counts") + "/cache")
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; models learn from two thirds of the documents."""
    documents = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = language.detect_language(documents, language.train(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "sure")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(table(spark, folder, "pages"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """MinHash fingerprints of every document and of an edited version of it."""
    return minhash.fingerprints(table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document, by the similarity of its runs of words."""
    return minhash.near_duplicates(table(spark, folder, "documents"))


def passage_dedup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    cut = passages.without_repeated_passages(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in 40 shards of equal row counts, in random order."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit("")).cast("binary")
    return sharding.shuffle_into_shards(documents, 40).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with the sums of squared distances and a digest of its centroid."""
    assigned, centroids = clustering.cluster_vectors(table(spark, folder, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = F.sum("cluster_inertia").over(Window.partitionBy())  # over a row for each cluster
    clusters = sums.join(centroids, "cluster").select("cluster", "cluster_inertia", inertia.alias("inertia"), digest)
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
