"""From raw documents to a training mix, in five stages.

Each stage takes the session, the documents that the stage before has kept,
and the folder of the corpus tables.  ``run`` applies them to all documents.

``documents`` needs doc_id, text and source; all further columns, whatever
their names, are carried along.  Documents with a null or empty text are
near-duplicates of one another; the one that stays adds no words to the mix.  A null doc_id comes before all others.  Without documents, every stage
returns an empty table; without labels or benchmark items, nothing is toxic or
leaked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import decontaminate, line_dedup, mixing, simhash, tables, toxicity
from tiffin.session import configure, new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifiers accept; repeated rows stay repeated."""
    return toxicity.without_toxic(docs, tables.toxicity_labels(spark, sf_dir), tables.TOXICITY_CATEGORIES)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of line runs; those of which nothing is left go.

    Where there is a column n_chars, it gets the length of texts that were cut.
    Repeated rows are one document and stay repeated.
    """
    configure(spark)
    others = F.struct(*(f"`{name}`" for name in docs.columns if name != "text")).alias("others")
    cut = line_dedup.dedup_lines(docs.select("doc_id", "text", others)).where("n_removed = 0 or trim(text) <> ''")
    columns = {name: F.col("text") if name == "text" else F.col(f"others.`{name}`") for name in docs.columns}
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_removed") > 0, length).otherwise(columns["n_chars"])
    return cut.select(*(column.alias(name) for name, column in columns.items()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document, by doc_id, of each group of near-duplicates; of repeated rows, one."""
    configure(spark)
    return simhash.without_near_duplicates(docs).select(*(f"`{name}`" for name in docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.without_benchmark(docs, tables.table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the mix, with the number of copies that it takes of each (replacing a column copies)."""
    configure(spark)
    return mixing.mixed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written before the next stage reads it."""
    docs = tables.table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
