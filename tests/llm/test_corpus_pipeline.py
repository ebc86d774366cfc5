"""The stages of the corpus pipeline, one by one and in a row, on small invented corpora."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

# Columns named like those that the stages compute on their way.
SCHEMA = (
    "doc_id bigint, text string, source string, n_lines string, n_removed string, old_chars string, id string, row string, "
    "others string, component string, copies_wanted string, fingerprint string"
)
LINE = "all rights to this made up footer line are reserved"


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


ITEM = prose(900, 14)
ROWS = [
    *((i, prose(i), "ab"[i % 2]) for i in range(40)),
    (50, prose(3), "a"),  # a copy
    (51, f"{prose(51)}\n{LINE}", "a"),
    (52, f"{prose(52)}\n{LINE}\n{prose(53)}", None),
    (54, LINE, "b"),
    (55, f"{prose(55)} {ITEM} {prose(56)}", "b"),
    (60, None, "a"),
    (61, "", None),
    (62, prose(62, 20_000), "c"),
    *((70 + i, f"{prose(70 + i, 30)} vile{i % 3} {prose(170 + i, 30)}", "a") for i in range(30)),  # marked as toxic
    (None, prose(80), "b"),
    (5, prose(5), "b"),  # a repeated row
]


@pytest.fixture
def corpus(spark, tmp_path):
    """Writes a folder of tables; returns it and the documents."""

    def make(rows, labels=True, items=True):
        docs = spark.createDataFrame([(*row, *"123456789") for row in rows], SCHEMA)
        marks = [(i, 1, int(i >= 70)) for i, *_ in rows if i is not None and labels]
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(marks, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        given = [("x", ITEM), ("y", None), (None, "")] if items else []
        spark.createDataFrame(given, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path), docs

    return make


def ids(frame) -> list:
    return sorted((r.doc_id for r in frame.select("doc_id").collect()), key=lambda i: -1 if i is None else i)


def test_each_stage_decides_and_keeps_all_columns(spark, corpus):
    folder, docs = corpus(ROWS)
    everything = ids(docs)
    stages = dict(pipeline.STAGES)

    kept = stages["toxicity"](spark, docs, folder)
    assert kept.columns == docs.columns
    assert ids(kept) == [i for i in everything if i is None or i < 70]

    cut = stages["line dedup"](spark, docs, folder)
    assert cut.columns == docs.columns
    assert ids(cut) == [i for i in everything if i not in (50, 54)]  # nothing is left of these
    texts = {r.doc_id: r for r in cut.collect()}
    assert texts[51].text == f"{prose(51)}\n{LINE}"
    assert texts[52].text == f"{prose(52)}\n{prose(53)}"
    assert {tuple(r[3:]) for r in texts.values()} == {tuple("123456789")}

    single = stages["near-duplicates"](spark, docs, folder)
    assert single.columns == docs.columns
    assert ids(single) == [None, *sorted(set(everything) - {None, 50, 61})]

    clean = stages["benchmark decontamination"](spark, docs, folder)
    assert clean.columns == docs.columns
    assert ids(clean) == [i for i in everything if i != 55]

    mix = stages["mix"](spark, docs, folder)
    assert mix.columns == [*docs.columns, "copies"]
    assert mix.where("copies < 1 or copies > 6").isEmpty()  # a repeated row may have three copies for each


def test_lengths_follow_the_cut_text(spark, corpus):
    folder, docs = corpus(ROWS[:2] + [(51, f"{prose(51)}\n{LINE}", "a"), (52, f"{prose(52)}\n{LINE}", "a")])
    measured = docs.selectExpr("n_lines", "text", "doc_id", "cast(7 as int) as n_chars")
    found = pipeline.cut_repeated_lines(spark, measured, folder)
    assert found.schema["n_chars"].dataType == measured.schema["n_chars"].dataType
    assert {r.doc_id: r.n_chars for r in found.collect()} == {0: 7, 1: 7, 51: 7, 52: len(prose(52))}


def test_all_stages_in_a_row(spark, corpus):
    folder, docs = corpus(ROWS)
    mix = pipeline.run(spark, folder)
    assert mix.columns == [*docs.columns, "copies"]
    taken = ids(mix)
    assert len(taken) == len(set(taken))
    assert not {50, 54, 55, 61, *range(70, 100)} & set(taken)
    assert ids(pipeline.run(spark, folder)) == taken


def test_empty_tables(spark, corpus):
    folder, docs = corpus([], labels=False, items=False)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).isEmpty()
    assert pipeline.run(spark, folder).isEmpty()


def test_without_labels_and_items_nothing_is_rejected(spark, corpus):
    folder, docs = corpus(ROWS, labels=False, items=False)
    assert ids(pipeline.drop_toxic(spark, docs, folder)) == ids(docs)
    assert ids(pipeline.drop_benchmark_passages(spark, docs, folder)) == ids(docs)
