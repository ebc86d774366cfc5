from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, runs int, fingerprint string, copies string"


@pytest.fixture
def documents(spark):
    """Makes a documents table, with further columns named like those of results."""

    def make(rows: list[tuple]):
        full = [(i, text, "en", (rest or ["a"])[0], 0, "id", 1, "f", "c") for i, text, *rest in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Invented texts: copies, edited copies, shared passages, null, empty, tiny and long ones, and repeated rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Ünï", "日本", "A", "b."]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = text(30)
    rows = [(i, text(rng.randint(1, 120))) for i in range(40)]
    rows += [(100 + i, rows[i][1]) for i in range(5)]
    rows += [(120 + i, f"{text(20)}\n{shared}\t {text(9)}") for i in range(8)]
    rows += [(140 + i, " ".join([*rows[6][1].split()[:-1], f"x{i}"])) for i in range(3)]
    rows += [(200, None), (201, ""), (202, " \n\t"), (203, "one"), (204, "one two three"), (205, text(20_000)), (None, text(15))]
    return [*rows, rows[3], rows[3], (200, None)]
