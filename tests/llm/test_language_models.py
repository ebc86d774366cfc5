"""Language models compared with a direct computation, on invented languages."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tiffin.llm import language

PARTS = {"xd": ["лё", "ма", "дже", "ун"], "xe": ["ві", "ко", "щя", "тор"], "xf": ["𐐨𐐩", "𐐪"]}


def text(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(PARTS[lang], k=3)) for _ in range(words))


def directly(texts: list[str], context: str, character: str) -> float:
    """The interpolated probability of ``character`` after ``context``, from the texts."""
    found = Counter()
    for t in texts:
        padded = "   " + t + " "
        found.update(padded[i - 3 : i + 1] for i in range(3, len(padded)))
    counts = {4: found}
    for length in (3, 2, 1):
        counts[length] = Counter(sequence[1:] for sequence in counts[length + 1])

    def after(context: str) -> float:
        known = {s: n for s, n in counts[len(context) + 1].items() if s[:-1] == context}
        shorter = after(context[1:]) if context else 2.0**-16
        if not known:
            return shorter
        total = sum(known.values())
        return max(known.get(context + character, 0) - 0.75, 0) / total + 0.75 * len(known) / total * shorter

    return after(context)


def test_probabilities_equal_a_direct_computation(spark):
    rng = random.Random(3)
    texts = {lang: [text(rng, lang, 6) for _ in range(4)] for lang in PARTS}
    rows = [(i, t, lang) for lang, found in texts.items() for i, t in enumerate(found)]
    models = language.Models.of(language.count_sequences(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")))
    tables = language.Tables.read(models.folder, models.languages)
    asked = ["   л", "лёма", "ёдже", "дже ", "щщщщ", "𐐨𐐩𐐪𐐨", "  ві", "abcd", "кокт"]
    codes = np.array([[ord(c) for c in sequence] for sequence in asked], np.uint64).T
    expected = [[directly(texts[lang], s[:-1], s[-1]) for s in asked] for lang in models.languages]
    assert tables.probabilities(codes) == pytest.approx(np.array(expected), rel=1e-9)


def test_languages_of_one_script_are_told_apart(spark):
    rng = random.Random(5)
    rows = [(i, text(rng, lang, 12).title() + ". 42!", lang) for i, lang in enumerate(list(PARTS) * 40)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = language.detect_language(table.where("doc_id >= 60"), language.train(table.where("doc_id < 60"))).collect()
    assert len(found) == 60 and all(r.lang_pred == rows[r.doc_id][2] and r.sure for r in found)
