"""Line dedup against a plain search, and the expected copies of pivotal rounding over many seeds."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tiffin.llm import line_dedup, mixing


def plain_dedup(rows: list[tuple], min_words: int) -> dict:
    """Text and number of removed lines by doc_id, by looking up every line and every two neighbours."""
    seen, pairs, found = set(), set(), {}
    for doc_id, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        if text is None:
            found[doc_id] = (None, 0)
            continue
        lines = text.split("\n")
        names = [line.strip(" ") for line in lines]
        later, joined = [], []
        for i, name in enumerate(names):
            later.append(name in seen)
            seen.add(name)
            pair = (names[i - 1], name) if i else None
            joined.append(pair in pairs)
            pairs.add(pair)
            pairs.discard(None)
        kept, at = [], 0
        while at < len(lines):
            stop = at + 1
            while later[at] and stop < len(lines) and joined[stop]:
                stop += 1
            if not later[at] or len(" ".join(lines[at:stop]).split()) < min_words:
                kept += lines[at:stop]
            at = stop
        found[doc_id] = ("\n".join(kept), len(lines) - len(kept))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_line_runs_as_found_by_a_plain_search(documents, seed):
    rng = random.Random(seed)
    lines = ["", " ", "a b c", " a b c ", "one two three four five six", *(f"l{i} is made up" for i in range(12))]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(1, 12)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "\n".join(["same line again"] * 300)), (None, rows[7][1])]
    found = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.dedup_lines(documents(rows)).collect()}
    assert found == plain_dedup(rows, line_dedup.MIN_WORDS)
    assert sum(n for _, n in found.values()) > 300


def test_rounding_keeps_every_expected_count():
    chance = np.array([0.1, 0.9, 0.5, 0.0, 0.25, 0.75, 1 / 3, 0.6, 1.0, 0.05])
    rng, runs = np.random.default_rng(4), 20_000
    total = np.zeros(len(chance))
    for _ in range(runs):
        rounded, left = mixing.round_pairs(chance, rng.random(len(chance)))
        decided = np.delete(rounded, left) if left >= 0 else rounded
        assert set(decided) <= {0.0, 1.0}
        assert rounded.sum() == pytest.approx(chance.sum())
        total += rounded
    assert np.abs(total / runs - chance).max() < 5 * 0.5 / np.sqrt(runs)
