"""Results of the pairwise operations against brute force over small invented tables."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import xxhash

from tiffin.llm import decontaminate, minhash, passages, simhash


def key(row):
    return row[0] if row[0] is not None else -1


def test_passages_of_earlier_documents_are_cut(documents, odd_rows):
    words = [(key(r), (r[1] or "").split()) for r in odd_rows]
    first = {}
    for i, w in sorted(words, key=lambda x: x[0]):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    expected = []
    for i, w in words:
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        expected.append((i, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    found = passages.without_repeated_passages(documents(odd_rows)).collect()
    assert sorted((key(r), *r[1:]) for r in found) == sorted(expected)
    assert any(n for *_, n in expected)


def test_passages_are_found_across_chunks(documents, odd_rows, monkeypatch):
    whole = passages.without_repeated_passages(documents(odd_rows)).collect()
    monkeypatch.setattr(passages, "CHUNK_BYTES", 9_000)
    parts = passages.without_repeated_passages(documents(odd_rows)).collect()
    assert sorted(parts, key=str) == sorted(whole, key=str)


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components(documents, odd_rows):
    prints = [(key(r), fingerprint(r[1])) for r in odd_rows]
    group = {i: i for i, _ in enumerate(prints)}
    for _ in prints:
        for i, (_, a) in enumerate(prints):
            for j, (_, b) in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    first = defaultdict(list)
    for i, (doc_id, _) in enumerate(prints):
        first[group[i]].append(doc_id)
    expected = sorted((i, f"{p:016x}", min(x for x in first[group[n]] if x >= 0 or max(first[group[n]]) < 0)) for n, (i, p) in enumerate(prints))
    found = simhash.near_duplicates(documents(odd_rows)).collect()
    assert sorted((key(r), r[1], r[2] if r[2] is not None else -1) for r in found) == expected
    kept = simhash.without_near_duplicates(documents(odd_rows))
    assert kept.count() == len(set(group.values())) and kept.columns == documents(odd_rows).columns


def test_index_finds_what_links_all_near_fingerprints():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 12, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (900, 3), dtype=np.uint64), axis=1)
    codes = np.unique(rng.choice(centres, 900) ^ flips)
    bucket = np.sort(rng.choice([0, 1, 1, 1, 2, *range(3, 40)], len(codes)))  # one large bucket and many small ones
    codes = codes[np.lexsort([simhash.gray_rank(codes), bucket])]

    def labels(left, right):
        label = np.arange(len(codes))
        while True:
            least = np.minimum(label[left], label[right])
            before = label.copy()
            np.minimum.at(label, left, least)
            np.minimum.at(label, right, least)
            if (before == label).all():
                return label

    for keys in (bucket, np.zeros(len(codes), np.int64)):
        order = np.lexsort([simhash.gray_rank(codes), keys])
        codes, keys = codes[order], keys[order]
        near = np.argwhere((np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 4) & (keys[:, None] == keys))
        assert (labels(*simhash.bucket_links(keys, codes, 4)) == labels(near[:, 0], near[:, 1])).all()


def test_minhash_estimates_similarity(documents, odd_rows):
    rows = sorted({(key(r), r[1]) for r in odd_rows if r[0] not in (None, 200)})
    found = {r.doc_id: r for r in minhash.fingerprints(documents(rows)).collect()}
    runs = lambda t: {tuple(t.split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4))}
    errors = []
    for (doc_id, text), (_, after) in zip(rows, [*rows[1:], rows[0]], strict=True):
        n = len(text) // 4
        edited, result = text[: len(text) - n] + after[:n], found[doc_id]
        assert (result.n_chars, result.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        for other, near in ((edited, result.near_edited), (after, result.near_next)):
            errors.append(abs(len(runs(text) & runs(other)) / len(runs(text) | runs(other)) - near))
    assert max(errors) < 0.2 and sum(errors) / len(errors) < 0.04
    assert found[0].fingerprint == found[100].fingerprint != found[1].fingerprint


def test_minhash_takes_null_and_repeated_rows(documents, odd_rows):
    assert minhash.fingerprints(documents(odd_rows)).count() == len(odd_rows)
    single = minhash.fingerprints(documents([(1, "a b c d")])).collect()
    assert single[0].near_next == 1.0


def test_long_unrelated_texts_have_unlike_fingerprints():
    texts = [" ".join(f"{letter}{i}" for i in range(1_000_000)).encode() for letter in "ab"]
    one, other = minhash.signatures(texts)
    assert (one == other).sum() <= 1
    assert min(len(np.unique(one)), len(np.unique(other))) > 120  # few numbers would soon agree by chance


def test_near_duplicates_by_shared_word_runs(documents, odd_rows, monkeypatch):
    words = [f"v{i}" for i in range(300)]
    rows = [*odd_rows, *((300 + i, " ".join([*words[i:], *(f"e{i}" for _ in range(i))])) for i in range(0, 60, 4))]
    runs = lambda w: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}
    sets = {t: runs(t.split()) for t in {r[1] or "" for r in rows}}
    near = {t: {u for u in sets if u != t and len(sets[t] & sets[u]) >= 0.8 * len(sets[t] | sets[u])} for t in sets}
    group = {t: {t} for t in sets}
    for _ in sets:
        group = {t: set().union(*(group[u] for u in near[t] | {t})) for t in sets}
    ids = lambda t: [r[0] for r in rows if (r[1] or "") in group[t] and r[0] is not None]
    expected = sorted((key(r), min(ids(r[1] or ""), default=-1), len(near[r[1] or ""])) for r in rows)
    assert max(n for *_, n in expected) > 3
    for most in (minhash.TILE_TEXTS, 6):
        monkeypatch.setattr(minhash, "TILE_TEXTS", most)
        found = minhash.near_duplicates(documents(rows)).collect()
        assert sorted((key(r), -1 if r[1] is None else r[1], r[2]) for r in found) == expected


def test_shared_boilerplate_makes_no_candidates(spark, monkeypatch):
    rng = np.random.default_rng(8)
    text = lambda n: " ".join(f"w{i}" for i in rng.integers(0, 10**6, n))
    menu = text(120)
    pages = [f"{menu} {text(80)}" for _ in range(600)]  # made up; any two have a similarity of 0.4
    copies = [f"{pages[0]} {text(n)}" for n in range(1, 9)]
    texts = spark.createDataFrame(list(enumerate(pages + copies)), "node bigint, text string")
    for size in (minhash.BAND_TEXTS, 5):
        monkeypatch.setattr(minhash, "BAND_TEXTS", size)
        found = {r.node: r.component for r in minhash._candidates(texts, 0.8).collect()}
        assert found == dict.fromkeys([0, *range(600, 608)], 0)


def test_benchmark_overlap(documents, odd_rows, spark):
    items = [(1, odd_rows[47][1]), (2, odd_rows[5][1]), (3, "W7 w8,w9"), (4, None), (5, "!"), (10, odd_rows[47][1]), (None, "one")]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = [(i, tuple(w[k : k + 10])) for i, t in items for w in [words(t)] if w for k in range(max(1, len(w) - 9))]
    rows = [*odd_rows, (300, "x W7 W8 w9 w8")]
    expected = []
    for row in rows:
        w, hit, found = words(row[1]), set(), set()
        for item, window in windows:
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found.add(item)
        named = sorted(str(i) for i in found if i is not None)
        expected.append((key(row), len(w), len(hit), len(named), hashlib.sha256(",".join(named).encode()).hexdigest(), bool(hit)))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontaminate.benchmark_overlap(documents(rows), benchmark).collect()
    assert sorted((key(r), *r[1:]) for r in found) == sorted(expected)
    clean = decontaminate.without_benchmark(documents(rows), benchmark)
    assert clean.count() == sum(not r[-1] for r in expected)
    assert decontaminate.without_benchmark(documents(rows), benchmark.limit(0)).count() == len(rows)


def test_empty_tables(documents, spark):
    none = documents([(1, "a")]).where("false")
    assert simhash.near_duplicates(none).count() == 0
    assert minhash.fingerprints(none).count() == 0
    assert minhash.near_duplicates(none).count() == 0
    assert passages.without_repeated_passages(none).count() == 0
    assert decontaminate.benchmark_overlap(none, spark.createDataFrame([(1, "a")], "item_id bigint, text string")).count() == 0
