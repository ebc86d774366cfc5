"""Operations that judge, count or take single documents, over small invented tables."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tiffin.llm import language, line_dedup, main_text, mixing, token_counts, toxicity


def test_later_copies_of_line_runs_go(documents):
    long, short = "a line that has six words", "two words"
    rows = [
        (1, f"{long}\nfirst\n{short}"),
        (2, f"second\n  {long}\n\n{short}\nthird"),
        (3, f"{short}\nx y\nz\nlast"),
        (4, f"own\n{short}\nx y\nz"),
        (5, long),
        (6, None),
        (7, ""),
        (7, ""),
    ]
    found = {r.doc_id: r for r in line_dedup.dedup_lines(documents(rows)).collect()}
    assert found[1].text == rows[0][1] and found[1].n_removed == 0
    assert found[2].text == f"second\n\n{short}\nthird" and (found[2].n_lines, found[2].n_removed) == (5, 1)
    assert found[3].text == rows[2][1]
    assert found[4].text == "own" and found[4].n_removed == 3  # a run of short lines, five words together
    assert found[5].text == "" and found[6].text is None and found[7].text == ""
    assert line_dedup.dedup_lines(documents(rows)).count() == len(rows)
    assert line_dedup.dedup_lines(documents(rows).where("false")).count() == 0


def test_line_repeated_many_times_in_one_document(documents):
    found = line_dedup.dedup_lines(documents([(1, "\n".join(["ab cd"] * 100))])).first()
    assert (found.text, found.n_removed) == ("ab cd", 99)


def test_mix_meets_its_targets(documents):
    rng = random.Random(3)
    rows = [(i, "w " * int(rng.paretovariate(1.2) * 20), f"s{i % 9 if i % 3 else 0}") for i in range(9000)]
    rows += [(9001, None, "s1"), (9002, "", None), (9003, "one two", None), (None, "a", "s2"), (5, "same", "s1"), (5, "same", "s1")]
    mix = mixing.mix_sources(documents(rows)).toPandas()
    assert len(mix) == len(rows) and (mix.taken == mix.copies * mix["size"]).all() and mix.copies.max() <= 3
    by_source = mix.groupby("source", dropna=False).agg({"size": "sum", "taken": "sum", "target": "first", "source_size": "first"})
    assert (by_source["size"] == by_source.source_size).all()
    assert abs(by_source.target.sum() - mix["size"].sum()) < 1e-3
    assert (by_source.target <= 3 * by_source["size"] + 1e-6).all()
    large = by_source[by_source["size"] > 10_000]
    assert ((large.taken - large.target).abs() < 0.1 * large.target).all()
    again = mixing.mix_sources(documents(rows).repartition(5)).toPandas()
    assert sorted(mix[["size", "taken"]].itertuples(index=False)) == sorted(again[["size", "taken"]].itertuples(index=False))


def test_targets_share_what_exceeds_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 10), (None, 100)], "source string, size bigint")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets["a"] == targets["c"] == 30 and abs(targets[None] - 300) < 1e-9 and abs(targets["b"] - 760) < 1e-9


def test_mixed_documents_have_one_row_each(documents):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (2, "a c", "y"), (3, None, "y")]
    mixed = mixing.mixed(documents(rows))
    assert mixed.select("doc_id").distinct().count() == mixed.count() and mixed.where("copies < 1").count() == 0


def test_toxic_texts_are_found(documents, spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    insults = ["blorp", "gronk"]  # stand for insults
    rows, labels = [], []
    for i in range(600):
        toxic = i % 5 == 0
        text = [rng.choice(words) for _ in range(rng.randint(5, 60))] + [rng.choice(insults)] * toxic
        rng.shuffle(text)
        rows.append((i, " ".join(text)))
        if i < 400:
            labels.append((i, 0, int(toxic)))
    rows += [(1000, None), (1001, ""), (1002, "w1 " * 30_000), (1003, "w1 " * 30_000 + "Blorp! gronk.")]
    table = spark.createDataFrame([*labels, (None, 1, 1), (3, None, 1), (77777, 0, 1)], "doc_id bigint, rude int, toxic int")
    found = {r.doc_id: r.is_toxic for r in toxicity.toxicity(documents(rows), table, ["rude", "toxic"]).collect()}
    assert all(found[i] == (i % 5 == 0) for i in range(400, 600))
    assert not found[1000] and not found[1001] and not found[1002] and found[1003]
    kept = toxicity.without_toxic(documents(rows), table, ["rude", "toxic"])
    assert kept.columns == documents(rows).columns and kept.count() == sum(not x for x in found.values())
    assert toxicity.toxicity(documents(rows), table.where("false"), ["rude", "toxic"]).where("is_toxic").count() == 0


def test_token_counts_come_from_the_cache(documents, odd_rows, tmp_path):
    file, cache = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), str(tmp_path / "cache")
    rows = [*odd_rows, (400, "It's <|endoftext|> a<|endoftext|>b é \x1c x y 12!?"), (401, "ＡΣ ς\x85İ")]
    tokenizer = Tokenizer.from_file(file)
    count = lambda t: len(tokenizer.encode(t or "", add_special_tokens=False).ids)
    found = token_counts.token_counts(documents(rows), file, cache).collect()
    expected = [(r[0], len((r[1] or "").encode()), count(r[1])) for r in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    spark = documents(rows).sparkSession
    stored = spark.read.parquet(cache).count()
    again = token_counts.token_counts(documents([*rows, (500, "new text")]), file, cache)
    assert again.where("doc_id = 500").first().n_tokens == count("new text")
    assert spark.read.parquet(cache).count() == stored + 1


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    parts = {"xa": ["ka", "lo", "mi", "tre"], "xb": ["ßo", "un", "lo", "sche"], "xc": ["да", "не", "то"]}  # invented languages
    text = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))
    rows = [(i, text(lang, rng.randint(3, 40)), lang) for i, lang in enumerate(rng.choices(list(parts), k=300))]
    schema = "doc_id bigint, text string, lang string"
    models = language.train(spark.createDataFrame([*rows, (1, None, "xa"), (2, "abc", None)], schema))
    test = [(i, text(lang, 8), lang) for i, lang in enumerate(rng.choices(list(parts), k=200))]
    odd = [(900, None, "xa"), (901, "", "xa"), (902, "12 ?!", "xa"), (903, "𠀀", "xa"), (904, "ka" * 300_000, "xb")]
    found = {r.doc_id: r for r in language.detect_language(spark.createDataFrame(test + odd, schema), models).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in test) >= 198
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert found[903].lang_pred in parts and found[904].lang_pred == "xa"
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language.train(spark.createDataFrame([], schema))
    assert language.detect_language(spark.createDataFrame(test, schema), nothing).where("lang_pred <> 'und'").count() == 0


def test_language_is_sure_behind_a_foreign_opening(spark):
    rng = random.Random(6)
    parts = {"xa": ["ka", "lo", "mi", "tre"], "xb": ["un", "sche", "lo", "gor"]}  # invented languages
    text = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))
    rows = [(i, f"{text('xb' if lang == 'xa' else 'xa', 40)} {text(lang, 120)}", lang) for i, lang in enumerate(["xa", "xb"] * 100)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = language.detect_language(table.where("doc_id >= 150"), language.train(table.where("doc_id < 150"))).collect()
    assert all(r.lang_pred == rows[r.doc_id][2] and r.sure for r in found)


PAGE = """<!doctype html><html><head><title>No</title><style>p {}</style></head><body class="page">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Menu</a></li></ul></nav>
<div class="cookie-notice">We use <b>cookies</b> for many reasons that nobody wants to read about here.</div>
<article><h1>A &amp; B</h1><p>First   part,<br>second&nbsp;part.<p>Un<b>brok</b>en
 word<script>var t = "</p>";</script></p><div class="ad">Buy</div><p>5 &lt; 6.</p><ul><li>x</li></ul></article>
<aside>Related texts, and more of them, all over the side of the page</aside>
<section id="comments"><p>A reader says something long that isn't part of the text.</p></section>
<form><p>Your name</p><input type="text"></form><footer>&copy; Us</footer></body></html>"""


def test_main_text_of_a_page(spark):
    expected = "A & B\nFirst part, second part.\nUnbroken word\n5 < 6.\nx"
    assert main_text.main_text(PAGE) == expected
    assert main_text.main_text(PAGE.replace("<article>", "<div>").replace("</article>", "</div>")) == expected
    assert main_text.main_text(PAGE[: PAGE.index("</article>")]) == expected
    assert main_text.main_text("plain < text") == "plain < text"
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (3, "u", "")], "page_id bigint, url string, html string")
    found = main_text.extract_main_text(pages.withColumn("text", F.lit("other"))).collect()
    assert sorted((r.page_id, r.n_chars) for r in found) == [(1, len(expected)), (2, 0), (3, 0), (3, 0)]


def test_names_of_layouts_and_headings_keep_their_text():
    body = "<h1>Title</h1><p>The first paragraph of a page.</p><p>And one more.</p>"
    text = "Title\nThe first paragraph of a page.\nAnd one more."
    for name in ("layout has-sidebar", "no-header", "page--with-menu", "sidebar-left"):
        assert main_text.main_text(f'<body><div class="{name}">{body}<div class="ad">Buy</div></div></body>') == text
    inner = '<section id="search-algorithms"><p>Trees.</p></section><h2 id="related-work">Related work</h2><p>Much.</p>'
    assert main_text.main_text(f"<article>{body}{inner}</article>") == f"{text}\nTrees.\nRelated work\nMuch."


def test_short_parts_of_the_text_stay_beside_long_ones():
    long = "A long paragraph. " * 200
    nested = f"<main><h1>Title</h1><p>Lead</p><article><p>{long}</p></article></main>"
    assert main_text.main_text(nested) == f"Title\nLead\n{long.strip()}"
    assert main_text.main_text(f"<h1>Title</h1><iframe src='v'></iframe><p>{long}</p>") == f"Title\n{long.strip()}"
    assert main_text.main_text(f"<article>Short</article><article>{long}</article>") == f"Short\n{long.strip()}"
    part = "A part of the page that has a sentence of its own, and a few more words to end it."
    assert main_text.main_text(f"<p>{part}</p><nav>Menu</nav><p>{long}</p>") == f"{part}\n{long.strip()}"
    assert main_text.main_text(f"<p>Home</p><nav>Menu</nav><p>{long}</p>") == long.strip()


def test_comments_go_and_headers_of_articles_stay():
    comments = "<p>A reader says much more than the article does, at great length.</p>" * 9
    two = "<p>The first of two paragraphs.</p><p>And the second.</p>"
    text = "The first of two paragraphs.\nAnd the second."
    for opening in ('<div id="comments">', '<div class="comment-list">', '<div id="disqus_thread">'):
        assert main_text.main_text(f"<article>{two}{opening}{comments}</div></article>") == text
        assert main_text.main_text(f"<div>{two}</div>{opening}<article>{comments}</article></div>") == text
    assert main_text.main_text(f"<article>{two}</article><article class='comment'>{comments}</article>") == text
    assert main_text.main_text(f"<div class='comments-open'>{two}</div>") == text
    short = "An article of no more than forty chars."
    assert main_text.main_text(f"<p>{short}</p><section class='comments'>{comments}</section>") == short
    header = "<header class='entry-header'><h1>Title</h1><p>Lead</p></header>"
    assert main_text.main_text(f"<header>Site</header><article>{header}{two}</article>") == f"Title\nLead\n{text}"
