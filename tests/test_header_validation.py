"""Header validation on hand-made uploads: exact names, extra columns, empty files."""

from __future__ import annotations

from tiffin import schema as S
from tiffin.operators import feed

FEED_SCHEMA = "feed_file_id long, line_no long, " + ", ".join(f"{n} string" for n in S.FEED_NAMES)


def test_header_rules(spark):
    std = list(S.FEED_HEADERS)
    lower_total = [h if h != "Total" else "total" for h in std]
    reordered = list(reversed(std)) + ["Promo code"]
    files = spark.createDataFrame(
        [(1, std), (2, lower_total), (3, reordered), (4, []), (5, lower_total)],
        "feed_file_id long, header array<string>",
    )
    lines = spark.createDataFrame(
        [(1, 1, *["x"] * 29), (2, 1, *["x"] * 29), (3, 1, *["x"] * 29)],
        FEED_SCHEMA,
    )
    out = {r.feed_file_id: r for r in feed.header_validation(files, lines).collect()}
    assert (out[1].missing_headers, out[1].extra_headers, out[1].in_order, out[1].data_lines, out[1].accepted) == ([], [], True, 1, True)
    assert out[2].missing_headers == ["Total"] and out[2].extra_headers == ["total"] and not out[2].accepted
    assert out[3].missing_headers == [] and out[3].extra_headers == ["Promo code"] and not out[3].in_order and out[3].accepted
    assert out[4].missing_headers == sorted(std) and out[4].data_lines == 0 and out[4].accepted
    assert out[5].data_lines == 0 and out[5].accepted
