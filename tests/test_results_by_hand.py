"""Results worked out by hand on made-up files, feed lines and orders."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal as D

import pytest

from tiffin import schema as S
from tiffin.operators import feed, marts, quality
from tiffin.operators import staging as stg_ops
from tiffin.sources import landing

DAYS = [dt.date(2025, 3, day) for day in (1, 2, 3)]


def staged(spark, columns: str, *rows: tuple):
    return stg_ops.conform_to_staging(spark.createDataFrame(rows, columns))


def rows(df) -> set[tuple]:
    found = list(map(tuple, df.collect()))
    assert len(set(found)) == len(found)
    return set(found)


def test_file_inventory(spark, tmp_path):
    sizes = {"load_date=2025-03-01/a.csv": 1_048_576, "load_date=2025-03-01/b c.csv": 0, "load_date=2025-03-02/a.csv": 15_729}
    for name, size in sizes.items():
        path = tmp_path / S.LANDING_PREFIX / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"x" * size)
    (tmp_path / S.LANDING_PREFIX / "load_date=2025-03-02/.a.csv-copying").write_text("not complete")
    assert rows(landing.raw_file_inventory(spark, str(tmp_path))) == {
        (f"{S.LANDING_PREFIX}/load_date=2025-03-01/a.csv", DAYS[0], D("1.00")),
        (f"{S.LANDING_PREFIX}/load_date=2025-03-01/b c.csv", DAYS[0], D("0.00")),
        (f"{S.LANDING_PREFIX}/load_date=2025-03-02/a.csv", DAYS[1], D("0.02")),
    }
    with pytest.raises(FileNotFoundError):
        landing.raw_file_inventory(spark, str(tmp_path / "nowhere"))


def test_a_stopped_landing_keeps_the_old_file(spark, tmp_path):
    old, new = tmp_path / "old.csv", tmp_path / "new.csv"
    old.write_text("old")
    new.write_text("newer")
    path = f"{S.LANDING_PREFIX}/load_date=2025-03-01/a.csv"
    schema = "feed_file_id bigint, path string, uploaded_at timestamp, source_uri string, length bigint"
    upload = lambda i, source: spark.createDataFrame([(i, path, dt.datetime(2025, 3, i), str(source), 5)], schema)
    landed = tmp_path / "landing" / path
    landing.land_uploads(upload(1, old), str(tmp_path / "landing"))
    with pytest.raises(Exception, match="missing.csv"):
        landing.land_uploads(upload(2, tmp_path / "missing.csv"), str(tmp_path / "landing"))
    assert landed.read_text() == "old"
    assert landing.land_uploads(upload(3, new), str(tmp_path / "landing")).first().size_bytes == 5
    assert (landed.read_text(), [p.name for p in landed.parent.glob("*") if p.suffix == ".csv"]) == ("newer", ["a.csv"])


def test_lines_that_a_new_upload_changed(spark):
    uploads = [(1, "p", 1), (2, "p", 2), (3, "p", 3), (4, "q", 1), (5, "r", 1), (6, "r", 2)]
    files = spark.createDataFrame(
        [(i, f"load_date=2025-03-01/{path}", dt.datetime(2025, 3, day), ["Order ID"]) for i, path, day in uploads],
        "feed_file_id bigint, path string, uploaded_at timestamp, header array<string>",
    )
    orders = {1: "zz", 2: "aabcn", 3: "abbdn", 4: "a", 5: "xy", 6: ""}
    lines = spark.createDataFrame(
        [(i, n, *(None if order == "n" else order for _ in S.FEED_NAMES)) for i, text in orders.items() for n, order in enumerate(text, 1)],
        f"feed_file_id bigint, line_no bigint, {', '.join(f'{name} string' for name in S.FEED_NAMES)}",
    )
    found = rows(feed.reupload_diff(files, lines))
    assert found == {("load_date=2025-03-01/p", 3, 2, 2, 2, 3), ("load_date=2025-03-01/r", 6, 5, 0, 2, 0)}


def test_latest_order_versions(spark):
    made = [("1", "a", 0), ("1", "b", 1), ("1", "b", 1), ("1", "c", 1), ("2", "a", 0), ("", "x", 0), ("", "x", 1), (None, "y", 0)]
    stg = staged(spark, "order_id string, review string, load_date date", *((o, r, DAYS[day]) for o, r, day in made))
    latest = stg_ops.latest_order_versions(stg).select("order_id", "review", "load_date")
    assert rows(latest) == {
        ("1", "b", DAYS[1]), ("1", "c", DAYS[1]), ("2", "a", DAYS[0]), ("", "x", DAYS[0]), ("", "x", DAYS[1]), (None, "y", DAYS[0])
    }


def test_check_summary(spark):
    columns = "order_id string, restaurant_id string, customer_id string, total decimal(12,2), distance decimal(10,2), rating decimal(3,2), order_status string, delivery string"
    stg = staged(
        spark, columns,
        ("1", "r", "c", D(-1), D(-2), D("5.5"), "Delivered", "Own"),
        ("1", "", "c", D(0), None, D(5), "delivered", "Own"),
        ("2", "r", None, None, D(1), None, None, "Own"),
    )
    assert rows(quality.check_summary(stg)) == {
        ("row_count", 3), ("duplicate_order_ids", 1), ("null_critical_fields", 5), ("negative_amounts", 2),
        ("invalid_rating", 1), ("status_values", 3), ("delivery_values", 1),
    }


def test_marts_agree_with_the_fact(spark):
    names = ["restaurant_key", "order_date", "order_hour", "order_status", "delivery_partner", "total_amount"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.FACT_SCHEMA.fields)
    made = [(1, DAYS[0], 9, "Delivered", "Own", D(10)), (1, None, None, None, None, D("0.5")), (2, DAYS[0], 9, "Rejected", "Own", None)]
    fact = spark.createDataFrame([tuple(dict(zip(names, row, strict=True)).get(f) for f in S.FACT_COLUMNS) for row in made], schema)
    dim = spark.createDataFrame([(1, "r1", None, None, None, None)], S.DIM_RESTAURANT_SCHEMA)
    sources = ["fact", "daily_orders", "hourly_demand", "restaurant_performance", "delivery_sla"]
    expected = {source: (3, D("10.50")) for source in sources} | {"delivery_sla": (3, None), "restaurant_performance": (2, D("10.50"))}
    assert {source: tuple(totals) for source, *totals in marts.reconciliation(fact, dim).collect()} == expected
