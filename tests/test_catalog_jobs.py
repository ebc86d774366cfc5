"""Catalog jobs on made-up uploads: what readers see when a job stops, and what happens to bad files."""

from __future__ import annotations

import csv
import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tiffin import schema as S
from tiffin.operators import marts
from tiffin.operators import staging as stg_ops
from tiffin.plans import pipeline
from tiffin.plans import warehouse_versions as versions
from tiffin.plans.warehouse_build import IntegrityError

DAY = dt.date(2025, 3, 1)
CLOCK = dt.datetime(2025, 6, 1)


@pytest.fixture
def db():
    return f"made_{uuid.uuid4().hex[:8]}"


def upload(root, name: str, orders: list[str], headers: list[str] = S.FEED_HEADERS, day: dt.date = DAY, **cells: str) -> None:
    folder = root / S.LANDING_PREFIX / f"load_date={day}"
    folder.mkdir(parents=True, exist_ok=True)
    shown = {"Restaurant ID": "r1", "Restaurant name": "Made Up", "Customer ID": "c1", "Order Placed At": "11:38 PM, September 10 2024"}
    with open(folder / name, "w", newline="") as file:
        writer = csv.writer(file)
        writer.writerow(headers)
        for order in orders:
            row = shown | {"Order ID": order, "Total": "12.50", "Order Status": "Delivered"} | cells
            writer.writerow([row.get(header, "") for header in headers])


def orders(spark, db: str) -> list[str]:
    return sorted(r.order_id for r in spark.table(f"{db}.{pipeline.STAGING_TABLE}").select("order_id").collect())


def test_a_date_is_replaced_whole_and_bad_files_are_listed(spark, tmp_path, db, monkeypatch):
    pipeline.create_staging_table(spark, str(tmp_path / "tables"), db)
    root = tmp_path / "landing"
    upload(root, "good.csv", ["1", "2"])
    upload(root, "bad.csv", ["3", "4"], Total="twelve")
    upload(root, "short.csv", ["5"], S.FEED_HEADERS[1:])
    assert pipeline.load_staging_date(spark, str(root), DAY, CLOCK, db) == 2
    assert orders(spark, db) == ["1", "2"]
    rejected = spark.table(f"{db}.{pipeline.REJECTED_TABLE}")
    assert {r.path.split("/")[-1]: r.reason for r in rejected.collect()} == {
        "bad.csv": "2 lines with cells that don't parse or fit",
        "short.csv": f"missing headers: {S.FEED_HEADERS[0]}",
    }

    upload(root, "good.csv", ["6"])
    upload(root, "bad.csv", ["3"])
    right = stg_ops.rows_from_scan
    fails = F.raise_error(F.lit("stopped while writing")).cast("string")
    monkeypatch.setattr(stg_ops, "rows_from_scan", lambda *given: right(*given).withColumn("review", fails))
    with pytest.raises(Exception, match="stopped while writing"):
        pipeline.load_staging_date(spark, str(root), DAY, CLOCK, db)
    assert orders(spark, db) == ["1", "2"]
    monkeypatch.undo()
    assert pipeline.load_staging_date(spark, str(root), DAY, CLOCK, db) == 2
    assert orders(spark, db) == ["3", "6"]

    upload(root, "good.csv", [])
    upload(root, "bad.csv", [])
    assert pipeline.load_staging_date(spark, str(root), DAY, CLOCK, db) == 0
    assert orders(spark, db) == []


def test_changed_files_replace_only_their_own_rows(spark, tmp_path, db):
    pipeline.create_staging_table(spark, str(tmp_path / "tables"), db)
    root, later = tmp_path / "landing", CLOCK + dt.timedelta(days=1)
    where = f"{S.LANDING_PREFIX}/load_date={DAY}"
    changed = lambda *names: spark.createDataFrame([(f"{where}/{name}",) for name in names], "path string")
    rejections = lambda: {r.path.split("/")[-1] for r in spark.table(f"{db}.{pipeline.REJECTED_TABLE}").collect()}
    for name, order in [("a.csv", "1"), ("b.csv", "2"), ("c.csv", "3")]:
        upload(root, name, [order, order])
    for name in ("bad.csv", "worse.csv"):
        upload(root, name, ["4"], Total="twelve")
    assert pipeline.load_staging_date(spark, str(root), DAY, CLOCK, db) == 6

    upload(root, "a.csv", ["5"])
    upload(root, "b.csv", ["6"], Rating="4/5")
    upload(root, "bad.csv", ["7"])
    upload(root, "new.csv", ["8"])
    (root / where / "c.csv").write_text("made-up text that would fail if it were read")
    for _ in range(2):  # a repeated load changes nothing
        assert pipeline.load_staging_date(spark, str(root), DAY, later, db, changed("a.csv", "b.csv", "bad.csv", "new.csv")) == 5
        assert orders(spark, db) == ["3", "3", "5", "7", "8"]
        assert rejections() == {"b.csv", "worse.csv"}
    stamps = {r.order_id: r.loaded_at for r in spark.table(f"{db}.{pipeline.STAGING_TABLE}").collect()}
    assert stamps == {"3": CLOCK, "5": later, "7": later, "8": later}


def test_widening_survives_a_stop_at_any_step(spark, tmp_path, db, monkeypatch):
    table = f"{db}.{pipeline.STAGING_TABLE}"
    old = stg_ops.conform_to_staging(spark.range(30).select(F.col("id").cast("string").alias("order_id"), F.lit(DAY).alias("load_date")))
    spark.sql(f"CREATE DATABASE {db}")
    old.withColumn("items_in_order", F.lit(7)).write.partitionBy("load_date").option("path", str(tmp_path / "old")).saveAsTable(table)
    run, steps = spark.sql, []

    def stops(statement: str):
        if statement.startswith("ALTER TABLE"):
            steps.append(statement)
            if len(steps) in (1, 3):  # before the first renaming, then between the two
                raise KeyboardInterrupt
        return run(statement)

    monkeypatch.setattr(spark, "sql", stops)
    for _ in range(2):
        with pytest.raises(KeyboardInterrupt):
            pipeline.create_staging_table(spark, str(tmp_path), db)
    for _ in range(2):
        rows = pipeline.create_staging_table(spark, str(tmp_path), db)
        assert (rows.count(), rows.where("items_in_order = '7'").count()) == (30, 30)
    assert rows.columns == S.STAGING_COLUMNS


def test_refresh_switches_all_tables_at_once(spark, tmp_path, db, monkeypatch):
    names = list(versions.WAREHOUSE_SCHEMAS)
    counts = lambda: [spark.table(f"{db}.{name}").count() for name in names]
    where = str(tmp_path / "tables")
    pipeline.create_staging_table(spark, where, db)
    versions.create_warehouse_tables(spark, where, db)
    assert counts() == [0, 0, 0]
    upload(tmp_path, "a.csv", ["1", "2"])
    pipeline.load_staging_date(spark, str(tmp_path), DAY, CLOCK, db)
    found = versions.refresh_warehouse(spark, where, CLOCK, db, db)
    assert {r.table_name: r.row_count for r in found.collect()} == dict(zip(names, [1, 1, 2], strict=True))
    pipeline.publish_mart_views(spark, db, db)

    upload(tmp_path, "b.csv", ["3"], **{"Restaurant ID": "r2"})
    pipeline.load_staging_date(spark, str(tmp_path), DAY, CLOCK, db)
    right = versions.wh.fact_orders
    monkeypatch.setattr(versions.wh, "fact_orders", lambda *given: right(*given).withColumn("customer_key", F.lit(99).cast("long")))
    with pytest.raises(IntegrityError, match="fk_fact_orders_customer=3"):
        versions.refresh_warehouse(spark, where, CLOCK, db, db)
    assert counts() == [1, 1, 2]
    monkeypatch.undo()
    versions.refresh_warehouse(spark, where, CLOCK, db, db)
    assert counts() == [2, 1, 3]

    fact, restaurants = spark.table(f"{db}.fact_orders"), spark.table(f"{db}.dim_restaurant")
    expected = {
        "daily_orders": marts.daily_orders(fact),
        "hourly_demand": marts.hourly_demand(fact),
        "restaurant_performance": marts.restaurant_performance(fact, restaurants),
        "delivery_sla": marts.delivery_sla(fact),
    }
    for name, mart in expected.items():
        assert sorted(map(tuple, spark.table(f"{db}.{name}").collect()), key=str) == sorted(map(tuple, mart.collect()), key=str)


def test_good_lines_of_rejected_files_are_recovered_once(spark, tmp_path, db, monkeypatch):
    pipeline.create_staging_table(spark, str(tmp_path / "tables"), db)
    root = tmp_path / "landing"
    upload(root, "good.csv", ["1", "2"])
    upload(root, "bad.csv", ["3", "3", "4"])
    with open(root / S.LANDING_PREFIX / f"load_date={DAY}" / "bad.csv", "a", newline="") as file:  # made-up lines that don't parse
        cells = {"Order ID": "5", "Total": " 1,2x", "Distance": ">10km"}
        csv.writer(file).writerow([cells.get(header, "") for header in S.FEED_HEADERS])
    upload(root, "all_bad.csv", ["6"], Rating="4/5")
    upload(root, "short.csv", ["7"], S.FEED_HEADERS[1:])
    assert pipeline.load_staging_date(spark, str(root), DAY, CLOCK, db) == 2
    before = spark.table(f"{db}.{pipeline.STAGING_TABLE}").collect()

    later = CLOCK + dt.timedelta(days=1)
    right = stg_ops.rows_from_scan
    fails = F.raise_error(F.lit("stopped while writing")).cast("string")
    monkeypatch.setattr(stg_ops, "rows_from_scan", lambda *given: right(*given).withColumn("review", fails))
    with pytest.raises(Exception, match="stopped while writing"):
        pipeline.recover_rejected_files(spark, str(root), later, db)
    assert orders(spark, db) == ["1", "2"]
    monkeypatch.undo()
    for clock in (later, later + dt.timedelta(days=1)):
        found = pipeline.recover_rejected_files(spark, str(root), clock, db)
        assert orders(spark, db) == ["1", "2", "3", "3", "4"]
        assert {r.loaded_at for r in found.where("order_id > 2").collect()} == {later}
        kept = spark.table(f"{db}.{pipeline.STAGING_TABLE}").where(F.col("loaded_at") == F.lit(CLOCK)).collect()
        assert sorted(map(str, kept)) == sorted(map(str, before))
        bad = {r.order_id: r for r in spark.table(f"{db}.{pipeline.QUARANTINE_TABLE}").collect()}
        assert set(bad) == {"5", "6"}
        assert {(e.column_name, e.cell_value, e.reason) for e in bad["5"].errors} == {
            ("total", " 1,2x", "amount"),
            ("distance", ">10km", "distance"),
        }
        assert (bad["5"].total, bad["6"].rating) == (" 1,2x", "4/5")


def test_many_dates_are_parsed_in_one_job_and_shown_one_by_one(spark, tmp_path, db, monkeypatch):
    pipeline.create_staging_table(spark, str(tmp_path / "tables"), db)
    root, read, scans = tmp_path / "landing", pipeline.landed_lines, []
    days = [DAY + dt.timedelta(days=i) for i in range(4)]
    for i, day in enumerate(days):
        upload(root, "a.csv", [str(i)], day=day, **({"Total": "twelve"} if i == 1 else {}))
    monkeypatch.setattr(pipeline, "landed_lines", lambda *given, **named: scans.append(given[2]) or read(*given, **named))

    def stops(day: dt.date) -> None:
        if day == days[2]:
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        pipeline.load_all_dates(spark, str(root), CLOCK, str(tmp_path / "progress"), db, stops)
    assert orders(spark, db) == ["0", "2"]
    pipeline.load_all_dates(spark, str(root), CLOCK, str(tmp_path / "progress"), db)
    assert orders(spark, db) == ["0", "2", "3"]
    assert scans == [days, days[3:]]
    rejected = spark.table(f"{db}.{pipeline.REJECTED_TABLE}").collect()
    assert [r.load_date for r in rejected] == [days[1]]
