"""The warehouse tables as a row of versions, of which readers see one.

``<name>_runs`` keeps the rows of every version of a table in partitions of its
own; the fact and the daily restaurant details are split by load date too.  The
view ``<name>`` shows the version that the view ``published`` names, so replacing
that one view switches all tables.  The table ``parts`` lists what each
version consists of.  A new version takes over unchanged parts by pointing its
partitions at their folders, without copying rows.

``refresh_warehouse`` rebuilds everything.  ``update_warehouse`` keeps all keys and
reads only the load dates whose staging rows have changed.  Versions that stop
half-way are never published, and readers keep the one before.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin import schema as S
from tiffin.operators import warehouse as wh
from tiffin.plans.warehouse_build import assert_integrity
from tiffin.session import configure

STAGING_TABLE = "stg_food_delivery_orders"

#: Columns of the tables that readers see.
WAREHOUSE_SCHEMAS = {
    "dim_restaurant": S.DIM_RESTAURANT_SCHEMA,
    "dim_customer": S.DIM_CUSTOMER_SCHEMA,
    "fact_orders": S.FACT_SCHEMA,
}
#: Restaurant details by load date, from which the dimension takes the largest of all dates.
RESTAURANT_DAYS = "restaurant_days"
_DAYS_SCHEMA = T.StructType([f for f in S.STAGING_SCHEMA.fields if f.name in (*wh.RESTAURANT_DETAILS, "restaurant_id", "load_date")])
_STORED = WAREHOUSE_SCHEMAS | {RESTAURANT_DAYS: _DAYS_SCHEMA}
_PARTS = "table_name string, load_date date, folder string, files string, content string, last_key bigint"


def ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


@dataclass(frozen=True)
class Part:
    """The rows of a table, or of one of its load dates: their folder and what they were built from."""

    folder: str | None
    files: str | None = None
    content: str | None = None


@dataclass
class Version:
    """What the warehouse tables consist of, by table and load date (None for dimensions)."""

    spark: SparkSession
    db: str
    run: str
    parts: dict[tuple[str, dt.date | None], Part] = field(default_factory=dict)
    last_key: int = 0

    @classmethod
    def published(cls, spark: SparkSession, db: str) -> Version:
        version = cls(spark, db, spark.table(f"{db}.published").first()["run"])
        for row in spark.table(f"{db}.parts").where(F.col("run") == version.run).collect():
            version.parts[row.table_name, row.load_date] = Part(row.folder, row.files, row.content)
            version.last_key = max(version.last_key, row.last_key)
        return version

    def next(self, clock: dt.datetime) -> Version:
        """An empty version to follow this one."""
        run = f"{clock.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
        return Version(self.spark, self.db, run, last_key=self.last_key)

    def rows(self, name: str) -> DataFrame:
        stored = self.spark.table(f"{self.db}.{name}_runs").where(F.col("run") == self.run)
        return stored.select(*_STORED[name].names)

    def write(self, name: str, rows: DataFrame) -> None:
        """Store ``rows`` as this version's, and note their folders."""
        table = f"{self.db}.{name}_runs"
        rows.withColumn("run", F.lit(self.run)).select(*self.spark.table(table).columns).write.mode("overwrite").insertInto(table)
        home = self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
        for (partition,) in self.spark.sql(f"SHOW PARTITIONS {table} PARTITION (run = '{self.run}')").collect():
            day = partition.partition("/load_date=")[2]
            key = (name, dt.date.fromisoformat(day) if day else None)
            self.parts.setdefault(key, Part(f"{home.rstrip('/')}/{partition}"))

    def take_over(self, parts: dict[tuple[str, dt.date | None], Part]) -> None:
        """Make parts of an earlier version belong to this one too."""
        for name in {name for name, _ in parts}:
            found = [(day, part.folder) for (table, day), part in parts.items() if table == name and part.folder]
            for i in range(0, len(found), 500):
                places = " ".join(
                    f"PARTITION (run = '{self.run}'{f', load_date = DATE {day.isoformat()!r}' if day else ''}) LOCATION '{folder}'"
                    for day, folder in found[i : i + 500]
                )
                self.spark.sql(f"ALTER TABLE {self.db}.{name}_runs ADD {places}")
        self.parts |= parts

    def note_parts(self) -> None:
        rows = [(*key, part.folder, part.files, part.content, self.last_key) for key, part in self.parts.items()]
        noted = self.spark.createDataFrame(rows, _PARTS).withColumn("run", F.lit(self.run)).coalesce(1)
        noted.write.mode("overwrite").insertInto(f"{self.db}.parts")

    def publish(self) -> None:
        """Switch readers of all tables to this version."""
        self.note_parts()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.db}.published AS SELECT '{self.run}' AS run")


def create_warehouse_tables(spark: SparkSession, location: str, warehouse_db: str = "warehouse") -> DataFrame:
    """Create the warehouse namespace and each missing table, empty and typed; returns ``warehouse_columns``.

    Existing plain tables keep their rows: these are copied into the first
    version, then the table is renamed to ``<name>_before_versions`` and a view takes its
    place.  A run that stopped on the way is finished by the next one.
    """
    configure(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {warehouse_db}")
    home = location.rstrip("/")
    stored = {name: (schema, "run, load_date" if "load_date" in schema.names else "run") for name, schema in _STORED.items()}
    for name, (schema, by) in stored.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {warehouse_db}.{name}_runs ({ddl_columns(schema)}, run STRING) USING parquet "
            f"PARTITIONED BY ({by}) LOCATION '{home}/{name}_runs-{uuid.uuid4().hex[:8]}'"
        )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {warehouse_db}.parts ({_PARTS}, run string) USING parquet "
        f"PARTITIONED BY (run) LOCATION '{home}/parts-{uuid.uuid4().hex[:8]}'"
    )
    if not spark.catalog.tableExists(f"{warehouse_db}.published"):
        spark.sql(f"CREATE VIEW {warehouse_db}.published AS SELECT 'none' AS run")
    for name, schema in WAREHOUSE_SCHEMAS.items():
        table = f"{warehouse_db}.{name}"
        if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType != "VIEW":
            version = Version.published(spark, warehouse_db)
            existing = spark.table(table)
            columns = [F.col(f.name) if f.name in existing.columns else F.lit(None).alias(f.name) for f in schema.fields]
            version.write(name, existing.select(*(c.cast(f.dataType).alias(f.name) for c, f in zip(columns, schema.fields, strict=True))))
            if name == "fact_orders":
                version.last_key = existing.agg(F.max("order_key")).first()[0] or 0
            version.note_parts()
            spark.sql(f"ALTER TABLE {table} RENAME TO {table}_before_versions")
        columns = ", ".join(f"`{c}`" for c in schema.names)
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {table} AS SELECT {columns} FROM {table}_runs "
            f"WHERE run = (SELECT run FROM {warehouse_db}.published)"
        )
    return warehouse_columns(spark, warehouse_db)


def warehouse_columns(spark: SparkSession, warehouse_db: str = "warehouse") -> DataFrame:
    """Every column of the three tables, with its place, type and the table's number of rows."""
    found = []
    for name in WAREHOUSE_SCHEMAS:
        table = spark.table(f"{warehouse_db}.{name}")
        n = table.count()
        found += [(name, i, f.name, f.dataType.simpleString(), n) for i, f in enumerate(table.schema.fields, 1)]
    return spark.createDataFrame(found, "table_name string, position int, column_name string, data_type string, row_count bigint")


def _files_by_date(staging: DataFrame) -> dict[dt.date, str]:
    """A digest of the names, sizes and times of each load date's files; no column is read."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = staging.groupBy("load_date", file.alias("file")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum(F.xxhash64("file", "n").cast("decimal(20,0)")).cast("string")
    return dict(files.groupBy("load_date").agg(total).collect())


def _content_by_date(staging: DataFrame) -> dict[dt.date, str]:
    """A digest of each load date's rows, in any order, without the time of their loading."""
    columns = [name for name in S.STAGING_COLUMNS if name not in ("load_date", "loaded_at")]
    hashes = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(20,0)")).cast("string") for seed in (1, 2)]
    return dict(staging.groupBy("load_date").agg(F.concat_ws(":", F.count(F.lit(1)).cast("string"), *hashes)).collect())


def _on(rows: DataFrame, days: set[dt.date]) -> DataFrame:
    return rows.where(F.col("load_date").isin(sorted(days))) if days else rows.where(F.lit(False))


def _counts(spark: SparkSession, db: str) -> DataFrame:
    counts = [(name, spark.table(f"{db}.{name}").count()) for name in WAREHOUSE_SCHEMAS]
    return spark.createDataFrame(counts, "table_name string, row_count long")


def _build(version: Version, before: Version, clock: dt.datetime, staging: DataFrame, parts: dict[dt.date, Part], changed: set[dt.date]) -> None:
    """Fill ``version``: dimensions that continue those of ``before``, the fact rows of ``changed``, and all else as it was.

    The new fact rows are checked before publication.  The others were checked when they were
    written, and no key of a dimension ever goes.
    """
    rows = _on(staging, changed)
    for name in (RESTAURANT_DAYS, "fact_orders"):
        version.take_over({(n, day): part for (n, day), part in before.parts.items() if n == name and day in parts and day not in changed})
    version.write(RESTAURANT_DAYS, wh.restaurant_days(rows).hint("rebalance", "load_date"))
    details = wh.largest_details(version.rows(RESTAURANT_DAYS))
    version.write("dim_restaurant", wh.restaurant_upsert(before.rows("dim_restaurant"), details, clock))
    customers = rows.where("customer_id IS NOT NULL").select("customer_id").distinct()
    version.write("dim_customer", wh.customer_upsert(before.rows("dim_customer"), customers, clock))
    restaurants, customers = version.rows("dim_restaurant"), version.rows("dim_customer")
    fact = wh.fact_orders(rows, restaurants, customers, clock)
    version.write("fact_orders", fact.withColumn("order_key", F.col("order_key") + before.last_key).hint("rebalance", "load_date"))
    written = _on(version.rows("fact_orders"), changed)
    assert_integrity(written, restaurants, customers)
    version.last_key = max(before.last_key, written.agg(F.max("order_key")).first()[0] or 0)
    for day, part in parts.items():
        stored = version.parts.get(("fact_orders", day), Part(None))
        version.parts["fact_orders", day] = replace(part, folder=stored.folder)


def refresh_warehouse(
    spark: SparkSession,
    location: str,
    clock: dt.datetime,
    staging_db: str = "staging",
    warehouse_db: str = "warehouse",
) -> DataFrame:
    """Rebuild both dimensions and the fact from all staging rows, check, then publish.

    Keys are given anew.  Only when the integrity check reports no violation do
    readers see the new tables, all at once.  Returns (table_name, row_count).
    """
    create_warehouse_tables(spark, location, warehouse_db)
    staging = spark.table(f"{staging_db}.{STAGING_TABLE}")
    parts = {day: Part(None, files) for day, files in _files_by_date(staging).items()}
    version = Version.published(spark, warehouse_db).next(clock)
    _build(version, Version(spark, warehouse_db, "blank"), clock, staging, parts, set(parts))
    version.publish()
    return _counts(spark, warehouse_db)


def update_warehouse(
    spark: SparkSession,
    location: str,
    clock: dt.datetime,
    staging_db: str = "staging",
    warehouse_db: str = "warehouse",
) -> DataFrame:
    """Bring the warehouse up to date with staging, rewriting only the load dates that have changed.

    A load date has changed if its files have, and then its rows, apart from
    loaded_at.  All restaurants, customers and unchanged fact rows keep their
    keys.  Without any change nothing is written.  Returns (table_name, row_count).
    """
    create_warehouse_tables(spark, location, warehouse_db)
    staging = spark.table(f"{staging_db}.{STAGING_TABLE}")
    before = Version.published(spark, warehouse_db)
    known = {day: part for (name, day), part in before.parts.items() if name == "fact_orders"}
    files = _files_by_date(staging)
    doubtful = {day for day in files if day not in known or known[day].files != files[day]}
    content = _content_by_date(_on(staging, doubtful)) if doubtful else {}
    changed = {day for day in doubtful if day not in known or known[day].content != content[day]}
    if changed or set(known) - set(files):
        parts = {day: Part(None, files[day], content.get(day) or known[day].content) for day in files}
        version = before.next(clock)
        _build(version, before, clock, staging, parts, changed)
        version.publish()
    return _counts(spark, warehouse_db)


def merge_dimension(spark: SparkSession, name: str, new: DataFrame, clock: dt.datetime, warehouse_db: str = "warehouse") -> DataFrame:
    """Merge newly built rows into the published dimension ``name``, in its place; returns the dimension.

    Known ids keep their keys, new ones get the next (see ``restaurant_upsert`` and
    ``customer_upsert``).  If nothing has changed, nothing is written.
    """
    configure(spark)
    before = Version.published(spark, warehouse_db)
    merge = {"dim_restaurant": wh.restaurant_upsert, "dim_customer": wh.customer_upsert}[name]
    version = before.next(clock)
    version.write(name, merge(before.rows(name), new, clock))
    if not version.rows(name).exceptAll(before.rows(name)).isEmpty():
        version.take_over({key: part for key, part in before.parts.items() if key[0] != name})
        version.publish()
    return spark.table(f"{warehouse_db}.{name}")
