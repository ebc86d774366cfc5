"""Copy tables into a SQL database over JDBC for BI tools, and confirm the copies.

Each table is written with Spark's JDBC writer (parallel inserts in
batches, one connection per partition), replacing an earlier copy, and then
read back to compare row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _column_types(df: DataFrame, max_precision: int) -> str | None:
    """Column types for databases whose DECIMAL precision is below Spark's 38."""
    overrides = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DecimalType) and f.dataType.precision > max_precision:
            overrides.append(f"{f.name} DECIMAL({max_precision},{f.dataType.scale})")
    return ", ".join(overrides) or None


def export_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    url: str,
    properties: dict[str, str] | None = None,
    max_decimal_precision: int = 38,
    partitions: int = 8,
) -> DataFrame:
    """Write each DataFrame to its table at ``url``; returns (table_name, rows_written, rows_read_back)."""
    props = dict(properties or {})
    rows = []
    for name, df in tables.items():
        writer = (
            df.repartition(partitions)
            .write.mode("overwrite")
            .option("batchsize", "10000")
            .option("truncate", "false")
        )
        types = _column_types(df, max_decimal_precision)
        if types:
            writer = writer.option("createTableColumnTypes", types)
        written = df.count()
        writer.jdbc(url, name, properties=props)
        back = spark.read.jdbc(url, name, properties=props).count()
        rows.append((name, written, back))
    return spark.createDataFrame(rows, "table_name string, rows_written long, rows_read_back long")
