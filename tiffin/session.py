"""Session settings the jobs rely on, and the shared work folder.

The jobs need ANSI arithmetic (overflow raises instead of wrapping), UTC as
the session time zone (order times are zone-free wall-clock values) and
dynamic partition overwrite (a load replaces only the dates it writes).  Tasks
that write rows of several dates keep a file open for each, instead of sorting.
The JVM interprets methods above 8,000 bytes, so steps that would need one (the
parsing of all 29 cells, say) are generated in smaller pieces.  The settings are applied to whatever session the caller passes in.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

REQUIRED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "100",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def ship_by_value(module_name: str) -> None:
    """Send functions of ``module_name`` (and its submodules) to Python workers by value.

    The few jobs that run Python in tasks (file copies, stateful streaming)
    then work on executors where the package is not installed.
    """
    import sys

    from pyspark import cloudpickle

    module = sys.modules.get(module_name)
    if module is not None:
        try:
            cloudpickle.register_pickle_by_value(module)
        except ValueError:
            pass


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job expects."""
    ship_by_value("tiffin")
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def dealt_out(rows: DataFrame, *columns: str, light: bool = False) -> DataFrame:
    """``rows``, each of which stands for much work (a file to read, say), dealt out to many tasks.

    Adaptive execution would put so few rows into a single task, unless their number of partitions is given.
    For ``light`` work, such as listing a folder, two tasks per core are enough; more would mostly cost their start.
    """
    spark = rows.sparkSession
    n = 2 * spark.sparkContext.defaultParallelism
    return rows.repartition(n if light else max(n, int(spark.conf.get("spark.sql.shuffle.partitions"))), *columns)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where it isn't set, a folder of the warehouse is taken, which all executors can reach too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    sep = "" if root.endswith("/") else "/"
    path = f"{root}{sep}{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
