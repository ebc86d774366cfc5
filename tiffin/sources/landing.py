"""The landing zone: uploaded feed files copied unparsed under their load date.

Layout: ``<root>/raw/food_delivery/orders/load_date=YYYY-MM-DD/<name>.csv``.
Landing copies bytes and never parses, so a short row stays short and a
blank id stays blank.  Copies run in Spark tasks (one task copies the files
of its partition, streaming in chunks), so many files land in parallel and
no file passes through the driver.  Any filesystem that Arrow can open by
URI works: local paths, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin import schema as S
from tiffin.session import dealt_out

_CHUNK = 8 << 20

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("feed_file_id", T.LongType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)


def _fs(uri: str):
    from pyarrow import fs as pafs

    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


def _join(root: str, rel: str) -> str:
    return root.rstrip("/") + "/" + rel.lstrip("/")


def landing_folder(root: str) -> str:
    return _join(root, S.LANDING_PREFIX)


def _copy_batches(root: str):
    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                src_fs, src = _fs(row.source_uri)
                target = _join(root, row.path)
                dst_fs, dst = _fs(target)
                folder, _, name = dst.rpartition("/")
                dst_fs.create_dir(folder, recursive=True)
                size, part = 0, f"{folder}/.{name}-{uuid.uuid4().hex[:8]}"
                with src_fs.open_input_stream(src) as reader, dst_fs.open_output_stream(part) as writer:
                    while True:
                        chunk = reader.read(_CHUNK)
                        if not chunk:
                            break
                        writer.write(chunk)
                        size += len(chunk)
                dst_fs.move(part, dst)
                out.append((row.path, row.load_date, row.feed_file_id, size))
            yield pd.DataFrame(out, columns=["path", "load_date", "feed_file_id", "size_bytes"])

    return copy


def land_uploads(uploads: DataFrame, root: str) -> DataFrame:
    """Land uploaded files and list what sits in the landing afterwards.

    ``uploads`` has one row per upload: ``feed_file_id``, ``path`` (relative
    to ``root``), ``uploaded_at``, ``source_uri`` (where the uploaded bytes
    are) and ``length`` in bytes.  Uploads apply in ``uploaded_at`` order,
    ties by larger ``feed_file_id`` last, each replacing the file at its
    path; a zero-byte upload is rejected and leaves the path as it was.  The
    final state is therefore the newest non-empty upload of each path, which
    is what gets copied; rerunning lands the same files.  A copy gets its name
    only once it is complete; until then the old file stays.  The copy runs
    when this is called; the result lists the landing as it then is, with
    sizes read back from the files.
    """
    newest = Window.partitionBy("path").orderBy(F.desc("uploaded_at"), F.desc("feed_file_id"))
    winners = (
        uploads.filter(F.col("length") > 0)
        .withColumn("_rank", F.row_number().over(newest))
        .filter("_rank = 1")
        .select(
            "feed_file_id",
            "path",
            "source_uri",
            F.to_date(F.regexp_extract("path", r"load_date=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)).alias("load_date"),
        )
    )
    spark = uploads.sparkSession
    dealt_out(winners, "path", light=True).mapInPandas(_copy_batches(root), LANDED_SCHEMA).write.format("noop").mode("overwrite").save()
    placed = winners.select("path", "feed_file_id")
    return landing_inventory(spark, root).join(placed, "path", "left").select(
        "path", "load_date", "feed_file_id", "size_bytes"
    )


def listed_files(spark: SparkSession, folder: str) -> DataFrame:
    """uri and size of every file below ``folder``, empty ones included.

    Spark's file sources leave out empty files.  Here the driver lists only
    the entries of ``folder`` itself (one per load date), and tasks list what
    lies below them.  Fails when the folder does not exist.
    """
    filesystem, base = _fs(folder)
    entries = [folder + entry.path[len(base) :] for entry in filesystem.get_file_info(FileSelector(base))]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for uri in batch["uri"]:
                fs, path = _fs(uri)
                info = fs.get_file_info(path)
                inside = [info] if info.is_file else fs.get_file_info(FileSelector(path, recursive=True))
                found += [(uri + x.path[len(path) :], x.size) for x in inside if x.is_file and not x.base_name.startswith((".", "_"))]
            yield pd.DataFrame(found, columns=["uri", "size_bytes"])

    spread = dealt_out(spark.createDataFrame([(entry,) for entry in entries], "uri string"), "uri", light=True)
    return spread.mapInPandas(run, "uri string, size_bytes bigint")


def landing_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file: path relative to ``root``, load date and size; no content is read."""
    marker = "/" + S.LANDING_PREFIX + "/"
    return listed_files(spark, landing_folder(root)).select(
        F.concat(F.lit(S.LANDING_PREFIX + "/"), F.substring_index("uri", marker, -1)).alias("path"),
        F.to_date(F.regexp_extract("uri", r"load_date=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)).alias("load_date"),
        "size_bytes",
    )


def raw_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Landed files with their size in megabytes (bytes / 1024^2, rounded half up to 2 places)."""
    inv = landing_inventory(spark, root)
    mb = F.round(F.col("size_bytes").cast("decimal(20,0)") / F.lit(1048576), 2).cast("decimal(12,2)")
    return inv.select("path", "load_date", mb.alias("file_size_mb"))
