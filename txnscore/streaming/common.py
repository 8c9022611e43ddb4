"""Stream sources, idempotent batch sinks and versioned upsert tables."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnscore.session import checkpointed
from txnscore.sources.paths import exists, is_folder, names
from txnscore.sources.tables import SCHEMAS

BATCH_DIR = "batch_id={}"
BUCKET = "_bucket"
TABLE_BUCKETS = 32


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table: the folder ``<data_dir>/<name>`` or ``<data_dir>/<name>.parquet`` if there is
    one, else the single file ``<name>.parquet``. The declared schema is always used."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for folder in (os.path.join(data_dir, name), os.path.join(data_dir, f"{name}.parquet")):
        if is_folder(spark, folder):
            return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to its own folder (overwrite: replay-safe)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(os.path.join(path, BATCH_DIR.format(batch_id)))


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All rows written by :func:`write_batch`, without the batch id."""
    if not is_folder(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)  # batches without rows leave no file to infer from
    return reader.parquet(path).drop("batch_id")


@contextmanager
def disk_state(spark: SparkSession):
    """Streaming queries started inside keep their state in RocksDB, which spills to local disk and is checkpointed,
    instead of in executor memory. A restarted query keeps the store it began with."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_until_done(writer, checkpoint: str, available_now: bool = True):
    """Start a query with its checkpoint, process what is available and stop."""
    w = writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    q = w.start()
    q.awaitTermination()
    return q


_VERSION = re.compile(r"^v=(\d+)$")


def versions(spark: SparkSession, path: str) -> list[int]:
    """Complete versions of a versioned table, ascending."""
    out = []
    for name in names(spark, path):
        m = _VERSION.match(name)
        if m and exists(spark, os.path.join(path, name, "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def _manifest(spark: SparkSession, path: str, before: int | None = None) -> dict | None:
    """Schema and bucket locations of the newest version (below ``before``)."""
    known = [v for v in versions(spark, path) if before is None or v < before]
    return json.loads(spark.read.text(os.path.join(path, f"v={known[-1]}")).first()[0]) if known else None


def _read_buckets(spark: SparkSession, path: str, manifest: dict, only: set[str] | None = None) -> DataFrame:
    schema = StructType.fromJson(manifest["schema"])
    folders = [os.path.join(path, "data", f"v={v}", f"{BUCKET}={b}") for b, v in manifest["buckets"].items() if only is None or b in only]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The table as its newest version (below ``before``) left it; None if there is none."""
    manifest = _manifest(spark, path, before)
    return None if manifest is None else _read_buckets(spark, path, manifest)


def replace_rows(current: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """``current`` with ``updates`` in place of the rows of their keys."""
    return current.join(updates.select(key), key, "left_anti").unionByName(updates)


def upsert_version(spark: SparkSession, path: str, version: int, updates: DataFrame, key: str,
                   merge: Callable[[DataFrame, DataFrame, str], DataFrame] = replace_rows, buckets: int = TABLE_BUCKETS) -> DataFrame:
    """Write ``version`` of the table at ``path``: the previous one with ``updates`` merged in by key.

    Keys are dealt to ``buckets`` folders. Only buckets with an update are read and written; a version's manifest
    says in which version each bucket was last written, and is written last. Earlier versions stay readable,
    and a repeated version starts from the same previous one, so a replayed batch leaves the same table.
    All versions of a table must use the same number of buckets. Returns the new version.
    """
    updates = checkpointed(updates.withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")))
    touched = {str(row[0]) for row in updates.select(BUCKET).distinct().collect()}  # at most ``buckets``
    rows, previous = updates.drop(BUCKET), _manifest(spark, path, before=version)
    located = {} if previous is None else previous["buckets"]
    merged = rows if previous is None else merge(_read_buckets(spark, path, previous, touched), rows, key)
    if touched:
        (merged.withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")).repartition(BUCKET)
         .write.mode("overwrite").partitionBy(BUCKET).parquet(os.path.join(path, "data", f"v={version}")))
    manifest = {"schema": rows.schema.jsonValue(), "buckets": {**located, **dict.fromkeys(touched, version)}}
    spark.createDataFrame([(json.dumps(manifest),)], "value string").coalesce(1).write.mode("overwrite").text(
        os.path.join(path, f"v={version}"))
    return _read_buckets(spark, path, manifest)
