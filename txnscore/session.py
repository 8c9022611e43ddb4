"""Spark session helpers and output locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.txnscore.outputDir"
_LOCAL_DIR_CONF = "spark.txnscore.localSharedDir"


def build_session(app_name: str = "txnscore", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    UTC session time, adaptive execution with skew-join handling, Arrow for pandas
    exchange and no web UI. ``master`` is only set when given, so a cluster submit keeps
    its own master.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` from the session. Only a local session without that
    setting gets a fresh folder of its own (as in tests); a cluster must name one.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None) or spark.conf.get(_LOCAL_DIR_CONF, None)
    if not base:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        # a local session keeps one folder per user, so derived tables and published
        # models are found again by later local sessions on the same machine
        base = os.path.join(tempfile.gettempdir(), f"txnscore-local-{os.getuid()}")
        os.makedirs(base, exist_ok=True)
        spark.conf.set(_LOCAL_DIR_CONF, base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd-checkpoints"))
    return base


def output_dir(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A folder for a job's written outputs.

    ``spark.txnscore.outputDir`` if set, else a folder under the shared checkpoint folder.
    With ``fresh`` a new sub-folder is taken per call, so repeated runs never overwrite
    each other's results; pass ``fresh=False`` to address a stable location (restartable
    jobs).
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or os.path.join(shared_dir(spark), "outputs")
    path = os.path.join(base, *parts)
    if fresh:
        path = os.path.join(path, uuid.uuid4().hex[:12])
    return path


def checkpointed(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a derived table feeds several branches of a plan (so it is computed
    once) and where losing an executor should not recompute a long lineage.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """Write ``df`` below the shared folder and read it back, for loops that build each round on the one before.

    A checkpoint keeps the size that Spark estimated for its plan. A join's estimate is the product of its sides,
    so over the rounds of a loop it becomes a number of millions of digits, which the driver works on for minutes.
    A written table has its real size.
    """
    path = output_dir(df.sparkSession, "rounds")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make ``txnscore`` importable in Python workers (as ``--py-files`` would).

    Needed by jobs that run Python inside tasks (``mapInPandas``); done once per
    context. The archive is built on the driver and distributed by Spark.
    """
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_txnscore_shipped", False):
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="txnscore-pkg-"), "txnscore.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(archive)
    sc._txnscore_shipped = True
