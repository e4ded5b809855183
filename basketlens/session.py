"""Session helpers: building a session and locating shared folders.

Intermediate tables and job outputs go to the shared folder named by
``spark.checkpoint.dir``; a cluster sets it, and :func:`build_session` sets a
fresh one only when it is unset (for local runs).
"""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.basketlens.outputDir"
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "basketlens") -> SparkSession:
    """A session with adaptive execution, UTC time and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which the driver and all executors share.

    If none is set, a local session gets a new temporary one; a cluster must
    name one, as its machines don't share such folders.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        conf = tempfile.mkdtemp(prefix="basketlens-checkpoint-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: ``spark.basketlens.outputDir`` when set,
    otherwise a folder inside the shared checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    return os.path.join(ensure_checkpoint_dir(spark), "basketlens-output")


def output_path(spark: SparkSession, name: str) -> str:
    """Where the job ``name`` keeps its output; each run replaces the last."""
    return os.path.join(output_root(spark), name)


def new_output_path(spark: SparkSession, name: str) -> str:
    """A new folder for a table that one run builds up in several steps."""
    return os.path.join(output_root(spark), name, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used for tables read by several later passes (rankings, model fits), so
    every pass sees the same rows even if an executor is lost in between.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path in the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def _shuffles_removed(spark: SparkSession):
    """Queries that run inside delete their shuffle files as soon as they end."""
    before = spark.conf.get(_REMOVE_SHUFFLES, None)
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_REMOVE_SHUFFLES)
        else:
            spark.conf.set(_REMOVE_SHUFFLES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back.

    Later steps then read the same rows however often they run, and a lost
    executor takes nothing with it. What was shuffled to compute ``df`` is
    deleted at once, so a job of many steps needs the disk of its largest step,
    not of all together.
    """
    path = shared_folder(df.sparkSession, name)
    with _shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling code wrote itself in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
