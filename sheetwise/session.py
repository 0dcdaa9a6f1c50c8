"""Session helpers: a local session for tests and command-line use, and shared scratch space."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, app_name: str = "sheetwise", memory: str = "16g") -> SparkSession:
    """A local session with settings that suit the jobs of this library.

    AQE stays on so that joins whose small side is only known at run time become broadcast
    joins, skewed partitions are split, and shuffle partitions are coalesced.  In local
    mode the driver's heap is the executors' heap, so ``memory`` sizes both.  The folder that
    holds this package is put on the workers' path, so it also runs without being installed.
    """
    source = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = os.environ.get("PYTHONPATH", "").split(os.pathsep)
    if source not in paths:
        os.environ["PYTHONPATH"] = os.pathsep.join([source, *filter(None, paths)])
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or write intermediate files use this folder, because it is visible
    to every executor.  On a cluster it must be set by whoever starts the session; only a
    local session without one gets a fresh temporary folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A local session has one machine, so its temporary folder is shared by all tasks.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sheetwise-ckpt-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


#: Whether Spark deletes an action's shuffle files when the action ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(table: DataFrame, purpose: str) -> DataFrame:
    """``table``, computed once and saved compressed to a fresh folder under the shared
    checkpoint folder.

    The shuffle files that it took go as soon as it is saved, where Spark can (from 4.1 on),
    so they do not add up with those of the steps that follow."""
    spark = table.sparkSession
    path, before = scratch_path(spark, purpose), spark.conf.get(SHUFFLE_CLEANUP, None)
    try:
        spark.conf.set(SHUFFLE_CLEANUP, "true")
        table.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(table.schema).parquet(path)


#: Rows of a saved table up to which every task gets a copy of it.
BROADCAST_ROWS = 1_000_000


def saved_side(table: DataFrame, purpose: str) -> DataFrame:
    """``table``, saved to a fresh folder under the shared checkpoint folder, as the small side
    of a join.

    Its size is then known before the join is planned: up to ``BROADCAST_ROWS`` rows it goes to
    every task and the large side stays where it is, however few keys hold most of its rows; a
    longer table is joined by a shuffle."""
    spark = table.sparkSession
    path = scratch_path(spark, purpose)
    table.write.parquet(path)
    saved = spark.read.schema(table.schema).parquet(path)
    return saved.hint("broadcast" if saved.count() <= BROADCAST_ROWS else "merge")


def local_dir(path: str) -> str:
    """Strip a ``file:`` scheme so that Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
