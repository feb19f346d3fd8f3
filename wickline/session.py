"""Spark session setup and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_OPEN_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # These three reduce query planning overhead, which every streaming micro-batch incurs.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The jobs also run in any other session."""
    builder = SparkSession.builder.appName("wickline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="wickline-"))
    return context.getCheckpointDir()


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/wickline-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the result survives executor loss."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so later joins use accurate size statistics.

    In contrast, :func:`checkpoint` keeps the source plan's size estimate, which multiplies with
    every join.
    """
    path = new_run_folder(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_partitioned(
    rows: DataFrame, partition_column: str, num_partitions: int
) -> DataFrame:
    """Like :func:`materialize`, but partitioned by the low-cardinality ``partition_column``.

    ``num_partitions`` is its number of distinct values. The column comes last in the result, and
    filters on it use partition pruning.
    """
    spark = rows.sparkSession
    path = new_run_folder(rows.sparkSession)
    # Allow more concurrent writers than partitions, so tasks skip sorting by the partition column.
    previous_max_writers = spark.conf.get(_OPEN_WRITERS_SETTING)
    spark.conf.set(_OPEN_WRITERS_SETTING, num_partitions + 1)
    try:
        rows.write.partitionBy(partition_column).parquet(path)
    finally:
        spark.conf.set(_OPEN_WRITERS_SETTING, previous_max_writers)
    return spark.read.schema(rows.schema).parquet(path)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it has too few partitions to use all cores.

    Payloads and pages compress so well that one small file can take minutes to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep ``rows`` cached while a job writes several outputs from them."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
