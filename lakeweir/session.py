"""Spark session setup and shared scratch storage for intermediate tables."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lakeweir.sources.storage import Folder

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Thread-local Spark property holding the directory of the innermost `temporary_tables` block.
TEMP_FOLDER_CONFIG_KEY = "lakeweir.temporaryFolder"

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Batches are cached for only seconds and each needs a new plan, so keep caching and planning overhead low.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single micro-batch exceeds the default codegen cache of 100 classes, and streams can share cached classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}

# In local mode inputs are small and file listing is cheap: use smaller splits and list files on the driver.
LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "lakeweir",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session on the master set by spark-submit, or in local mode if `local_cores` is given."""
    builder = SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(map=LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=dict(settings or {})).getOrCreate()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path under the shared folder that the cluster names in `spark.checkpoint.dir`."""
    return _make_unique_path(_get_scratch_root(spark), label)


def _make_unique_path(parent: str, label: str) -> str:
    return f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SCRATCH_DIR_CONFIG_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeweir-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, label: str, location: str | None = None) -> DataFrame:
    """Write `rows` to a new directory (scratch by default) and read them back. The result survives executor loss."""
    spark = rows.sparkSession
    path = location or _make_unique_path(
        spark.sparkContext.getLocalProperty(TEMP_FOLDER_CONFIG_KEY)
        or _get_scratch_root(spark),
        label,
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data that `materialize` wrote in the block. Callers must save their results first."""
    sc = spark.sparkContext
    temp_dir = new_scratch_path(spark, "temporary")
    previous_dir = sc.getLocalProperty(TEMP_FOLDER_CONFIG_KEY)
    sc.setLocalProperty(TEMP_FOLDER_CONFIG_KEY, temp_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(TEMP_FOLDER_CONFIG_KEY, previous_dir)
        Folder(spark, temp_dir).remove("")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    if rows.storageLevel.useMemory or rows.storageLevel.useDisk:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Yield `submit(func, *args)` for running independent writes to different tables concurrently.

    On exit, waits for all writes to finish and raises if any of them failed.
    """
    futures = []
    with ThreadPoolExecutor() as pool:

        def submit(func: Callable, *args) -> None:
            futures.append(pool.submit(inheritable_thread_target(spark)(func), *args))

        yield submit
    for future in futures:
        future.result()
