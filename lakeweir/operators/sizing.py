"""DataFrame size estimates and cluster settings used to choose an execution strategy."""

from pyspark.sql import DataFrame, SparkSession

# With this much input per core, file splits alone balance the load across the cluster.
WELL_SPLIT_BYTES_PER_CORE = 256 << 20

INPUT_BYTES_PER_BUCKET = 256 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes. Does not trigger a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether `rows` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes, negative if automatic broadcasting is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_bucket_count(source: DataFrame) -> int:
    """Estimate the bucket count for a new table that will be loaded from `source`."""
    return 1 + estimate_size_bytes(source) // INPUT_BYTES_PER_BUCKET


def repartition_if_small(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a small input across all cores by a unique key, ahead of expensive per-row work.

    Large inputs are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if estimate_size_bytes(df) >= num_cores * WELL_SPLIT_BYTES_PER_CORE
        else df.repartition(num_cores, *key)
    )
