"""Intermediate tables materialized to the cluster's shared storage so they survive executor loss."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakeweir.operators.sizing import get_broadcast_threshold
from lakeweir.session import new_scratch_path
from lakeweir.sources.storage import Folder

# Shuffle files are no longer needed once the result is materialized.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Rows hold full texts or arrays, so limit the Arrow batches sent to Python by size in bytes.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "17m"}

TEXTS_PER_BATCH = 256
BROADCAST_THRESHOLD_BYTES = 256 << 10


def text_scan_conf(spark: SparkSession) -> dict[str, str]:
    """Return batch size limits for text scans. A task's heap holds one reader batch plus all those queued for Python."""
    conf_keys = [
        "spark.sql.parquet.columnarReaderBatchSize",
        "spark.sql.execution.arrow.maxRecordsPerBatch",
    ]
    return {
        key: str(TEXTS_PER_BATCH)
        for key in conf_keys
        if not 0 < int(spark.conf.get(key)) <= TEXTS_PER_BATCH
    }


def small_broadcast_conf(spark: SparkSession) -> dict[str, str]:
    """Return capped broadcast thresholds, since narrow tables take many times their compressed size in driver heap."""
    conf_keys = [
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
    ]
    return dict.fromkeys(
        conf_keys, str(min(get_broadcast_threshold(spark), BROADCAST_THRESHOLD_BYTES))
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class ScratchTable:
    """Writes rows to a new folder under `spark.checkpoint.dir`; `rows` reads them back."""

    def __init__(self, rows: DataFrame, label: str):
        self._spark = rows.sparkSession
        self.path = new_scratch_path(self._spark, label)
        with settings(self._spark, SHUFFLE_CLEANUP_CONF | SMALL_ARROW_BATCH_CONF):
            rows.write.option("parquet.page.size.row.check.min", 1).parquet(
                self.path, compression="zstd"
            )
        self.rows = self._spark.read.schema(rows.schema).parquet(self.path)

    def discard(self) -> None:
        """Delete this table's directory. Call only after all downstream results are materialized."""
        Folder(self._spark, self.path).remove("")


def stored(rows: DataFrame, label: str) -> DataFrame:
    return ScratchTable(rows, label).rows
