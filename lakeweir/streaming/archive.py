"""Archive raw records to files, byte for byte, so that the lake can be rebuilt from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from lakeweir.operators.merge import append_unseen
from lakeweir.sources.datasets import RECORD_COLUMNS, RECORD_DEDUP_KEY
from lakeweir.sources.layout import Layout
from lakeweir.sources.table import BatchId, LakeTable
from lakeweir.streaming.runner import Schedule, start_foreach_batch

FLUSH_SIZE = 10


def open_archive(
    spark: SparkSession, location: str, flush_size: int = FLUSH_SIZE
) -> LakeTable:
    """Open the archive, partitioned by topic, partition and arrival date, with up to `flush_size` records per file."""
    layout = Layout(
        {**RECORD_COLUMNS, "arrival_date": "date"},
        RECORD_DEDUP_KEY,
        partition_by=("topic", "partition_no", "arrival_date"),
        max_rows_per_file=flush_size,
    )
    return LakeTable(spark, location, layout)


def archive_records(
    archive: LakeTable, records: DataFrame, batch: BatchId | None = None
) -> None:
    """Append the records that are not already in the archive."""
    append_unseen(
        archive,
        records.withColumn("arrival_date", col("record_ts").cast("date")),
        batch,
    )


def archive_stream(
    records: DataFrame, archive: LakeTable, schedule: Schedule
) -> StreamingQuery:
    """Archive each micro-batch without parsing it, including invalid values and tombstones."""
    return start_foreach_batch(
        records,
        lambda batch_df, batch: archive_records(archive, batch_df, batch),
        schedule,
    )
