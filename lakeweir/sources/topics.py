"""CDC topics, stored in Kafka or as Parquet files with the same schema.

A source is either `kafka://host:port[,host:port]` or a path. Kafka requires Spark's `spark-sql-kafka` package.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from lakeweir.functions.time import from_epoch_micros
from lakeweir.sources.datasets import RECORD_COLUMNS, read_parquet, stream_parquet
from lakeweir.sources.table import LakeTable, is_lake_table

KAFKA_SCHEME = "kafka://"

# Maximum task size for a backlog, regardless of the topic's partition count. A micro-batch is sized to one task per core.
RECORDS_PER_TASK = 1_000_000


def kafka_options(source: str, topics: Sequence[str]) -> dict[str, str]:
    """Build reader options that start at the earliest offset, to include the snapshot, and tolerate lost offsets."""
    return {
        "kafka.bootstrap.servers": source.removeprefix(KAFKA_SCHEME),
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": str(RECORDS_PER_TASK),
    }


def from_kafka_columns(messages: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the record schema."""
    return messages.select(
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("record_offset"),
        from_epoch_micros(unix_micros("timestamp")).alias("record_ts"),
        col("timestampType").alias("timestamp_type"),
    )


def to_kafka_columns(records: DataFrame) -> DataFrame:
    """Convert records to Spark's Kafka sink schema, with each key's records in one task and sorted by offset."""
    sorted_records = records.repartition("topic", "record_key").sortWithinPartitions(
        "record_offset"
    )
    return sorted_records.select(
        col("record_key").alias("key"),
        col("record_value").alias("value"),
        "topic",
        col("partition_no").alias("partition"),
    )


def stream_records(
    spark: SparkSession, source: str, topics: Sequence[str]
) -> DataFrame:
    """Stream the records in `topics` from the earliest offset."""
    if source.startswith(KAFKA_SCHEME):
        reader = spark.readStream.format("kafka").options(
            **kafka_options(source, topics)
        )
        batch_size = RECORDS_PER_TASK * spark.sparkContext.defaultParallelism
        return from_kafka_columns(
            reader.option("maxOffsetsPerTrigger", batch_size).load()
        )
    if is_lake_table(spark, source):
        records = LakeTable(spark, source).read_stream().select(*RECORD_COLUMNS)
    else:
        records = stream_parquet(spark, source, "topic_records")
    return records.filter(col("topic").isin(*topics))


def read_records(spark: SparkSession, source: str, topics: Sequence[str]) -> DataFrame:
    """Read the records currently in `topics` as a batch."""
    if source.startswith(KAFKA_SCHEME):
        return from_kafka_columns(
            spark.read.format("kafka").options(**kafka_options(source, topics)).load()
        )
    if is_lake_table(spark, source):
        records = LakeTable(spark, source).read().select(*RECORD_COLUMNS)
    else:
        records = read_parquet(spark, source, "topic_records")
    return records.filter(col("topic").isin(*topics))


def send_to_kafka(records: DataFrame, brokers: str) -> None:
    """Produce each key's records in order. The idempotent producer preserves that order across retries."""
    options = {
        "kafka.bootstrap.servers": brokers.removeprefix(KAFKA_SCHEME),
        "kafka.enable.idempotence": "true",
    }
    to_kafka_columns(records).write.format("kafka").options(**options).save()
