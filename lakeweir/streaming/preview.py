"""Stateless topic views for inspecting raw records and how the lake writer decodes them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from lakeweir.functions.text import decode_utf8
from lakeweir.jobs.lake import with_capture_date
from lakeweir.operators.envelope import flatten_unchecked
from lakeweir.shop import USERS, SourceTable
from lakeweir.streaming.runner import Schedule

RAW_TRIGGER_SECONDS = 1

_POSITION_COLUMNS = ("partition_no", "record_offset", "record_ts")


def raw_view(records: DataFrame, table: SourceTable = USERS) -> DataFrame:
    """Return the keys and values of the table's topic, decoded as UTF-8."""
    return records.filter(col("topic") == table.topic()).select(
        *_POSITION_COLUMNS,
        decode_utf8(col("record_key")).alias("key_text"),
        decode_utf8(col("record_value")).alias("value_text"),
    )


def decoded_view(records: DataFrame, table: SourceTable = USERS) -> DataFrame:
    """Flatten every record of the table's topic into a row, with nulls for fields that cannot be parsed."""
    return with_capture_date(
        flatten_unchecked(records, table).select(
            *_POSITION_COLUMNS, *table.columns, "op", "ts_ms"
        )
    )


def print_rows(df: DataFrame) -> None:
    """Print every row untruncated, one per line. Only one partition at a time is held in driver memory."""
    for row in df.toLocalIterator():
        print(" | ".join(f"{name}={value}" for name, value in row.asDict().items()))


def print_stream(
    stream_df: DataFrame, schedule: Schedule, rows_per_batch: int | None = None
) -> StreamingQuery:
    """Print each micro-batch, up to `rows_per_batch` rows if set. Spark's console sink would collect the whole batch."""

    def print_batch(batch_df: DataFrame, _: int) -> None:
        print_rows(
            batch_df if rows_per_batch is None else batch_df.limit(rows_per_batch)
        )

    return schedule.writer(stream_df).foreachBatch(print_batch).start()


def print_continuously(stream_df: DataFrame, schedule: Schedule) -> StreamingQuery:
    """Print with a continuous trigger for minimal latency. Requires a source such as Kafka; files are unsupported."""
    writer = schedule.writer(stream_df).trigger(continuous=schedule.interval)
    return writer.format("console").option("truncate", "false").start()


def save_stream(
    stream_df: DataFrame, location: str, schedule: Schedule
) -> StreamingQuery:
    """Write the stream to a Parquet directory."""
    return schedule.writer(stream_df).format("parquet").start(location)
