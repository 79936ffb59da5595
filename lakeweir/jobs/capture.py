"""CDC job that publishes each included table's initial snapshot and write-ahead log (WAL) changes to its topic."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from lakeweir.operators.capture import (
    assign_offsets,
    extract_log_changes,
    build_snapshot_changes,
)
from lakeweir.operators.envelope import key_json, value_json
from lakeweir.operators.joins import union_all
from lakeweir.session import cached
from lakeweir.shop import SERVER_NAME, USERS, SourceTable
from lakeweir.sources.datasets import RECORD_COLUMNS
from lakeweir.sources.layout import Layout
from lakeweir.sources.table import BatchId, LakeTable
from lakeweir.sources.topics import send_to_kafka

TOPIC_PARTITIONS = 3

# Cap records per file: envelopes compress so well that a typical-size file would take one task too long to decode.
RECORDS_PER_FILE = 100_000

# Kafka's timestamp type for producer-assigned timestamps.
CREATE_TIME = 0


@dataclass(frozen=True)
class CaptureSettings:
    """Settings for the capture job. `snapshot_time` is when the extracts were taken and where WAL capture starts.

    A topic's snapshot time and partition count are fixed when it is created. If `brief` is set, envelopes omit
    fields that only contain default values.
    """

    snapshot_time: datetime
    include: Sequence[SourceTable] = (USERS,)
    server: str = SERVER_NAME
    partitions: int = TOPIC_PARTITIONS
    brokers: str | None = None
    brief: bool = False


def open_topics(spark: SparkSession, location: str) -> LakeTable:
    """Open the published records table, partitioned by topic and partition. `log_lsn` holds the LSN of WAL records."""
    columns = {**RECORD_COLUMNS, "log_lsn": "bigint"}
    layout = Layout(
        columns,
        partition_by=("topic", "partition_no"),
        max_rows_per_file=RECORDS_PER_FILE,
    )
    return LakeTable(spark, location, layout)


def capture(
    topics: LakeTable,
    extracts: Mapping[str, DataFrame],
    log: DataFrame | None,
    settings: CaptureSettings,
    batch_id: BatchId | None = None,
) -> None:
    """Publish a snapshot of each included table that has no topic yet, plus any unpublished WAL rows.

    WAL rows may be duplicated or out of order. Records for all topics are committed atomically with their next
    offsets. If `settings.brokers` is set, they are also sent to Kafka with at-least-once delivery.
    """
    if topics.has_applied(batch_id):
        return
    topic_states, change_dfs = {}, []
    initial_state = {
        "since": settings.snapshot_time.isoformat(),
        "next_offsets": [0] * settings.partitions,
    }
    unpublished_df = None if log is None else _filter_unpublished(topics, log)
    for table in settings.include:
        topic = table.topic(settings.server)
        topic_states[topic] = topics.version.notes.get(topic, initial_state)
        if topic_states[topic] is initial_state:
            snapshot = build_snapshot_changes(
                extracts[table.name], table, settings.snapshot_time
            )
            change_dfs.append(snapshot.withColumn("topic", lit(topic)))
        if unpublished_df is not None:
            changes = extract_log_changes(
                unpublished_df,
                table,
                datetime.fromisoformat(topic_states[topic]["since"]),
            )
            change_dfs.append(
                changes.dropDuplicates(["lsn"]).withColumn("topic", lit(topic))
            )
    if not change_dfs:
        return

    next_offsets = {
        topic: list(state["next_offsets"]) for topic, state in topic_states.items()
    }
    with cached(
        assign_offsets(union_all(change_dfs, allow_missing=True), next_offsets)
    ) as changes_with_offsets:
        for topic, partition_no, count in (
            changes_with_offsets.groupBy("topic", "partition_no").count().collect()
        ):
            next_offsets[topic][partition_no] += count
        records = _to_topic_records(changes_with_offsets, settings)
        if settings.brokers:
            send_to_kafka(records, settings.brokers)
        new_states = {
            topic: {**state, "next_offsets": next_offsets[topic]}
            for topic, state in topic_states.items()
        }
        topics.append(records, batch_id, new_states)


def _filter_unpublished(topics: LakeTable, log: DataFrame) -> DataFrame:
    """Return unpublished WAL rows, anti-joining only against published records within the input's LSN range."""
    if topics.is_blank:
        return log
    min_lsn, max_lsn = log.select(F.min("lsn"), F.max("lsn")).first()
    published_lsns = (
        topics.read()
        .select(col("log_lsn").alias("lsn"))
        .filter(col("lsn").between(min_lsn, max_lsn))
    )
    return log.join(published_lsns, "lsn", "left_anti")


def _to_topic_records(changes: DataFrame, settings: CaptureSettings) -> DataFrame:
    value_exprs = (
        when(
            col("topic") == table.topic(settings.server),
            value_json(table, settings.server, settings.brief),
        )
        for table in settings.include
    )
    return changes.select(
        key_json().cast("binary").alias("record_key"),
        coalesce(*value_exprs).cast("binary").alias("record_value"),
        "topic",
        "partition_no",
        "record_offset",
        col("commit_ts").alias("record_ts"),
        lit(CREATE_TIME).alias("timestamp_type"),
        when(col("tx_id").isNotNull(), col("lsn")).alias("log_lsn"),
    )
