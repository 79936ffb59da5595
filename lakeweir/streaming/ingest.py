"""Ingestion of CDC topics into lake tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from lakeweir.functions.time import utc_date
from lakeweir.jobs.lake import to_lake_rows
from lakeweir.jobs.quarantine import quarantined
from lakeweir.operators.envelope import (
    CHANGE_ORDER,
    change_columns,
    decode_records,
    restore_timestamps,
    decode_table_changes,
)
from lakeweir.operators.merge import append_unseen, upsert
from lakeweir.session import side_by_side
from lakeweir.shop import SERVER_NAME, TABLES, USERS
from lakeweir.sources.layout import Layout
from lakeweir.sources.table import BatchId, LakeTable
from lakeweir.streaming.runner import Schedule, start_foreach_batch

CHANGE_COLUMNS = {"op": "string", "ts_ms": "bigint", "lsn": "bigint"}


def ingest_users(
    records: DataFrame,
    lake: LakeTable,
    quarantine: LakeTable,
    schedule: Schedule,
    server: str = SERVER_NAME,
) -> StreamingQuery:
    """Decode the user topic and upsert each micro-batch into the lake. Invalid records go to `quarantine`."""

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        with quarantined(
            decode_records(batch_df, [USERS], server),
            change_columns(USERS),
            quarantine,
            batch,
        ) as changes:
            upsert(lake, to_lake_rows(changes), batch)

    return start_foreach_batch(
        records.filter(col("topic") == USERS.topic(server)), process_batch, schedule
    )


def open_mirrors(
    spark: SparkSession, location: str, buckets: int = 1
) -> dict[str, LakeTable]:
    """Open a mirror of each published table, keyed by name.

    Mirrors use the source column types and retain deleted rows as tombstones.
    """
    return {
        table.name: LakeTable(
            spark,
            f"{location}/{table.name}",
            Layout(
                {**table.columns, **CHANGE_COLUMNS},
                ("id",),
                CHANGE_ORDER,
                buckets=buckets,
            ),
        )
        for table in TABLES
    }


def mirror_tables(
    records: DataFrame,
    mirrors: Mapping[str, LakeTable],
    quarantine: LakeTable,
    schedule: Schedule,
    server: str = SERVER_NAME,
) -> StreamingQuery:
    """Replicate all published tables from one stream, with one checkpoint."""

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        decoded = decode_records(batch_df, TABLES, server)
        columns = ["topic", "id", "after", *CHANGE_COLUMNS]
        with quarantined(decoded, columns, quarantine, batch) as changes, side_by_side(
            quarantine.spark
        ) as submit:
            for table in TABLES:
                table_changes = changes.filter(
                    col("topic") == table.topic(server)
                ).select(*change_columns(table))
                submit(
                    upsert,
                    mirrors[table.name],
                    restore_timestamps(table_changes, table),
                    batch,
                )

    return start_foreach_batch(records, process_batch, schedule)


def open_change_log(spark: SparkSession, location: str, buckets: int = 1) -> LakeTable:
    """Open the user change log, partitioned by capture date so that deduplication scans only a batch's dates."""
    columns = {**USERS.wire_columns, **CHANGE_COLUMNS, "capture_date": "date"}
    layout = Layout(
        columns, ("id", *CHANGE_ORDER), partition_by=("capture_date",), buckets=buckets
    )
    return LakeTable(spark, location, layout)


def log_user_changes(
    records: DataFrame, change_log: LakeTable, schedule: Schedule
) -> StreamingQuery:
    """Append each user change to the log exactly once, even if it is redelivered."""
    changes = decode_table_changes(records, USERS).withColumn(
        "capture_date", utc_date(col("ts_ms"))
    )
    return start_foreach_batch(
        changes,
        lambda batch_df, batch: append_unseen(change_log, batch_df, batch),
        schedule,
    )
