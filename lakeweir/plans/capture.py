"""Change data capture (CDC) queries, from the source database to the change topics."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeweir.jobs.capture import CaptureSettings, capture, open_topics
from lakeweir.jobs.lake import DATE_PARTS, drop_deletes
from lakeweir.jobs.replication import replicate_users
from lakeweir.operators.capture import diff_snapshots, route_log, snapshot_tables
from lakeweir.operators.envelope import decode_records, restore_timestamps, row_image
from lakeweir.operators.merge import get_latest_per_key
from lakeweir.plans.inputs import (
    EXTRACT_TIME,
    estimate_dataset_buckets,
    prepare_workspace,
)
from lakeweir.session import new_scratch_path
from lakeweir.shop import SERVER_NAME, TABLES, USERS, SourceTable
from lakeweir.sources.datasets import read_dataset, read_extracts


def snapshot_all_tables(
    spark: SparkSession, data_dir: str, snapshot_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return every row of the four published tables as a snapshot read event with a JSON row image."""
    return snapshot_tables(read_extracts(spark, data_dir), snapshot_time)


def route_and_encode_changes(
    spark: SparkSession,
    data_dir: str,
    include: Sequence[SourceTable] = TABLES,
    server: str = SERVER_NAME,
) -> DataFrame:
    """Route write-ahead log (WAL) changes to their topics and encode their keys and envelopes."""
    return route_log(read_dataset(spark, data_dir, "wal_changes"), include, server)


def diff_user_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the changes from the lake's current users to the users extract, for CDC without a log."""
    lake_rows = read_dataset(spark, data_dir, "lake_usuarios").drop("ts_unix")
    old_snapshot = drop_deletes(
        get_latest_per_key(lake_rows, ["id"], ["ts_ms", *DATE_PARTS])
    )
    new_snapshot = (
        read_dataset(spark, data_dir, "usuario")
        .select(row_image(USERS).alias("image"))
        .select("image.*")
    )
    return diff_snapshots(old_snapshot, new_snapshot, ["id"])


def capture_users_to_topic(
    spark: SparkSession, data_dir: str, snapshot_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Publish the users snapshot and WAL changes to a three-partition topic, and decode the published records."""
    topics = open_topics(spark, new_scratch_path(spark, "topics"))
    users, wal_changes = (
        read_dataset(spark, data_dir, name) for name in ("usuario", "wal_changes")
    )
    capture(topics, {USERS.name: users}, wal_changes, CaptureSettings(snapshot_time))
    return decode_records(topics.read(), [USERS]).select(
        "topic",
        "id",
        "op",
        "lsn",
        col("source.ts_ms").alias("commit_ms"),
        *(f"after.{name}" for name in USERS.value_columns),
        "partition_no",
        "record_offset",
    )


def replicate_users_end_to_end(
    spark: SparkSession, data_dir: str, snapshot_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Capture the users table, stream it into a lake, and query the non-deleted users with SQL."""
    users, wal_changes = (
        read_dataset(spark, data_dir, name) for name in ("usuario", "wal_changes")
    )
    schema = (
        "replica"
        if snapshot_time == EXTRACT_TIME
        else f"replica_{snapshot_time:%Y%m%d%H%M%S%f}"
    )
    suffix, location = prepare_workspace(
        spark, data_dir, ["usuario", "wal_changes"], schema
    )
    num_buckets = estimate_dataset_buckets(spark, data_dir, "usuario")
    replica_name = replicate_users(
        users, wal_changes, snapshot_time, location, schema + suffix, num_buckets
    )
    return restore_timestamps(
        spark.sql(f"SELECT {', '.join(USERS.columns)}, op, ts_ms FROM {replica_name}"),
        USERS,
    )
