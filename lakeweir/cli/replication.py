"""Commands that set up the source tables, capture their changes and consume the CDC topics."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeweir.jobs import capture as capturing
from lakeweir.jobs import source_tables
from lakeweir.jobs.lake import DAILY_KEY, GLOBAL_KEY, open_lake
from lakeweir.jobs.quarantine import open_rejects
from lakeweir.jobs.replication import follow_users, replicate_users
from lakeweir.session import new_scratch_path
from lakeweir.shop import SERVER_NAME, TABLES, USERS, get_table_by_name
from lakeweir.sources.database import read_source_table
from lakeweir.sources.datasets import (
    read_dataset,
    read_extracts,
    read_parquet,
    stream_dataset,
)
from lakeweir.sources.topics import stream_records
from lakeweir.streaming.archive import FLUSH_SIZE, archive_stream, open_archive
from lakeweir.streaming.capture import start_change_capture as start_capture
from lakeweir.streaming.ingest import ingest_users, mirror_tables, open_mirrors
from lakeweir.streaming.preview import (
    RAW_TRIGGER_SECONDS,
    decoded_view,
    print_continuously,
    print_stream,
    raw_view,
)
from lakeweir.streaming.runner import TRIGGER_SECONDS, Schedule


def bootstrap(spark: SparkSession, data_dir: str, location: str) -> DataFrame:
    """Create the shop's schemas and tables at LOCATION and load the extracts in DATA_DIR."""
    return source_tables.bootstrap(
        spark, read_extracts(spark, data_dir), location
    ).orderBy("table_name", "outcome")


def insert_users(
    spark: SparkSession,
    staged: str,
    table: str,
    refused: str,
    extract: str | None = None,
    load_time: datetime | None = None,
) -> None:
    """Validate the STAGED user lines and append the valid ones to TABLE, seeding it from EXTRACT if it is new."""
    users_table = source_tables.open_users(spark, table)
    rejects_table = source_tables.open_rejected_lines(spark, refused)
    if extract:
        source_tables.seed_users(users_table, read_parquet(spark, extract, "usuario"))
    source_tables.insert_users(
        users_table,
        rejects_table,
        read_parquet(spark, staged, "usuario_loads"),
        load_time,
    )


def capture(
    spark: SparkSession,
    data_dir: str,
    topics: str,
    snapshot_time: datetime,
    include: Sequence[str] = (USERS.qualified_name,),
    server: str = SERVER_NAME,
    partitions: int = capturing.TOPIC_PARTITIONS,
    brokers: str | None = None,
    jdbc_url: str | None = None,
    jdbc_tasks: int = 16,
) -> None:
    """Publish the extracts and write-ahead log (WAL) in DATA_DIR as change records under TOPICS.

    If BROKERS is set, records are also sent to Kafka. If JDBC_URL is set, the snapshot is read from the database.
    """
    tables = [get_table_by_name(name) for name in include]
    if jdbc_url:
        # Offset assignment scans each snapshot twice, so persist it to query the database only once.
        extracts = {
            table.name: read_source_table(spark, jdbc_url, table, jdbc_tasks).persist()
            for table in tables
        }
    else:
        extracts = {
            table.name: read_dataset(spark, data_dir, table.name) for table in tables
        }
    wal_df = read_dataset(spark, data_dir, "wal_changes")
    settings = capturing.CaptureSettings(
        snapshot_time, tables, server, partitions, brokers
    )
    capturing.capture(capturing.open_topics(spark, topics), extracts, wal_df, settings)


def follow_log(
    spark: SparkSession,
    data_dir: str,
    topics: str,
    snapshot_time: datetime,
    schedule: Schedule,
    include: Sequence[str] = tuple(table.qualified_name for table in TABLES),
    server: str = SERVER_NAME,
    partitions: int = capturing.TOPIC_PARTITIONS,
    brokers: str | None = None,
) -> None:
    """Publish the extracts in DATA_DIR as an initial snapshot, then stream its WAL files until stopped."""
    tables = [get_table_by_name(name) for name in include]
    extracts = {
        table.name: read_dataset(spark, data_dir, table.name) for table in tables
    }
    settings = capturing.CaptureSettings(
        snapshot_time, tables, server, partitions, brokers
    )
    wal_df = stream_dataset(spark, data_dir, "wal_changes")
    start_capture(
        capturing.open_topics(spark, topics), extracts, wal_df, settings, schedule
    ).awaitTermination()


def ingest(
    spark: SparkSession,
    source: str,
    table: str,
    rejects: str,
    schedule: Schedule,
    current_only: bool = False,
    buckets: int = 1,
    server: str = SERVER_NAME,
) -> None:
    """Stream the user topic into the lake at TABLE.

    SOURCE is kafka://host:port or a directory of records. The lake stores one row per user per day, or one row
    per user with --current-only.
    """
    lake_table = open_lake(
        spark, table, GLOBAL_KEY if current_only else DAILY_KEY, buckets
    )
    records = stream_records(spark, source, [USERS.topic(server)])
    ingest_users(
        records, lake_table, open_rejects(spark, rejects), schedule, server
    ).awaitTermination()


def mirror(
    spark: SparkSession,
    source: str,
    location: str,
    rejects: str,
    schedule: Schedule,
    buckets: int = 1,
    server: str = SERVER_NAME,
) -> None:
    """Stream each of the four CDC topics into its own typed table under LOCATION."""
    records = stream_records(spark, source, [table.topic(server) for table in TABLES])
    mirrors = open_mirrors(spark, location, buckets)
    mirror_tables(
        records, mirrors, open_rejects(spark, rejects), schedule, server
    ).awaitTermination()


def archive(
    spark: SparkSession,
    source: str,
    location: str,
    schedule: Schedule,
    topics: Sequence[str] = (USERS.topic(),),
    flush_size: int = FLUSH_SIZE,
) -> None:
    """Archive raw records from TOPICS under LOCATION, with at most FLUSH_SIZE records per file."""
    records = stream_records(spark, source, topics)
    archive_stream(
        records, open_archive(spark, location, flush_size), schedule
    ).awaitTermination()


def preview(
    spark: SparkSession,
    source: str,
    table: str = USERS.qualified_name,
    decoded: bool = False,
    rows: int | None = None,
    continuous: bool = False,
    trigger_seconds: float | None = None,
    until_caught_up: bool = False,
) -> None:
    """Stream a table's records to the console untruncated: raw every second, or --decoded every two seconds.

    All records are printed unless ROWS sets a per-batch limit.
    """
    source_table = get_table_by_name(table)
    build_view, default_trigger_seconds = (
        (decoded_view, TRIGGER_SECONDS) if decoded else (raw_view, RAW_TRIGGER_SECONDS)
    )
    schedule = Schedule(
        new_scratch_path(spark, "preview"),
        trigger_seconds or default_trigger_seconds,
        until_caught_up,
    )
    preview_df = build_view(
        stream_records(spark, source, [source_table.topic()]), source_table
    )
    query = (
        print_continuously(preview_df, schedule)
        if continuous
        else print_stream(preview_df, schedule, rows)
    )
    query.awaitTermination()


def replicate(
    spark: SparkSession,
    data_dir: str,
    location: str,
    snapshot_time: datetime,
    schema: str = "lake",
    buckets: int = 1,
    follow: bool = False,
) -> None:
    """Capture the users in DATA_DIR, stream them into a lake under LOCATION and register it in SCHEMA.

    With --follow, the command keeps running and changes from new WAL files become queryable in SQL automatically.
    """
    users_df = read_dataset(spark, data_dir, "usuario")
    if follow:
        follow_users(
            users_df,
            stream_dataset(spark, data_dir, "wal_changes"),
            snapshot_time,
            location,
            schema,
            buckets,
        )
        spark.streams.awaitAnyTermination()
    else:
        wal_df = read_dataset(spark, data_dir, "wal_changes")
        table_name = replicate_users(
            users_df, wal_df, snapshot_time, location, schema, buckets
        )
        print(f"{table_name} holds {spark.table(table_name).count()} users")
