"""End-to-end CDC pipeline: capture user changes, stream them into the lake and register it for SQL access."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakeweir.jobs.capture import CaptureSettings, capture, open_topics
from lakeweir.jobs.lake import GLOBAL_KEY, open_lake
from lakeweir.jobs.quarantine import open_rejects
from lakeweir.jobs.sql_access import LAKE_TABLE
from lakeweir.shop import DELETE, USERS
from lakeweir.sources.catalog import create_schema
from lakeweir.sources.table import LakeTable
from lakeweir.streaming.capture import start_change_capture
from lakeweir.streaming.ingest import ingest_users
from lakeweir.streaming.runner import TRIGGER_SECONDS, Schedule


def replicate_users(
    users: DataFrame,
    log: DataFrame,
    snapshot_time: datetime,
    location: str,
    schema: str,
    buckets: int = 1,
) -> str:
    """Bring the replica under `location` up to date and return its SQL name. Every stage resumes on a rerun."""
    topics = open_topics(users.sparkSession, f"{location}/topics")
    capture(topics, {USERS.name: users}, log, CaptureSettings(snapshot_time))
    schedule = Schedule(f"{location}/checkpoint", until_caught_up=True)
    _start_ingestion(topics, location, schema, buckets, schedule).awaitTermination()
    return f"{schema}.{LAKE_TABLE}"


def follow_users(
    users: DataFrame,
    log: DataFrame,
    snapshot_time: datetime,
    location: str,
    schema: str,
    buckets: int = 1,
    trigger_seconds: float = TRIGGER_SECONDS,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start long-running capture and ingestion queries that make changes in the `log` stream queryable in SQL."""
    topics = open_topics(users.sparkSession, f"{location}/topics")
    schedule = Schedule(f"{location}/log-checkpoint", trigger_seconds)
    capture_query = start_change_capture(
        topics, {USERS.name: users}, log, CaptureSettings(snapshot_time), schedule
    )
    schedule = Schedule(f"{location}/checkpoint", trigger_seconds)
    return capture_query, _start_ingestion(topics, location, schema, buckets, schedule)


def _start_ingestion(
    topics: LakeTable, location: str, schema: str, buckets: int, schedule: Schedule
) -> StreamingQuery:
    spark = topics.spark
    lake = open_lake(spark, f"{location}/lake/{LAKE_TABLE}", GLOBAL_KEY, buckets)
    create_schema(spark, schema, f"{location}/lake")
    lake.views.register(f"{schema}.{LAKE_TABLE}", lake.version, f"op <> '{DELETE}'")
    return ingest_users(
        topics.read_stream(), lake, open_rejects(spark, f"{location}/rejects"), schedule
    )
