"""An ingestion that counts what it applies, and a drill that crashes and restarts it.

A count shows every record that is lost or applied twice, so the drill proves on a given cluster and
storage that the checkpoint and the table together apply each record exactly once.
"""

from contextlib import suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from lakeweir.functions.time import epoch_micros, from_epoch_micros
from lakeweir.operators.envelope import CHANGE_ORDER, decode_table_changes
from lakeweir.operators.merge import merge_partial_aggregates, get_latest_per_key
from lakeweir.shop import USERS
from lakeweir.sources.datasets import stream_parquet
from lakeweir.sources.layout import Layout
from lakeweir.sources.table import BatchId, LakeTable
from lakeweir.streaming.ingest import CHANGE_COLUMNS
from lakeweir.streaming.runner import Schedule, start_foreach_batch


class PlannedCrash(Exception):
    """Stops a drill's stream after its table write and before the checkpoint records the batch."""


def open_counted_users(
    spark: SparkSession, location: str, buckets: int = 1
) -> LakeTable:
    """Each user's last change, and the number of valid `records` seen for them."""
    columns = {**USERS.wire_columns, **CHANGE_COLUMNS, "records": "bigint"}
    return LakeTable(spark, location, Layout(columns, key=("id",), buckets=buckets))


def ingest_counted_users(
    records: DataFrame,
    users: LakeTable,
    schedule: Schedule,
    crash_in_batch: int | None = None,
) -> StreamingQuery:
    """Fold the user topic into `users`. A drill names the batch after whose write the stream is to die."""

    def combine(rows: DataFrame) -> DataFrame:
        return get_latest_per_key(rows, ["id"], CHANGE_ORDER, records=F.sum("records"))

    def handle(changes: DataFrame, batch: BatchId) -> None:
        merge_partial_aggregates(
            users, changes.withColumn("records", lit(1)), combine, batch
        )
        if batch.number == crash_in_batch:
            raise PlannedCrash

    return start_foreach_batch(decode_table_changes(records, USERS), handle, schedule)


def run_restart_drill(records: DataFrame, location: str, buckets: int = 1) -> LakeTable:
    """Ingest all user records in two runs that share a checkpoint.

    The records arrive in three parts. The first run commits one and crashes on the next, after writing it.
    The last part arrives while the job is down.
    """
    spark = records.sparkSession
    inbox = f"{location}/inbox"
    checkpoint = f"{location}/checkpoint"
    parts = _split_by_arrival(records.filter(col("topic") == USERS.topic()))

    def deliver(part: int) -> None:
        parts[part].write.mode("append").parquet(inbox)

    def start(schedule: Schedule, crash_in_batch: int | None = None) -> StreamingQuery:
        users = open_counted_users(spark, f"{location}/users", buckets)
        return ingest_counted_users(
            stream_parquet(spark, inbox, "topic_records"),
            users,
            schedule,
            crash_in_batch,
        )

    deliver(0)
    first_run = start(Schedule(checkpoint, trigger_seconds=0.1), crash_in_batch=1)
    try:
        # A first part too large for one batch brings the crash forward. It is raised again below.
        with suppress(StreamingQueryException):
            first_run.processAllAvailable()
        deliver(1)
        first_run.awaitTermination()
    except StreamingQueryException as failure:
        if PlannedCrash.__name__ not in str(failure):
            raise
    finally:
        first_run.stop()
    deliver(2)
    start(Schedule(checkpoint, until_caught_up=True)).awaitTermination()
    return LakeTable(spark, f"{location}/users")


def _split_by_arrival(records: DataFrame) -> list[DataFrame]:
    arrival = col("record_ts")
    cuts = records.select(
        percentile_approx(epoch_micros(arrival), [1 / 3, 2 / 3], 100)
    ).first()[0] or [0, 0]
    early, late = (from_epoch_micros(lit(cut)) for cut in cuts)
    return [
        records.filter(part)
        for part in (arrival < early, arrival.between(early, late), arrival > late)
    ]
