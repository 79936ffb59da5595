"""Streaming aggregations of the change feed: hourly counts and edit sessions.

Each job deduplicates by storing the keys of the changes it has seen. The aggregates are committed before those
keys, so after a crash following either write, the replayed batch is applied to both tables exactly once.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from lakeweir.functions.time import (
    MILLIS_PER_HOUR,
    floor_divide,
    period_start,
    utc_date,
)
from lakeweir.operators.envelope import (
    CHANGE_DEDUP_KEY,
    capture_lag_millis,
    decode_records,
    filter_valid_records,
)
from lakeweir.operators.merge import merge_partial_aggregates, unseen_rows
from lakeweir.shop import UPDATE, USERS
from lakeweir.sources.layout import Layout
from lakeweir.sources.table import BatchId, LakeTable
from lakeweir.streaming.runner import Schedule, start_foreach_batch

SESSION_GAP_MILLIS = 30 * 60 * 1000


def _open_seen_changes(spark: SparkSession, location: str, buckets: int) -> LakeTable:
    columns = {
        "id": "string",
        "topic": "string",
        "ts_ms": "bigint",
        "lsn": "bigint",
        "capture_date": "date",
    }
    layout = Layout(
        columns, CHANGE_DEDUP_KEY, partition_by=("capture_date",), buckets=buckets
    )
    return LakeTable(spark, location, layout)


def _select_valid_changes(decoded: DataFrame, *columns: Column | str) -> DataFrame:
    return filter_valid_records(decoded).select(
        *CHANGE_DEDUP_KEY, utc_date(col("ts_ms")).alias("capture_date"), *columns
    )


class ChangeCounts:
    """Maintains the change count and maximum capture lag per hour, topic and operation."""

    def __init__(self, spark: SparkSession, location: str, buckets: int = 1):
        key_columns = {
            "window_start": "timestamp_ntz",
            "topic": "string",
            "op": "string",
        }
        layout = Layout(
            {**key_columns, "changes": "bigint", "max_lag_ms": "bigint"},
            tuple(key_columns),
        )
        self.totals = LakeTable(spark, f"{location}/totals", layout)
        self.seen = _open_seen_changes(spark, f"{location}/seen", buckets)

    def start(self, records: DataFrame, schedule: Schedule) -> StreamingQuery:
        changes = _select_valid_changes(
            decode_records(records), "op", capture_lag_millis().alias("max_lag_ms")
        )
        return start_foreach_batch(changes, self._handle, schedule)

    def _handle(self, changes: DataFrame, batch: BatchId) -> None:
        with unseen_rows(self.seen, changes) as new_changes:
            count_columns = {
                "window_start": period_start(col("ts_ms"), MILLIS_PER_HOUR),
                "changes": lit(1),
            }
            merge_partial_aggregates(
                self.totals,
                new_changes.withColumns(count_columns),
                self._combine,
                batch,
            )
            self.seen.append(new_changes, batch)

    def _combine(self, counts: DataFrame) -> DataFrame:
        aggs = F.sum("changes").alias("changes"), F.max("max_lag_ms").alias(
            "max_lag_ms"
        )
        return counts.groupBy(*self.totals.layout.key).agg(*aggs)


class EditSessions:
    """Sessionizes each user's updates by inactivity gap. A late update can extend a stored session or merge two."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        buckets: int = 1,
        gap_millis: int = SESSION_GAP_MILLIS,
    ):
        columns = {
            "id": "string",
            "start_ms": "bigint",
            "end_ms": "bigint",
            "updates": "bigint",
        }
        layout = Layout(
            columns, ("id", "start_ms"), buckets=buckets, changed_by=("id",)
        )
        self.sessions = LakeTable(spark, f"{location}/sessions", layout)
        self.seen = _open_seen_changes(spark, f"{location}/seen", buckets)
        self.gap_millis = gap_millis

    def start(self, records: DataFrame, schedule: Schedule) -> StreamingQuery:
        updates = decode_records(records, [USERS]).filter(col("op") == UPDATE)
        return start_foreach_batch(
            _select_valid_changes(updates), self._handle, schedule
        )

    def _handle(self, updates: DataFrame, batch: BatchId) -> None:
        with unseen_rows(self.seen, updates) as new_updates:
            intervals = new_updates.selectExpr(
                "id", "ts_ms AS start_ms", "ts_ms AS end_ms", "1 AS updates"
            )
            merge_partial_aggregates(self.sessions, intervals, self._combine, batch)
            self.seen.append(new_updates, batch)

    def _combine(self, intervals: DataFrame) -> DataFrame:
        aggs = (
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.sum("updates").alias("updates"),
        )
        # Intervals that start in the same slot of `gap_millis` always belong to one session. Pre-aggregating them
        # limits the window input to one row per user and slot, regardless of how many updates the user has.
        slots = intervals.groupBy(
            "id", floor_divide(col("start_ms"), self.gap_millis).alias("slot")
        ).agg(*aggs)
        user_window = Window.partitionBy("id").orderBy("start_ms")
        gap = col("start_ms") - F.max("end_ms").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        with_start_flag = slots.withColumn("opens", gap > self.gap_millis)
        sessionized = with_start_flag.withColumn(
            "session", count_if("opens").over(user_window)
        )
        return sessionized.groupBy("id", "session").agg(*aggs).drop("session")
