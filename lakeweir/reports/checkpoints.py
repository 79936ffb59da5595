"""Streaming progress reports built from checkpoint files.

Spark writes `offsets/N` when it plans batch N and `commits/N` when the batch has finished. An offsets file is
valid if its first line is `v1` and its third is a JSON object of the next offset by topic and partition. Its
second line, which may be blank, holds the batch timestamp.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    forall,
    from_json,
    greatest,
    lit,
    map_entries,
    map_values,
    map_zip_with,
    max_by,
    nullif,
    split_part,
    struct,
    when,
)

from lakeweir.functions.json import JsonObjectParser, with_columns_once
from lakeweir.functions.time import epoch_micros, epoch_millis
from lakeweir.operators.merge import get_latest_per_key
from lakeweir.operators.ordered import preceding_sum, previous_non_null, scan_in_order
from lakeweir.operators.sizing import repartition_if_small
from lakeweir.reports.topics import ARRIVAL_ORDER, TOPIC_PARTITION
from lakeweir.sources.datasets import RECORD_DEDUP_KEY

_CHECKPOINT_PATH_PATTERN = (
    r"\Acheckpoint/[^/]+/(metadata|(offsets|commits)/(0|[1-9][0-9]{0,17}))\z"
)
_BATCH_KEY = ("run_id", "batch_no")


def _parse_checkpoint_paths(files: DataFrame) -> DataFrame:
    """Keep only offsets, commit and metadata files, and parse `run_id`, `kind` and `batch_no` from their paths."""
    run_id, kind, batch_no = (
        split_part("file_path", lit("/"), lit(index)) for index in (2, 3, 4)
    )
    parsed_batch_no = nullif(batch_no, lit("")).try_cast("bigint")
    parsed = files.withColumns(
        {"run_id": run_id, "kind": kind, "batch_no": parsed_batch_no}
    )
    return parsed.filter(col("file_path").rlike(_CHECKPOINT_PATH_PATTERN))


def _line(line_no: int) -> str:
    return f"split_part(file_text, '\\n', {line_no})"


def _with_offsets(files: DataFrame) -> DataFrame:
    """Add an `offsets` map keyed by topic and partition. It is null unless the file is a valid offsets file."""

    def is_valid_offset(entry: Column) -> Column:
        return entry["key"].try_cast("int").isNotNull() & entry["value"].isNotNull()

    parser = JsonObjectParser("parsed", "map<string, map<string, bigint>>")
    parse_expr = (
        f"if(kind = 'offsets' AND {_line(1)} = 'v1', {parser.parse(_line(3))}, NULL)"
    )
    offsets = expr(parser.value)
    is_complete = forall(
        map_values(offsets), lambda topic: forall(map_entries(topic), is_valid_offset)
    )
    parsed = with_columns_once(
        repartition_if_small(files, "file_path"), parsed=parse_expr
    )
    return parsed.withColumn(
        "offsets", when(expr(parser.is_clean) & is_complete, offsets)
    )


def _get_planned_batches(files: DataFrame) -> DataFrame:
    planned = _with_offsets(
        _parse_checkpoint_paths(files).filter("kind = 'offsets'")
    ).filter(col("offsets").isNotNull())
    batch_ms = from_json(expr(_line(2)), "batchTimestampMs bigint")["batchTimestampMs"]
    return planned.select(
        *_BATCH_KEY,
        "offsets",
        batch_ms.alias("batch_ms"),
        col("modified_at").alias("planned_at"),
    )


def _get_commits(files: DataFrame) -> DataFrame:
    return (
        _parse_checkpoint_paths(files)
        .filter("kind = 'commits'")
        .select(*_BATCH_KEY, col("modified_at").alias("committed_at"))
    )


def _explode_partition_offsets(batches: DataFrame, offset_column: str) -> DataFrame:
    topics = batches.select("*", explode("offsets").alias("topic", "partitions"))
    partitions = topics.select(
        "*", explode("partitions").alias("partition_no", offset_column)
    )
    return partitions.withColumn(
        "partition_no", col("partition_no").try_cast("int")
    ).drop("offsets", "partitions")


def offset_movements(files: DataFrame) -> DataFrame:
    """Report whether each partition's offset advanced, stayed idle or was reset between consecutive valid batches."""
    end_offsets = _explode_partition_offsets(_get_planned_batches(files), "end_offset")
    end_offsets = end_offsets.select(
        *_BATCH_KEY, *TOPIC_PARTITION, "end_offset", "batch_ms"
    )
    key = ["run_id", *TOPIC_PARTITION]
    with_previous = scan_in_order(
        end_offsets,
        key,
        ["batch_no"],
        previous_offset=previous_non_null(col("end_offset")),
    )
    delta = col("end_offset") - col("previous_offset")
    movement = (
        when(delta > 0, "advanced")
        .when(delta == 0, "idle")
        .when(delta < 0, "reset")
        .otherwise("first")
    )
    return with_previous.withColumns({"advance": delta, "movement": movement})


def restart_points(files: DataFrame) -> DataFrame:
    """Return each run's restart mode and the batch it would resume from.

    The mode is `fresh` if there are no offsets files, `corrupt` if the latest one is invalid, `replay` if that
    batch has no commit, and `continue` otherwise.
    """
    is_planned = col("kind") == "offsets"
    is_commit = col("kind") == "commits"
    batches = (
        _with_offsets(_parse_checkpoint_paths(files))
        .groupBy(*_BATCH_KEY)
        .agg(
            bool_or(is_planned).alias("planned"),
            bool_or(is_planned & col("offsets").isNotNull()).alias("readable"),
            bool_or(is_commit).alias("committed"),
        )
    )
    planned_batch_no = when(col("planned"), col("batch_no"))
    runs = batches.groupBy("run_id").agg(
        F.max(planned_batch_no).alias("last_planned"),
        F.max(when(col("committed"), col("batch_no"))).alias("last_committed"),
        max_by("readable", planned_batch_no).alias("readable"),
        max_by("committed", planned_batch_no).alias("committed"),
    )
    last_planned = col("last_planned")

    def make_restart_point(mode: str, next_batch: Column) -> Column:
        return struct(
            lit(mode).alias("restart_mode"),
            next_batch.cast("bigint").alias("next_batch"),
        )

    restart_point = (
        when(last_planned.isNull(), make_restart_point("fresh", lit(0)))
        .when(~col("readable"), make_restart_point("corrupt", lit(None)))
        .when(~col("committed"), make_restart_point("replay", last_planned))
        .otherwise(make_restart_point("continue", last_planned + 1))
    )
    return runs.withColumn("point", restart_point).select(
        "run_id", "last_planned", "last_committed", "point.*"
    )


def compute_throughput(files: DataFrame, trigger_millis: int) -> DataFrame:
    """Compute each micro-batch's record count, duration and rate, and whether it overran the trigger interval.

    The record count is the offset increase since the previous valid batch; an offset reset counts as zero. The
    duration is the difference between the modification times of the offsets file and the commit file.
    """

    def sum_map_values(counts: Column) -> Column:
        zero = lit(0).cast("bigint")
        return aggregate(
            map_values(counts), zero, lambda acc, n: acc + coalesce(n, lit(0))
        )

    def count_topic_records(
        _topic: Column, current: Column, previous: Column
    ) -> Column:
        return sum_map_values(
            map_zip_with(
                current, previous, lambda _, end, start: greatest(end - start, lit(0))
            )
        )

    planned = _get_planned_batches(files).drop("batch_ms")
    with_previous = scan_in_order(
        planned, ["run_id"], ["batch_no"], before=previous_non_null(col("offsets"))
    )
    with_commits = with_previous.filter(col("before").isNotNull()).join(
        _get_commits(files), list(_BATCH_KEY), "left"
    )
    batches = with_commits.select(
        *_BATCH_KEY,
        sum_map_values(map_zip_with("offsets", "before", count_topic_records)).alias(
            "records"
        ),
        (epoch_millis(col("committed_at")) - epoch_millis(col("planned_at"))).alias(
            "duration_ms"
        ),
    )
    duration = col("duration_ms")
    rate = when(duration > 0, col("records") * 1000.0 / duration)
    return batches.withColumns(
        {"records_per_second": rate, "overran": duration > trigger_millis}
    )


def compute_backlog(files: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the consumer lag of each run's last committed batch, in offsets and in records.

    Batches and records are unioned and sorted newest first, so a running count gives the number of records that
    arrived after each batch was planned. This avoids joining runs to individual records.
    """
    committed = (
        _get_planned_batches(files)
        .drop("batch_ms")
        .join(_get_commits(files), list(_BATCH_KEY), "left_semi")
    )
    checkpoints = _explode_partition_offsets(
        get_latest_per_key(committed, ["run_id"], ["batch_no"]), "committed_offset"
    )
    checkpoints = checkpoints.withColumns(
        {"age": -epoch_micros(col("planned_at")), "records": lit(0)}
    ).drop("planned_at")
    arrivals = (
        records.select(*RECORD_DEDUP_KEY)
        .distinct()
        .withColumns({"age": -epoch_micros(col("record_ts")), "records": lit(1)})
        .drop("record_ts")
    )
    timeline = checkpoints.unionByName(arrivals, allowMissingColumns=True)
    # Checkpoint rows have `records` = 0, so they sort before records with the same timestamp and do not count them.
    order_by = ["age", "records", "record_offset", "run_id"]
    with_counts = scan_in_order(
        timeline, TOPIC_PARTITION, order_by, later_records=preceding_sum(col("records"))
    )

    last_offset = F.max(struct(*ARRIVAL_ORDER))["record_offset"]
    log_end_offsets = records.groupBy(*TOPIC_PARTITION).agg(
        (last_offset + 1).alias("log_end_offset")
    )
    runs = with_counts.filter(col("run_id").isNotNull())
    return runs.join(log_end_offsets, list(TOPIC_PARTITION), "left").select(
        "run_id",
        *TOPIC_PARTITION,
        "batch_no",
        "committed_offset",
        "log_end_offset",
        (col("log_end_offset") - col("committed_offset")).alias("offset_lag"),
        "later_records",
    )
