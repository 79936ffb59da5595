"""Health checks for the change feed's records, change events and streaming consumers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from lakeweir.jobs.quarantine import open_rejects, split_records
from lakeweir.operators.envelope import (
    decode_unwrapped,
    decode_distinct_changes,
    wrap_bare_payloads,
)
from lakeweir.plans.inputs import read_topics
from lakeweir.reports import changes, checkpoints, topics
from lakeweir.session import new_scratch_path
from lakeweir.shop import DELETE, USERS
from lakeweir.sources.datasets import RECORD_DEDUP_KEY, read_dataset
from lakeweir.sources.files import read_checkpoint_folder
from lakeweir.streaming.runner import TRIGGER_SECONDS


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid records separately, and return the invalid ones with their rejection reasons."""
    output_dir = new_scratch_path(spark, "quarantine")
    rejects = open_rejects(spark, f"{output_dir}/rejects")
    split_records(read_topics(spark, data_dir), rejects, f"{output_dir}/valid")
    value_bytes = octet_length("record_value").cast("bigint").alias("value_bytes")
    return rejects.read().select(*RECORD_DEDUP_KEY, value_bytes, "reason")


def parse_unwrapped_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode user records that were published without an envelope."""
    return decode_unwrapped(read_topics(spark, data_dir), USERS)


def recover_unwrapped_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return replayable changes from all tables that were rejected only for a missing envelope."""
    return decode_distinct_changes(wrap_bare_payloads(read_topics(spark, data_dir)))


def change_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage of each user change: before image, source position and transaction."""
    return changes.get_change_lineage(read_topics(spark, data_dir), USERS)


def filter_changes_by_op(
    spark: SparkSession, data_dir: str, operations: Sequence[str] = (DELETE,)
) -> DataFrame:
    """Return changes from all tables that match one of the given operation codes."""
    return changes.filter_by_operation(read_topics(spark, data_dir), operations)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields that the declared schemas drop or fill with nulls, and when the drift began."""
    return changes.detect_schema_drift(read_topics(spark, data_dir))


def precombine_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change for each row in the feed, with the number of changes it supersedes."""
    return changes.precombine(read_topics(spark, data_dir))


def audit_change_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that are inconsistent with the preceding change."""
    return changes.find_invalid_sequences(read_topics(spark, data_dir))


def audit_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the received and missing events of each source transaction."""
    return changes.summarize_transactions(read_topics(spark, data_dir))


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order changes that arrived after a newer change to the same row."""
    return changes.find_out_of_order_changes(read_topics(spark, data_dir))


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of rows changed per day and per week, for sizing merges."""
    return changes.estimate_changed_keys(read_topics(spark, data_dir))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate capture lag quantiles by topic and day."""
    return changes.estimate_lag_quantiles(read_topics(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feed's hot record keys, with approximate counts."""
    return topics.find_hot_keys(read_topics(spark, data_dir))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps and resets in each topic partition."""
    return topics.find_offset_discontinuities(read_topics(spark, data_dir))


def topic_partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's record, byte and key counts, and its share of the topic."""
    return topics.compute_partition_skew(read_topics(spark, data_dir))


def audit_checkpoint_offsets(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report offset progress per partition and batch, using checkpoints from `folder` or else the dataset."""
    files = (
        read_checkpoint_folder(spark, folder)
        if folder
        else read_dataset(spark, data_dir, "checkpoint_files")
    )
    return checkpoints.offset_movements(files)


def checkpoint_restart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch from which each streaming run would resume."""
    return checkpoints.restart_points(read_dataset(spark, data_dir, "checkpoint_files"))


def batch_throughput(
    spark: SparkSession, data_dir: str, trigger_millis: int = TRIGGER_SECONDS * 1000
) -> DataFrame:
    """Compute the size, duration and throughput of each micro-batch."""
    return checkpoints.compute_throughput(
        read_dataset(spark, data_dir, "checkpoint_files"), trigger_millis
    )


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the consumer lag of each streaming run per partition."""
    return checkpoints.compute_backlog(
        read_dataset(spark, data_dir, "checkpoint_files"), read_topics(spark, data_dir)
    )
