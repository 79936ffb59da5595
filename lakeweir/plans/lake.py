"""Batch operations on lake tables: merges, deletes, repairs and backfills."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakeweir.jobs import lake as jobs
from lakeweir.jobs.replicas import apply_log, open_replica, seed_replica
from lakeweir.operators.capture import get_changes_since
from lakeweir.plans.inputs import (
    BULK_FLUSH_SIZE,
    EXTRACT_TIME,
    estimate_dataset_buckets,
    read_topics,
    read_user_changes,
    read_user_versions,
)
from lakeweir.reports.users import find_deleted_users
from lakeweir.session import new_scratch_path
from lakeweir.shop import PURCHASES, USERS
from lakeweir.sources.datasets import read_dataset
from lakeweir.sources.table import LakeTable
from lakeweir.streaming.archive import archive_records, open_archive


def _import_lake(
    spark: SparkSession, data_dir: str, key: tuple[str, ...] = jobs.DAILY_KEY
) -> LakeTable:
    num_buckets = estimate_dataset_buckets(spark, data_dir, "lake_usuarios")
    lake = jobs.open_lake(spark, new_scratch_path(spark, "usuarios"), key, num_buckets)
    jobs.import_rows(lake, read_dataset(spark, data_dir, "lake_usuarios"))
    return lake


def merge_changes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the user changes into the lake by user and day, and return each row's merge outcome."""
    return jobs.merge_with_outcome(
        _import_lake(spark, data_dir), read_user_changes(spark, data_dir)
    )


def merge_changes_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the user changes into a lake with one row per user, and return the non-deleted users."""
    lake = _import_lake(spark, data_dir, jobs.GLOBAL_KEY)
    jobs.merge_changes(lake, read_user_changes(spark, data_dir))
    return jobs.drop_deletes(lake.read()).select(*jobs.LAKE_COLUMNS, "origin")


def lake_changes_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the user changes into the lake and return the resulting change feed, with before and after images."""
    lake = _import_lake(spark, data_dir, jobs.GLOBAL_KEY)
    base_version = lake.version.number
    jobs.merge_changes(lake, read_user_changes(spark, data_dir))
    image_columns = (
        f"{prefix}_{name}"
        for prefix in ("old", "new")
        for name in (*USERS.value_columns, "op", "ts_ms")
    )
    return get_changes_since(lake, base_version).select("id", *image_columns)


def apply_lake_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge deleted users and all delete markers from the lake, and return the remaining rows."""
    lake = _import_lake(spark, data_dir)
    jobs.purge_users(lake, find_deleted_users(read_user_versions(spark, data_dir)))
    return lake.read().select(*jobs.LAKE_COLUMNS)


def read_lake_date_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 12, 28),
    last_day: date = date(2024, 1, 10),
) -> DataFrame:
    """Read the lake rows in a date range, using partition pruning."""
    return jobs.read_days(_import_lake(spark, data_dir), first_day, last_day)


def repair_lake_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move misplaced rows to their UTC date partition and return the lake with those rows flagged."""
    lake = _import_lake(spark, data_dir)
    moved_rows = jobs.repair_dates(lake).withColumn("moved", lit(True))
    return (
        lake.read()
        .join(moved_rows, list(lake.layout.key), "left")
        .select(*jobs.LAKE_COLUMNS, "moved")
        .fillna(False)
    )


def backfill_lake_from_archive(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 2, 8),
    last_day: date = date(2024, 2, 14),
) -> DataFrame:
    """Backfill a date range from the archived raw records and return the updated lake."""
    archive = open_archive(spark, new_scratch_path(spark, "archive"), BULK_FLUSH_SIZE)
    archive_records(archive, read_topics(spark, data_dir))
    lake = _import_lake(spark, data_dir)
    jobs.backfill_days(lake, archive.read(), first_day, last_day)
    return lake.read().select(*jobs.LAKE_COLUMNS)


def apply_purchase_log(
    spark: SparkSession, data_dir: str, extract_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Apply subsequent write-ahead log (WAL) changes to the purchases extract and return the current rows."""
    num_buckets = estimate_dataset_buckets(spark, data_dir, "compras")
    replica = open_replica(
        spark, new_scratch_path(spark, "compras"), PURCHASES, num_buckets
    )
    seed_replica(replica, read_dataset(spark, data_dir, "compras"))
    apply_log(
        replica, PURCHASES, read_dataset(spark, data_dir, "wal_changes"), extract_time
    )
    return jobs.drop_deletes(replica.read()).select(
        *PURCHASES.columns, col("lsn").alias("last_lsn")
    )
