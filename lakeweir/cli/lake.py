"""Commands that read, publish and maintain lake tables. Do not modify a table while a stream is writing to it."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from lakeweir.jobs import lake as jobs
from lakeweir.jobs import upkeep
from lakeweir.jobs.sql_access import run_sql
from lakeweir.operators.capture import get_changes_since
from lakeweir.operators.envelope import wrap_bare_payloads, decode_table_changes
from lakeweir.reports import checkpoints
from lakeweir.shop import USERS
from lakeweir.sources.catalog import create_schema
from lakeweir.sources.datasets import read_parquet
from lakeweir.sources.files import read_checkpoint_folder
from lakeweir.sources.table import LakeTable
from lakeweir.sources.topics import read_records


def import_lake(
    spark: SparkSession,
    rows: str,
    table: str,
    current_only: bool = False,
    buckets: int = 1,
) -> None:
    """Initialize a lake table at TABLE from an existing lake's Parquet data in ROWS."""
    lake_table = jobs.open_lake(
        spark, table, jobs.GLOBAL_KEY if current_only else jobs.DAILY_KEY, buckets
    )
    jobs.import_rows(lake_table, read_parquet(spark, rows, "lake_usuarios"))


def merge(spark: SparkSession, source: str, table: str) -> None:
    """Merge the user changes in SOURCE into the lake as one batch."""
    jobs.merge_changes(
        LakeTable(spark, table),
        decode_table_changes(read_records(spark, source, [USERS.topic()]), USERS),
    )


def replay_unwrapped(spark: SparkSession, rejects: str, table: str) -> None:
    """Replay user changes from REJECTS into the lake if they were rejected only for a missing payload wrapper."""
    unwrapped_df = LakeTable(spark, rejects).read().filter("reason = 'no_payload'")
    jobs.merge_changes(
        LakeTable(spark, table),
        decode_table_changes(wrap_bare_payloads(unwrapped_df), USERS),
    )


def purge_deleted(spark: SparkSession, table: str) -> None:
    """Purge users whose latest row is a delete, along with all delete markers, from the lake."""
    lake_table = LakeTable(spark, table)
    jobs.purge_users(lake_table, jobs.get_deleted_ids(lake_table))


def repair_dates(spark: SparkSession, table: str) -> None:
    """Move rows that were dated in a non-UTC time zone to their UTC date partition."""
    print(f"Moved {jobs.repair_dates(LakeTable(spark, table)).count()} rows")


def backfill(
    spark: SparkSession, source: str, table: str, first_day: date, last_day: date
) -> None:
    """Rebuild a date range of the lake from the raw records in SOURCE, usually the archive."""
    jobs.backfill_days(
        LakeTable(spark, table),
        read_records(spark, source, [USERS.topic()]),
        first_day,
        last_day,
    )


def compact(
    spark: SparkSession,
    table: str,
    rows_per_file: int = upkeep.ROWS_PER_FILE,
    retention_hours: float = upkeep.RETENTION / timedelta(hours=1),
    buckets: int | None = None,
) -> None:
    """Compact a table's patches and small files into files of up to ROWS_PER_FILE rows, rebucketing if BUCKETS is set.

    Prints the directories that were replaced more than RETENTION_HOURS ago and are now safe to delete.
    """
    lake_table = LakeTable(spark, table)
    if buckets:
        lake_table.rebucket(buckets)
    upkeep.compact_files(lake_table, rows_per_file)
    for folder in upkeep.expire_replaced_folders(
        lake_table, timedelta(hours=retention_hours)
    ):
        print(folder)


def list_obsolete(
    spark: SparkSession, table: str, keep_from_version: int | None = None
) -> None:
    """Print directories not referenced by KEEP_FROM_VERSION (default: the current version) or any later version."""
    lake_table = LakeTable(spark, table, version=keep_from_version)
    for folder in upkeep.find_obsolete_folders(lake_table):
        print(f"{lake_table.location}/{folder}")


def publish(
    spark: SparkSession,
    table: str,
    schema: str,
    schema_location: str,
    name: str,
    where: str = "true",
) -> None:
    """Register the table in the catalog as SCHEMA.NAME. Later commits become visible automatically."""
    create_schema(spark, schema, schema_location)
    lake_table = LakeTable(spark, table)
    lake_table.views.register(f"{schema}.{name}", lake_table.version, where)


def read(
    spark: SparkSession,
    table: str,
    version: int | None = None,
    since_version: int | None = None,
) -> DataFrame:
    """Read a table's current snapshot, its snapshot at VERSION, or only the changes after SINCE_VERSION."""
    lake_table = LakeTable(spark, table, version=version)
    return (
        lake_table.read()
        if since_version is None
        else get_changes_since(lake_table, since_version)
    )


def sql(spark: SparkSession, statement: str, data_dir: str | None = None) -> DataFrame:
    """Run a SQL STATEMENT over the catalog's tables and the datasets in DATA_DIR."""
    return run_sql(spark, data_dir, statement) if data_dir else spark.sql(statement)


def audit_checkpoints(
    spark: SparkSession, folder: str, restart_points: bool = False
) -> DataFrame:
    """Show the offset history in a checkpoint FOLDER, or each stream's resume position with --restart-points."""
    build_report = (
        checkpoints.restart_points if restart_points else checkpoints.offset_movements
    )
    return build_report(read_checkpoint_folder(spark, folder))
