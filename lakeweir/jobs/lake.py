"""Load, upsert, purge, repair and backfill the users lake table, which is partitioned by capture date."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_date

from lakeweir.functions.time import try_from_epoch_micros, capture_date_parts, utc_date
from lakeweir.operators.envelope import decode_table_changes
from lakeweir.operators.merge import bulk_upsert, get_latest_per_key, upsert
from lakeweir.session import cached, materialize
from lakeweir.shop import DELETE, USERS
from lakeweir.sources.datasets import DATASET_COLUMNS
from lakeweir.sources.layout import Layout, Partition
from lakeweir.sources.table import LakeTable

LAKE_COLUMNS = DATASET_COLUMNS["lake_usuarios"]
DATE_PARTS = ("year", "month", "day")

# The table's grain is either one row per user per day, or one row per user.
DAILY_KEY = ("id", *DATE_PARTS)
GLOBAL_KEY = ("id",)

# Values of `origin`. Their sort order breaks capture-time ties in favour of a CDC change over an imported row.
FROM_LAKE, FROM_TOPIC = "lake", "topic"
LAKE_ORDER = ("ts_ms", "origin", "lsn")


def open_lake(
    spark: SparkSession,
    location: str,
    key: tuple[str, ...] = DAILY_KEY,
    buckets: int = 1,
) -> LakeTable:
    """Open the lake table. Delete markers are retained so that an older change cannot restore a deleted user."""
    columns = {**LAKE_COLUMNS, "origin": "string", "lsn": "bigint"}
    return LakeTable(
        spark, location, Layout(columns, key, LAKE_ORDER, DATE_PARTS, buckets)
    )


def partition_date() -> Column:
    """Build a date from a lake row's partition columns."""
    return make_date(*DATE_PARTS)


def with_capture_date(df: DataFrame) -> DataFrame:
    """Set `ts_unix`, `year`, `month` and `day` from the capture time `ts_ms`."""
    return df.withColumns(capture_date_parts(col("ts_ms")))


def drop_deletes(df: DataFrame) -> DataFrame:
    return df.filter(col("op") != DELETE)


def import_rows(lake: LakeTable, df: DataFrame) -> None:
    """Populate an empty lake from a legacy lake that has one row per user and partition date."""
    if not lake.is_blank:
        raise ValueError(f"The lake at {lake.location} has rows already")
    if tuple(lake.layout.key) == GLOBAL_KEY:
        df = with_capture_date(
            get_latest_per_key(df, GLOBAL_KEY, ["ts_ms", *DATE_PARTS])
        )
    lake.append(df.withColumns({"origin": lit(FROM_LAKE), "lsn": lit(None)}))


def merge_changes(lake: LakeTable, changes: DataFrame) -> None:
    """Upsert each flattened user change into the partition for its UTC capture date."""
    upsert(lake, to_lake_rows(changes))
    lake.merge_patches()


def to_lake_rows(changes: DataFrame) -> DataFrame:
    """Add the lake's capture date and `origin` columns to flattened user changes."""
    return with_capture_date(changes).withColumn("origin", lit(FROM_TOPIC))


def merge_with_outcome(lake: LakeTable, changes: DataFrame) -> DataFrame:
    """Merge changes into a freshly imported lake, and return its rows, each marked `inserted`, `replaced` or `kept`."""
    key = list(lake.layout.key)
    with bulk_upsert(lake, to_lake_rows(changes)) as upserted_df:
        replaced_keys = materialize(
            upserted_df.filter("replaced IS NOT NULL").select(*key), "replaced-keys"
        )
    unchanged_df = (
        lake.read()
        .filter(col("origin") == FROM_LAKE)
        .withColumn("outcome", lit("kept"))
    )
    merged_df = lake.read().filter(col("origin") == FROM_TOPIC)
    merged_df = merged_df.join(
        replaced_keys.withColumn("outcome", lit("replaced")), key, "left"
    )
    return unchanged_df.unionByName(merged_df.fillna({"outcome": "inserted"})).select(
        *LAKE_COLUMNS, "outcome"
    )


def get_deleted_ids(lake: LakeTable) -> DataFrame:
    """Return the ids of users whose latest row in the lake is a delete."""
    order_by = [*LAKE_ORDER, *DATE_PARTS]
    latest_df = get_latest_per_key(
        lake.read().select("id", "op", *order_by), GLOBAL_KEY, order_by
    )
    return latest_df.filter(col("op") == DELETE).select("id")


def purge_users(lake: LakeTable, ids: DataFrame) -> None:
    """Remove all rows for the given ids, and all delete markers, from the lake's current files."""
    lake.merge_patches()
    with cached(ids.select("id")) as purge_ids:
        lake_df = lake.read().select("id", "op", *DATE_PARTS)
        to_purge_df = lake_df.join(purge_ids, "id", "left_semi").unionByName(
            lake_df.filter(col("op") == DELETE)
        )
        partitions = lake.partitions_for(to_purge_df)
        lake.replace(
            partitions,
            drop_deletes(lake.read(partitions)).join(purge_ids, "id", "left_anti"),
        )


def repair_dates(lake: LakeTable) -> DataFrame:
    """Move rows that were partitioned using another time zone to their UTC date partition.

    Resulting duplicates for a user and day are resolved by keeping the latest row. Returns the keys of the moved rows.
    """
    lake.merge_patches()
    in_wrong_partition = partition_date() != utc_date(col("ts_ms"))
    misdated_df = lake.read().filter(
        in_wrong_partition | (col("ts_unix") != col("ts_ms") / 1000)
    )
    partitions = lake.partitions_for(
        misdated_df.unionByName(with_capture_date(misdated_df))
    )
    repaired_df = with_capture_date(
        lake.read(partitions).withColumn("former_date", partition_date())
    )
    order_by = [*LAKE_ORDER, "former_date"]
    lake.replace(partitions, get_latest_per_key(repaired_df, lake.layout.key, order_by))
    latest_df = get_latest_per_key(
        repaired_df.select(*DAILY_KEY, *order_by), lake.layout.key, order_by
    )
    return latest_df.filter(col("former_date") != partition_date()).select(
        *lake.layout.key
    )


def backfill_days(
    lake: LakeTable, records: DataFrame, start_date: date, end_date: date
) -> None:
    """Rebuild the partitions in an inclusive date range from raw records, regardless of their arrival time."""
    if tuple(lake.layout.key) != DAILY_KEY:
        raise ValueError(
            "Days can be rebuilt only in a lake with one row for each user and day"
        )
    changes = decode_table_changes(records, USERS).filter(
        utc_date(col("ts_ms")).between(start_date, end_date)
    )
    backfill_df = get_latest_per_key(to_lake_rows(changes), DAILY_KEY, LAKE_ORDER)
    lake.merge_patches()
    lake.replace(_partitions_between(start_date, end_date), backfill_df)


def read_days(lake: LakeTable, start_date: date, end_date: date) -> DataFrame:
    """Read the partitions in an inclusive date range and decode timestamps. No other partition is listed or read."""
    return lake.read(_partitions_between(start_date, end_date)).select(
        "id",
        partition_date().alias("stored_date"),
        *(
            (
                try_from_epoch_micros(col(name)).alias(name)
                if USERS.columns[name] == "timestamp_ntz"
                else name
            )
            for name in USERS.value_columns
        ),
        "op",
        "ts_ms",
    )


def _partitions_between(start_date: date, end_date: date) -> set[Partition]:
    days = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return {(str(day.year), str(day.month), str(day.day)) for day in days}
