"""Change data capture (CDC) from a source database's snapshot, its transaction log, or a diff of two table versions.

Each change record has its table's columns plus `op`, `lsn`, `tx_id`, `commit_ts` and `commit_ms`.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from lakeweir.functions.json import to_compact_json
from lakeweir.functions.time import epoch_millis, millis_of, timestamp_literal
from lakeweir.operators.envelope import key_json, row_image, value_json
from lakeweir.operators.joins import union_all
from lakeweir.operators.ordered import preceding_sum, scan_in_order
from lakeweir.shop import CREATE, DELETE, READ, SERVER_NAME, TABLES, UPDATE, SourceTable
from lakeweir.sources.table import LakeTable

SNAPSHOT_LSN = 0


def build_snapshot_changes(
    df: DataFrame, table: SourceTable, snapshot_time: datetime
) -> DataFrame:
    """Return one snapshot read event for each existing row."""
    return df.select(
        *table.columns,
        lit(READ).alias("op"),
        lit(SNAPSHOT_LSN).cast("bigint").alias("lsn"),
        lit(None).cast("bigint").alias("tx_id"),
        timestamp_literal(snapshot_time).alias("commit_ts"),
        lit(millis_of(snapshot_time)).cast("bigint").alias("commit_ms"),
    )


def extract_log_changes(
    log: DataFrame, table: SourceTable, since: datetime | None = None
) -> DataFrame:
    """Return a table's log records committed at or after `since`, including duplicates. Deletes have null value columns."""
    table_log = log.filter(
        (col("schema_name") == table.schema_name) & (col("table_name") == table.name)
    )
    if since:
        table_log = table_log.filter(col("commit_ts") >= timestamp_literal(since))
    after_image = col(f"new_{table.name}")
    return table_log.select(
        col("row_id").alias("id"),
        *(
            when(col("op") != DELETE, after_image[name]).alias(name)
            for name in table.value_columns
        ),
        "op",
        "lsn",
        "tx_id",
        "commit_ts",
        epoch_millis(col("commit_ts")).alias("commit_ms"),
    )


def snapshot_tables(
    extracts: Mapping[str, DataFrame],
    snapshot_time: datetime,
    server: str = SERVER_NAME,
) -> DataFrame:
    """Union the snapshot read events of all published tables, with each row image serialized as JSON."""
    return union_all(
        build_snapshot_changes(extracts[table.name], table, snapshot_time).select(
            lit(table.topic(server)).alias("topic"),
            "id",
            "op",
            col("commit_ms").alias("ts_ms"),
            to_compact_json(row_image(table)).alias("after_json"),
        )
        for table in TABLES
    )


def route_log(
    log: DataFrame, include: Sequence[SourceTable] = TABLES, server: str = SERVER_NAME
) -> DataFrame:
    """Return the topic, JSON key and JSON envelope for each log record of the included tables, deduplicated by LSN."""
    return union_all(
        extract_log_changes(log, table)
        .dropDuplicates(["lsn"])
        .select(
            "lsn",
            lit(table.topic(server)).alias("topic"),
            key_json().alias("key_json"),
            value_json(table, server, brief=True).alias("value_json"),
        )
        for table in include
    )


def assign_offsets(
    changes: DataFrame, next_offsets: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Hash-partition the changes of each `topic` by id, and assign offsets within each partition in log order.

    `next_offsets` maps each topic to the next available offset of each of its partitions. Snapshot reads, which have
    no transaction id, sort first.
    """
    offsets_by_topic = create_map(
        *(
            lit(item)
            for topic, offsets in next_offsets.items()
            for item in (topic, list(offsets))
        )
    )
    topic_offsets = offsets_by_topic[col("topic")]
    partition_no = pmod(xxhash64("id"), size(topic_offsets)).cast("int")
    partitioned = changes.withColumns(
        {"partition_no": partition_no, "from_log": col("tx_id").isNotNull()}
    )
    sort_columns = ["from_log", "lsn", "id"]
    numbered = scan_in_order(
        partitioned,
        ["topic", "partition_no"],
        sort_columns,
        earlier=preceding_sum(lit(1)),
    )
    offset = topic_offsets[col("partition_no")] + col("earlier")
    return numbered.withColumn("record_offset", offset).drop("from_log", "earlier")


def derive_net_operation(old: Column, new: Column) -> Column:
    """Return the CDC operation between two row images, or null if unchanged. A null image means the row does not exist."""
    return (
        when(old.eqNullSafe(new), None)
        .when(old.isNull(), CREATE)
        .when(new.isNull(), DELETE)
        .otherwise(UPDATE)
    )


def diff_snapshots(
    old: DataFrame, new: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes between two table snapshots, with `old_` and `new_` value columns."""
    value_columns = [name for name in new.columns if name not in key_columns]
    joined = old.select(*key_columns, struct(*value_columns).alias("old")).join(
        new.select(*key_columns, struct(*value_columns).alias("new")),
        list(key_columns),
        "full",
    )
    image_columns = (
        col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in value_columns
    )
    changes = joined.select(
        *key_columns,
        derive_net_operation(col("old"), col("new")).alias("op"),
        *image_columns,
    )
    return changes.filter(col("op").isNotNull())


def get_changes_since(table: LakeTable, version: int) -> DataFrame:
    """Return the changes between an earlier version of a keyed table and its current version.

    Only keys in folders that the versions do not share are compared. If neither has patches, shared folders are not read.
    """
    old_table = LakeTable(table.spark, table.location, table.layout, version)
    join_keys = table.layout.patch_key
    old = old_table.written_apart_from(table.version)
    new = table.written_apart_from(old_table.version)
    if old_table.version.patches or table.version.patches:
        affected_keys = old.union(new).select(*join_keys)
        old, new = (
            snapshot.read_near(affected_keys).join(
                affected_keys, join_keys, "left_semi"
            )
            for snapshot in (old_table, table)
        )
    return diff_snapshots(old, new, table.layout.key)
