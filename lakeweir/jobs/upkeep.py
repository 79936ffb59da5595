"""Lake table maintenance: compact small files and expire files that readers no longer need."""

import bisect
import time
from datetime import timedelta
from pathlib import PurePosixPath

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    floor,
    input_file_name,
    shiftrightunsigned,
    xxhash64,
)

from lakeweir.sources.table import LakeTable, version_file_path

ROWS_PER_FILE = 2_000_000
RETENTION = timedelta(days=7)


def compact_files(table: LakeTable, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Merge patches, then rewrite partitions that have an oversized file or more than twice the target file count.

    The data is unchanged, and a table already within the limits is not rewritten.
    """
    if rows_per_file < 1:
        raise ValueError("A file must be allowed at least one row")
    table.merge_patches()
    layout = table.layout
    partition = layout.partition_values().alias("_partition")
    file_stats = (
        table.read()
        .select(partition, input_file_name().alias("file"))
        .groupBy("_partition", "file")
        .count()
    )
    target_files = ceil(F.sum("count") / rows_per_file)
    needs_compaction = (count("*") > 2 * target_files) | (
        F.max("count") > rows_per_file
    )
    partition_stats = file_stats.groupBy("_partition").agg(
        target_files.alias("_files"), needs_compaction.alias("due")
    )
    # At most one row per partition, which bounds both the collect to the driver and the broadcast.
    compaction_plan = partition_stats.filter("due").drop("due").toArrow()
    if not len(compaction_plan):
        return
    partitions = set(map(tuple, compaction_plan["_partition"].to_pylist()))
    plan_df = broadcast(table.spark.createDataFrame(compaction_plan))
    df = table.read(partitions).select("*", partition).join(plan_df, "_partition")
    hash_fraction = shiftrightunsigned(
        xxhash64(*(layout.key or layout.columns)), 11
    ) / float(1 << 53)
    position = (
        (layout.bucket() + hash_fraction) / layout.buckets
        if layout.buckets > 1
        else hash_fraction
    )
    # Each hash range of a partition goes to a single task, which writes at most one partially filled file for it.
    table.replace(
        partitions,
        df.repartition("_partition", floor(position * col("_files"))),
        rows_per_file,
    )


def find_obsolete_folders(table: LakeTable) -> list[str]:
    """Return the folders, relative to the table root, not referenced by the table's version or any later one.

    Folders written after that version are excluded because they may belong to a later version or a running job.
    """
    root, version = table.root, table.version
    commit_ms = root.modified_millis(version_file_path(version.number))
    referenced = {
        *(f"data/{folder}" for folder in version.folders),
        *(f"patches/{folder}" for folder in version.patches),
    }
    patterns = [
        "{data,pending}/write=*" + "/*=*" * len(table.layout.partition_by),
        "patches/write=*",
    ]
    file_by_folder = {
        file.rpartition("/")[0]: file
        for pattern in patterns
        for file in root.glob(f"{pattern}/*.parquet")
    }
    return sorted(
        folder
        for folder, file in file_by_folder.items()
        if folder not in referenced and root.modified_millis(file) < commit_ms
    )


def expire_replaced_folders(
    table: LakeTable, retention: timedelta = RETENTION
) -> list[str]:
    """Expire folders that were replaced at least `retention` ago, and return those that still need to be deleted.

    Only folders written through this `table` instance are deleted here. Folders from other runs are returned
    for cleanup with the storage system's own tools.
    """
    cutoff_ms = (time.time() - retention.total_seconds()) * 1000
    versions = table.root.glob("versions/*.json")
    old_versions = versions[
        : bisect.bisect_right(versions, cutoff_ms, key=table.root.modified_millis)
    ]
    if not old_versions:
        return []
    expired = find_obsolete_folders(
        LakeTable(
            table.spark,
            table.location,
            version=int(PurePosixPath(old_versions[-1]).stem),
        )
    )
    table.views.forget(expired)
    owned_folders = {
        folder for folder in expired if folder.split("/")[1] in table.own_writes
    }
    for folder in owned_folders:
        table.root.remove(folder)
    return [
        f"{table.location}/{folder}"
        for folder in expired
        if folder not in owned_folders
    ]
