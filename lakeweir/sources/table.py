"""Partitioned Parquet tables with atomic commits.

Spark writes every change to a new folder. A small JSON manifest in `versions/` then lists the folders that make up
the table, so readers see all of a change or none of it and a failed job leaves the previous version intact. A table
supports one writer at a time.

    data/write=<id>/<partition folders>     base data
    patches/write=<id>                      upserts and deletes that supersede rows with the same key in `data`
    pending/write=<id>                      staged appends, moved to `data` on commit

Writing a patch does not rewrite the base data. Patches are merged on read until they are large enough to justify
compaction.
"""

import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, replace
from pathlib import PurePosixPath
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, struct

from lakeweir.shop import Columns, ddl
from lakeweir.sources.catalog import LiveViews
from lakeweir.sources.datasets import stream_files
from lakeweir.sources.layout import Layout, Partition, TableVersion, partition_of
from lakeweir.sources.storage import Folder

log = logging.getLogger(__name__)

# Patches are merged once they exceed this fraction of the base data. Sizes up to `SMALL_BYTES` count as negligible.
MERGE_SHARE = 0.25
SMALL_BYTES = 1 << 20

# Compact once this many recent folders of similar size accumulate, which keeps the folder count logarithmic.
FOLDERS_TO_GATHER = 8

ADDED, REWRITTEN = "added", "rewritten"

Notes = Mapping[str, Any] | None


class BatchId(NamedTuple):
    """Identifies a micro-batch of a streaming query. A table applies each batch at most once."""

    stream: str
    number: int


class LakeTable:
    """A snapshot of the table at `location` when it was opened, plus the changes made through this object.

    `layout` defines a new table. An existing table keeps its stored layout, except for `max_rows_per_file`, which
    applies to future writes. `version` opens an earlier snapshot for reading (time travel).
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        layout: Layout | None = None,
        version: int | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, location)
        self.location = self.root.location
        self.views = LiveViews(spark, self.root)
        self.own_writes: set[str] = set()
        version_number = self._last_version_number() if version is None else version
        if version_number > 0:
            manifest = json.loads(
                self.root.read_text(version_file_path(version_number))
            )
            self.version = TableVersion(
                **{**manifest, "layout": Layout(**manifest["layout"])}
            )
            self._finish_append()
        elif layout:
            self.version = TableVersion(layout)
        else:
            raise FileNotFoundError(f"There is no table at {location}")
        if layout:
            if not layout.has_same_rows_as(self.layout):
                raise ValueError(
                    f"The table at {location} has other columns or another key: {self.layout}"
                )
            updated_layout = replace(
                self.layout, max_rows_per_file=layout.max_rows_per_file
            )
            self.version = replace(self.version, layout=updated_layout)

    @property
    def layout(self) -> Layout:
        return self.version.layout

    @property
    def partitions(self) -> set[Partition]:
        """The partitions that have data folders. Patches may contain rows for other partitions."""
        return set(map(partition_of, self.version.folders))

    @property
    def is_blank(self) -> bool:
        return not self.version.folders and not self.version.patches

    def has_applied(self, batch: BatchId | None) -> bool:
        return batch is not None and batch.number <= self.version.batches.get(
            batch.stream, -1
        )

    def partitions_for(self, rows: DataFrame) -> set[Partition]:
        """Return the partitions of `rows`. Only the distinct partition values are collected to the driver."""
        if not self.layout.partition_by:
            return {()}
        return {
            tuple(row[0])
            for row in rows.select(self.layout.partition_values()).distinct().collect()
        }

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. Other partitions are pruned before file listing."""
        return self._read(partitions, lambda rows: rows)

    def read_near(
        self,
        keys: DataFrame,
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read the partitions and buckets that may contain matches for `keys`, pruning on its available columns.

        `key_filter` may exclude further keys before the patches are applied.
        """
        layout, prune_exprs = self.layout, {}
        if layout.partition_by and set(layout.partition_by) <= set(keys.columns):
            prune_exprs["partitions"] = layout.partition_values()
        if layout.buckets > 1 and layout.key[0] in keys.columns:
            prune_exprs["buckets"] = layout.bucket()
        if not prune_exprs or self.is_blank:
            return self._read(None, key_filter)
        targets = (
            keys.select(
                *(collect_set(expr).alias(name) for name, expr in prune_exprs.items())
            )
            .first()
            .asDict()
        )
        partitions = (
            set(map(tuple, targets["partitions"])) if "partitions" in targets else None
        )
        bucket_predicate = (
            f"bucket IN ({', '.join(map(str, [-1, *targets['buckets']]))})"
            if "buckets" in targets
            else "true"
        )
        return self._read(
            partitions, lambda rows: key_filter(rows.filter(bucket_predicate))
        )

    def written_apart_from(self, other: TableVersion) -> DataFrame:
        """Read the data folders and patches that are absent from version `other`, including superseded rows."""
        data = self._scan_data(
            sorted(self.version.folders.keys() - other.folders.keys())
        ).select(*self.layout.columns)
        patches = self._scan_patches(
            sorted(self.version.patches.keys() - other.patches.keys())
        )
        return data.union(patches.select(*self.layout.columns))

    def read_stream(self) -> DataFrame:
        """Stream appended rows, emitting each once and only after it is committed."""
        self.root.create("data")
        data_path = f"{self.location}/data"
        schema = ddl(self.layout.data_columns)
        return stream_files(
            self.spark, f"{data_path}/write={ADDED}-*", schema, basePath=data_path
        ).select(*self.layout.columns)

    def append(
        self,
        rows: DataFrame,
        batch: BatchId | None = None,
        notes: Notes = None,
        rows_per_file: int | None = None,
    ) -> None:
        """Append rows with new keys. Replaying a batch is a no-op. See `replace` for `rows_per_file`."""
        if self.has_applied(batch):
            return
        self.merge_patches()
        write_dir, new_folders = self._write(
            rows, "pending", ADDED, self.layout, rows_per_file
        )
        self._publish(
            batch,
            notes,
            folders={**self.version.folders, **new_folders},
            appended=write_dir,
        )

        by_partition = defaultdict(dict)
        for folder, size in self.version.folders.items():
            by_partition[partition_of(folder)][folder] = size
        if to_compact := [
            folder
            for sizes in by_partition.values()
            for folder in _select_folders_to_compact(sizes)
        ]:
            self._rewrite(to_compact, self._scan_data(to_compact))

    def patch(
        self,
        rows: DataFrame,
        deleted_keys: DataFrame | None,
        batch: BatchId | None = None,
        notes: Notes = None,
    ) -> None:
        """Upsert `rows` by patch key and delete the stored rows that match `deleted_keys`."""
        if self.has_applied(batch):
            return
        changes = self.layout.typed(rows).withColumn("is_removal", lit(False))
        if deleted_keys is not None:
            tombstones = deleted_keys.select(
                *self.layout.patch_key, lit(True).alias("is_removal")
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        new_patches = self._write_patch(
            changes.withColumn("patch_no", lit(self.version.number + 1).cast("bigint"))
        )
        self._publish(batch, notes, patches={**self.version.patches, **new_patches})

        patches = self.version.patches
        if sum(patches.values()) > max(
            SMALL_BYTES, MERGE_SHARE * sum(self.version.folders.values())
        ):
            self.merge_patches()
        elif to_compact := _select_folders_to_compact(patches):
            compacted = self._write_patch(self._latest(self._scan_patches(to_compact)))
            self._publish(
                patches={**_exclude_folders(patches, to_compact), **compacted}
            )

    def merge_patches(self) -> None:
        """Merge the patches into the base data, rewriting only the partitions that contain superseded rows."""
        if not self.version.patches:
            return
        patches = self._scan_patches(self.version.patches)
        superseded = self._matched(
            self._scan_data(self.version.folders), patches, "semi"
        )
        stale_folders = self._folders_in(self.partitions_for(superseded))
        self._rewrite(
            stale_folders,
            self._applied(self._scan_data(stale_folders), self._latest(patches)),
            patches={},
        )

    def replace(
        self,
        partitions: Collection[Partition],
        rows: DataFrame,
        rows_per_file: int | None = None,
    ) -> None:
        """Atomically drop the contents of `partitions` and add `rows`.

        Setting `rows_per_file` skips the rebalance: each task writes its own rows, with at most that many per file.
        """
        if self.version.patches:
            raise ValueError(
                f"Merge the patches of {self.location} before choosing partitions to replace"
            )
        self._rewrite(self._folders_in(partitions), rows, rows_per_file)

    def overwrite(self, rows: DataFrame, notes: Notes = None) -> None:
        self._rewrite(self.version.folders, rows, notes=notes, patches={})

    def note(self, notes: Notes) -> None:
        self._publish(notes=notes)

    def rebucket(self, buckets: int) -> None:
        """Rewrite the table with a new bucket count, for when it has outgrown the current one."""
        if not self.layout.key:
            raise ValueError(f"The table at {self.location} has no key to bucket by")
        layout = replace(self.layout, buckets=buckets)
        self._publish(
            layout=layout,
            folders=self._write(self.read(), "data", REWRITTEN, layout)[1],
            patches={},
        )

    def _read(
        self,
        partitions: Collection[Partition] | None,
        key_filter: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        data = key_filter(
            self._scan_data(
                self.version.folders
                if partitions is None
                else self._folders_in(partitions)
            )
        )
        if not self.version.patches:
            return data.select(*self.layout.columns)
        patches = self._latest(key_filter(self._scan_patches(self.version.patches)))
        rows = self._applied(data, patches)
        return (
            rows if partitions is None else rows.filter(self.layout.is_in(partitions))
        )

    def _applied(self, data: DataFrame, patches: DataFrame) -> DataFrame:
        unchanged = self._matched(data, patches, "anti").select(*self.layout.columns)
        return unchanged.union(
            patches.filter("NOT is_removal").select(*self.layout.columns)
        )

    def _matched(self, data: DataFrame, patches: DataFrame, how: str) -> DataFrame:
        join_key = struct(*self.layout.patch_key)
        return data.join(
            patches.select(join_key.alias("_patched")), join_key == col("_patched"), how
        )

    def _latest(self, patches: DataFrame) -> DataFrame:
        """Return each key's rows from its latest patch. Patches are already reduced by key, so there is no skew."""
        if len(self.version.patches) == 1:
            return patches
        rank = F.rank().over(
            Window.partitionBy(*self.layout.patch_key).orderBy(desc("patch_no"))
        )
        return patches.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")

    def _folders_in(self, partitions: Collection[Partition]) -> list[str]:
        return [
            folder
            for folder in self.version.folders
            if partition_of(folder) in partitions
        ]

    def _scan_data(self, folders: Iterable[str]) -> DataFrame:
        return self._scan("data", folders, self.layout.data_columns)

    def _scan_patches(self, folders: Iterable[str]) -> DataFrame:
        return self._scan("patches", folders, self.layout.patch_columns)

    def _scan(self, subdir: str, folders: Iterable[str], columns: Columns) -> DataFrame:
        if paths := [f"{self.location}/{subdir}/{folder}" for folder in folders]:
            return (
                self.spark.read.schema(ddl(columns))
                .option("basePath", f"{self.location}/{subdir}")
                .parquet(*paths)
            )
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
        )
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)

    def _rewrite(
        self,
        folders: Iterable[str],
        rows: DataFrame,
        rows_per_file: int | None = None,
        **changes,
    ) -> None:
        _, new_folders = self._write(
            rows, "data", REWRITTEN, self.layout, rows_per_file
        )
        self._publish(
            folders={**_exclude_folders(self.version.folders, folders), **new_folders},
            **changes,
        )

    def _write(
        self,
        rows: DataFrame,
        subdir: str,
        write_type: str,
        layout: Layout,
        rows_per_file: int | None = None,
    ) -> tuple[str, dict[str, int]]:
        clustered = layout.clustered(
            layout.typed(rows), layout.partition_by, as_dealt=rows_per_file is not None
        )
        return self._save(
            clustered,
            subdir,
            write_type,
            layout.partition_by,
            rows_per_file or layout.max_rows_per_file,
        )

    def _write_patch(self, changes: DataFrame) -> dict[str, int]:
        clustered = self.layout.clustered(changes.drop("write").hint("rebalance"), ())
        return self._save(clustered, "patches", ADDED, (), 0)[1]

    def _save(
        self,
        rows: DataFrame,
        subdir: str,
        write_type: str,
        partition_by: Sequence[str],
        rows_per_file: int,
    ) -> tuple[str, dict[str, int]]:
        """Write `rows` to a new directory. Return its name and its leaf folders, each mapped to their average size."""
        write_dir = f"write={write_type}-{uuid.uuid4().hex}"
        self.own_writes.add(write_dir)
        writer = rows.write.option("maxRecordsPerFile", rows_per_file)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.partitionBy(*partition_by).parquet(
            f"{self.location}/{subdir}/{write_dir}"
        )
        folders = self.root.glob(
            "/".join([subdir, write_dir, *(f"{name}=*" for name in partition_by)])
        )
        avg_size = (
            self.root.size(f"{subdir}/{write_dir}") // len(folders) if folders else 0
        )
        return write_dir, {
            folder.removeprefix(f"{subdir}/"): avg_size for folder in folders
        }

    def _publish(
        self,
        batch: BatchId | None = None,
        notes: Notes = None,
        appended: str | None = None,
        **changes,
    ) -> None:
        version = replace(
            self.version,
            number=self.version.number + 1,
            batches={
                **self.version.batches,
                **({batch.stream: batch.number} if batch else {}),
            },
            notes={**self.version.notes, **(notes or {})},
            appended=appended,
            **changes,
        )
        self.root.publish_text(
            version_file_path(version.number), json.dumps(asdict(version))
        )
        self.version = version
        self._finish_append()
        self.views.show(version)
        log.info(
            "%s is at version %d, with %d patches",
            self.location,
            version.number,
            len(version.patches),
        )

    def _finish_append(self) -> None:
        """Move a committed append to `data`. If the writer crashes before the move, the next open completes it."""
        if write_dir := self.version.appended:
            self.root.move(f"pending/{write_dir}", f"data/{write_dir}")

    def _last_version_number(self) -> int:
        latest_manifest = self.root.last_match("versions/*.json")
        return int(PurePosixPath(latest_manifest).stem) if latest_manifest else 0


def version_file_path(version_number: int) -> str:
    return f"versions/{version_number:012d}.json"


def is_lake_table(spark: SparkSession, location: str) -> bool:
    return Folder(spark, location).exists("versions")


def _select_folders_to_compact(sizes: Mapping[str, int]) -> list[str]:
    """Select recent folders for size-tiered compaction, or none if fewer than `FOLDERS_TO_GATHER` qualify.

    The selection starts at the first folder that is no larger than all newer folders combined, plus `SMALL_BYTES`.
    """
    remaining_bytes = sum(sizes.values())
    for index, size in enumerate(sizes.values()):
        remaining_bytes -= size
        if size <= remaining_bytes + SMALL_BYTES:
            return (
                list(sizes)[index:] if len(sizes) - index >= FOLDERS_TO_GATHER else []
            )
    return []


def _exclude_folders(
    sizes: Mapping[str, int], folders: Iterable[str]
) -> dict[str, int]:
    excluded = set(folders)
    return {folder: size for folder, size in sizes.items() if folder not in excluded}
