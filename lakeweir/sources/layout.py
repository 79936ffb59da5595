"""How the rows of a lake table are arranged, and which folders hold them."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from lakeweir.functions.text import sql_string_literal
from lakeweir.shop import Columns

# The values of a table's partition columns, as text.
Partition = tuple[str, ...]


@dataclass(frozen=True)
class Layout:
    """A table's columns and folders, the `key` of its rows, and the `order` that decides between two of a key.

    With more than one bucket, the files of a partition are clustered by a hash of the first key column, so that
    Parquet's own statistics let a search for a few keys skip the rest. Partition columns must not be null. If rows
    change in groups, such as all chunks of a file, `changed_by` names the leading key columns that make a group.
    """

    columns: Columns
    key: Sequence[str] = ()
    order: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    buckets: int = 1
    max_rows_per_file: int = 0
    changed_by: Sequence[str] = ()

    @property
    def patch_key(self) -> list[str]:
        return list(self.changed_by or self.key)

    @property
    def data_columns(self) -> Columns:
        """The columns in the files, and then those that the folders name."""
        in_files = {
            name: kind
            for name, kind in self.columns.items()
            if name not in self.partition_by
        }
        return {
            **in_files,
            "bucket": "int",
            "write": "string",
            **{name: self.columns[name] for name in self.partition_by},
        }

    @property
    def patch_columns(self) -> Columns:
        return {
            **self.columns,
            "bucket": "int",
            "is_removal": "boolean",
            "patch_no": "bigint",
            "write": "string",
        }

    def bucket(self) -> Column:
        return pmod(
            xxhash64(col(self.key[0]).cast(self.columns[self.key[0]])),
            lit(self.buckets),
        ).cast("int")

    def partition_values(self) -> Column:
        return array(*(col(name).cast("string") for name in self.partition_by))

    def is_in(self, partitions: Collection[Partition]) -> str:
        """A SQL condition for the rows of these partitions."""
        return build_in_predicate(self.partition_by, partitions)

    def typed(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            *(
                f"CAST(`{name}` AS {kind}) AS `{name}`"
                for name, kind in self.columns.items()
            )
        )

    def clustered(
        self, rows: DataFrame, folders: Sequence[str], as_dealt: bool = False
    ) -> DataFrame:
        """Bring the rows of a folder and bucket together: small groups share a file, and a very large one is split."""
        if self.buckets > 1:
            rows = rows.withColumn("bucket", self.bucket())
            folders = [*folders, "bucket"]
        if folders and not as_dealt:
            rows = rows.hint("rebalance", *folders)
        return rows.sortWithinPartitions(*folders) if self.buckets > 1 else rows

    def has_same_rows_as(self, other: "Layout") -> bool:
        return dict(self.columns) == dict(other.columns) and list(self.key) == list(
            other.key
        )


@dataclass(frozen=True)
class TableVersion:
    """One state of a table: the last batch of each stream, notes kept by jobs, and the write that it `appended`.

    `folders` and `patches` give sizes in bytes, from the oldest to the newest.
    """

    layout: Layout
    number: int = 0
    folders: Mapping[str, int] = field(default_factory=dict)
    patches: Mapping[str, int] = field(default_factory=dict)
    batches: Mapping[str, int] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    appended: str | None = None


def parse_partition_values(folder: str) -> dict[str, str]:
    """The column values that a path such as `write=ab/year=2024/month=2` spells."""
    return {
        name: unquote(value)
        for name, value in (step.split("=", 1) for step in folder.split("/"))
    }


def partition_of(folder: str) -> Partition:
    return tuple(parse_partition_values(folder).values())[1:]


def build_in_predicate(
    columns: Sequence[str], values: Collection[Sequence[str]]
) -> str:
    """A SQL condition: the columns, read as text, are one of the given lists of values."""
    joined = ", ".join(["chr(31)", *(f"string(`{name}`)" for name in columns)])
    return (
        f"concat_ws({joined}) IN ({', '.join(sql_string_literal(chr(31).join(row)) for row in values)})"
        if values
        else "false"
    )
