"""Register schemas, external tables and views in the session catalog so that the lake can be queried by name."""

import itertools
from collections.abc import Iterable, Sequence
from pathlib import PurePosixPath
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from lakeweir.functions.text import sql_string_literal
from lakeweir.shop import Columns, ddl
from lakeweir.sources.layout import (
    TableVersion,
    parse_partition_values,
    build_in_predicate,
)
from lakeweir.sources.storage import Folder

PARTITIONS_PER_STATEMENT = 500


def create_schema(
    spark: SparkSession, name: str, location: str, comment: str = ""
) -> None:
    clauses = f"COMMENT {sql_string_literal(comment)} LOCATION {sql_string_literal(Folder(spark, location).location)}"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_identifier(name)} {clauses}")


def register_folder(
    spark: SparkSession,
    name: str,
    columns: Columns,
    location: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Register a writable external Parquet table. Call it again to discover new partitions."""
    _create_table(spark, name, columns, location, partition_by)
    if partition_by:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a view, or alter it if it exists, since replacing it would make it briefly unavailable."""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {_identifier(name)} AS {query}"
    )


def insert_missing(rows: DataFrame, name: str, key: Sequence[str]) -> None:
    """Insert the rows whose key is not already in the catalog table."""
    existing = rows.sparkSession.table(name)
    rows.join(existing, list(key), "left_anti").select(
        *existing.columns
    ).write.insertInto(name)


class LiveViews:
    """Catalog views over a lake table, updated by the table's writer on every commit.

    Each view reads two external tables, `<name>_data` and `<name>_patches`. New directories are first added to those
    as partitions, then the view is switched atomically, so SQL readers also see only complete versions. View
    registrations are stored alongside the table so that later writers sharing the catalog can find them.
    """

    def __init__(self, spark: SparkSession, root: Folder):
        self._spark, self._root = spark, root
        self._declared: dict[str, set[str]] = {}

    def register(
        self, name: str, version: TableVersion, condition: str = "true"
    ) -> None:
        """Register `name` as a view of the rows matching a SQL condition. Later commits keep it up to date."""
        layout = version.layout
        location = self._root.location
        partition_columns = ["write", *layout.partition_by]
        _create_table(
            self._spark,
            f"{name}_data",
            layout.data_columns,
            f"{location}/data",
            partition_columns,
        )
        _create_table(
            self._spark,
            f"{name}_patches",
            layout.patch_columns,
            f"{location}/patches",
            ["write"],
        )
        self._switch(name, version, condition)
        self._root.write_text(f"views/{quote(name, safe='')}.where", condition)

    def show(self, version: TableVersion) -> None:
        for name, filter_path in self._registered().items():
            self._switch(name, version, self._root.read_text(filter_path))

    def forget(self, folders: Sequence[str]) -> None:
        """Drop the catalog partitions of directories no reader still needs. Paths are relative to the table root."""
        for name, subdir in itertools.product(self._registered(), ("data", "patches")):
            partitions = [
                folder.removeprefix(f"{subdir}/")
                for folder in folders
                if folder.startswith(f"{subdir}/")
            ]
            self._alter(f"{name}_{subdir}", "DROP IF EXISTS", partitions, ", ")

    def _registered(self) -> dict[str, str]:
        paths = {
            unquote(PurePosixPath(path).stem): path
            for path in self._root.glob("views/*.where")
        }
        data_dir = f"{self._root.location}/data"
        return {
            name: path
            for name, path in paths.items()
            if _get_table_location(self._spark, f"{name}_data") == data_dir
        }

    def _switch(self, name: str, version: TableVersion, condition: str) -> None:
        layout = version.layout
        data_sql = self._select(
            f"{name}_data", ["write", *layout.partition_by], version.folders
        )
        patch_sql = self._select(f"{name}_patches", ["write"], version.patches)
        columns, key = (
            ", ".join(f"`{column}`" for column in names)
            for names in (layout.columns, layout.patch_key)
        )
        if version.patches:
            join_condition = " AND ".join(
                f"stored.`{column}` <=> patch.`{column}`" for column in layout.patch_key
            )
            data_sql = f"""
                SELECT {columns} FROM ({data_sql}) AS stored LEFT ANTI JOIN ({patch_sql}) AS patch ON {join_condition}
                UNION ALL
                SELECT {columns}
                FROM (SELECT *, rank() OVER (PARTITION BY {key} ORDER BY patch_no DESC) AS _rank FROM ({patch_sql}))
                WHERE _rank = 1 AND NOT is_removal
            """
        create_view(
            self._spark, name, f"SELECT {columns} FROM ({data_sql}) WHERE {condition}"
        )

    def _select(
        self, table: str, partition_by: Sequence[str], folders: Iterable[str]
    ) -> str:
        self._alter(
            table,
            "ADD IF NOT EXISTS",
            set(folders) - self._declared.get(table, set()),
            " ",
        )
        self._declared[table] = set(folders)
        predicate = build_in_predicate(
            partition_by,
            [list(parse_partition_values(folder).values()) for folder in folders],
        )
        return f"SELECT * FROM {_identifier(table)} WHERE {predicate}"

    def _alter(
        self, table: str, action: str, folders: Iterable[str], separator: str
    ) -> None:
        for batch in itertools.batched(folders, PARTITIONS_PER_STATEMENT):
            self._spark.sql(
                f"ALTER TABLE {_identifier(table)} {action} {separator.join(map(_partition_clause, batch))}"
            )


def _identifier(name: str) -> str:
    return f"IDENTIFIER({sql_string_literal(name)})"


def _partition_clause(folder: str) -> str:
    values = ", ".join(
        f"`{name}` = {sql_string_literal(value)}"
        for name, value in parse_partition_values(folder).items()
    )
    return f"PARTITION ({values})"


def _get_table_location(spark: SparkSession, name: str) -> str | None:
    """Return the table's location, None if it does not exist, or an empty string if it is a view."""
    if not spark.catalog.tableExists(name):
        return None
    metadata = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE EXTENDED {_identifier(name)}").collect()
    }
    return (
        Folder(spark, metadata["Location"]).location if "Location" in metadata else ""
    )


def _create_table(
    spark: SparkSession,
    name: str,
    columns: Columns,
    location: str,
    partition_by: Sequence[str],
) -> None:
    folder = Folder(spark, location)
    existing_location = _get_table_location(spark, name)
    if existing_location is None:
        folder.create()
        partitioning = (
            f"PARTITIONED BY ({', '.join(f'`{column}`' for column in partition_by)})"
            if partition_by
            else ""
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_identifier(name)} ({ddl(columns)}) USING parquet {partitioning} "
            f"LOCATION {sql_string_literal(folder.location)}"
        )
    elif existing_location != folder.location:
        raise ValueError(f"{name} exists already and is not stored at {location}")
