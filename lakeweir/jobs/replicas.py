"""Source table replicas, seeded from an extract and kept up to date from the database log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakeweir.operators.capture import extract_log_changes
from lakeweir.operators.merge import upsert
from lakeweir.shop import READ, SourceTable
from lakeweir.sources.layout import Layout
from lakeweir.sources.table import BatchId, LakeTable


def open_replica(
    spark: SparkSession, location: str, table: SourceTable, buckets: int = 1
) -> LakeTable:
    """Open a replica that stores each row with its last applied `op` and `lsn`. Delete markers are retained."""
    columns = {**table.columns, "op": "string", "lsn": "bigint"}
    return LakeTable(
        spark, location, Layout(columns, key=("id",), order=("lsn",), buckets=buckets)
    )


def seed_replica(replica: LakeTable, extract: DataFrame) -> None:
    """Load the extract, unless the replica is already initialised."""
    if not replica.version.number:
        replica.append(extract.withColumns({"op": lit(READ), "lsn": lit(None)}))


def apply_log(
    replica: LakeTable,
    table: SourceTable,
    log: DataFrame,
    since: datetime,
    batch: BatchId | None = None,
) -> None:
    """Upsert the table's log changes from `since` onwards, keeping the change with the highest LSN per key."""
    upsert(
        replica,
        extract_log_changes(log, table, since).select(*replica.layout.columns),
        batch,
    )
