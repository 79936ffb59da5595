"""Quarantine invalid records with their raw bytes and rejection reason, and pass valid records downstream."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from lakeweir.operators.envelope import (
    CHANGE_ORDER,
    decode_records,
    filter_valid_records,
)
from lakeweir.operators.merge import append_unseen
from lakeweir.session import cached, side_by_side
from lakeweir.sources.datasets import RECORD_COLUMNS, RECORD_DEDUP_KEY
from lakeweir.sources.layout import Layout
from lakeweir.sources.table import BatchId, LakeTable


def open_rejects(spark: SparkSession, location: str) -> LakeTable:
    """Open the quarantine table of deduplicated invalid records, partitioned by arrival month."""
    columns = {**RECORD_COLUMNS, "reason": "string", "arrival_month": "date"}
    layout = Layout(columns, RECORD_DEDUP_KEY, partition_by=("arrival_month",))
    return LakeTable(spark, location, layout)


@contextmanager
def quarantined(
    decoded: DataFrame,
    columns: Sequence[Column | str],
    rejects: LakeTable,
    batch: BatchId | None = None,
) -> Iterator[DataFrame]:
    """Yield the selected columns of the valid records while concurrently writing invalid records to `rejects`.

    Records are parsed once for both outputs, and raw bytes are cached only for invalid ones. Tombstones are skipped.
    """
    with cached(_classify_records(decoded, columns)) as classified_df, side_by_side(
        rejects.spark
    ) as submit:
        invalid_df = _select_invalid_records(classified_df)
        # The count also populates the cache before the two writers read it.
        if invalid_df.count():
            submit(append_unseen, rejects, invalid_df, batch)
        yield filter_valid_records(classified_df).drop("valid", "rejected")


def split_records(records: DataFrame, rejects: LakeTable, location: str) -> None:
    """Decode table topic records, writing valid ones to `<location>/valid=true` and invalid ones to `rejects`."""
    columns = [
        *RECORD_DEDUP_KEY,
        "id",
        "op",
        *CHANGE_ORDER,
        "before",
        "after",
        "source",
        "transaction",
    ]
    classified_df = _classify_records(decode_records(records, lineage=True), columns)
    classified_df.write.partitionBy("valid").parquet(location)
    append_unseen(
        rejects,
        _select_invalid_records(
            rejects.spark.read.schema(classified_df.schema).parquet(location)
        ),
    )


def _classify_records(decoded: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    rejected = when(
        ~col("valid"), struct(*RECORD_COLUMNS, col("fault").alias("reason"))
    ).alias("rejected")
    return decoded.filter("record_value IS NOT NULL").select(
        *columns, "valid", rejected
    )


def _select_invalid_records(classified_df: DataFrame) -> DataFrame:
    return classified_df.filter("NOT valid").selectExpr(
        "rejected.*", "trunc(rejected.record_ts, 'MM') AS arrival_month"
    )
