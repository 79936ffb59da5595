"""Shared helpers for operators that process document DataFrames."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from lakeweir.llm.arrays import row_slices
from lakeweir.llm.scratch import stored
from lakeweir.operators.sizing import estimate_size_bytes

# Bytes of text a task processes at a time, which bounds the size of its temporary arrays.
SLICE_BYTES = 2 << 20

# Inputs below this size per core are often a single row group, which would be read by only one task.
UNSPLIT_BYTES_PER_CORE = 4 << 20

# Non-null composite join key that distinguishes rows with the same id but different text.
ROW_KEY = ["key_id", "key_check"]


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return repartition_if_small(
        documents.select(
            col("doc_id").cast("bigint").alias("doc_id"), text.alias("text")
        )
    )


def select_keyed_documents(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and add the `ROW_KEY` columns used to join results back to their rows."""
    key_columns = [coalesce("doc_id", lit(0)), F.hash("doc_id", "text")]
    return select_id_and_text(documents).withColumns(dict(zip(ROW_KEY, key_columns)))


def repartition_if_small(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition a very small input across all cores. Larger inputs keep their existing partitioning."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, key)
        if estimate_size_bytes(df) < cores * UNSPLIT_BYTES_PER_CORE
        else df
    )


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return row_slices(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def sliced_text_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to a text column and any extra columns in slices of bounded size."""

    @arrow_udf(from_arrow_type(return_type))
    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in text_slices(columns[0])
        ]
        return pa.concat_arrays([pa.array([], return_type), *results])

    return apply_in_slices


def deduplicate_by_group(documents: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row of `documents` per `group` in `candidates`, matching rows on `doc_id` and `text_check`.

    Only documents with duplicate keys are aggregated. If they differ in other columns, the row whose JSON
    representation sorts first is kept.
    """
    key_counts = candidates.groupBy(
        "group", struct("doc_id", "text_check").alias("key")
    ).count()
    representatives = key_counts.groupBy("group").agg(
        F.min(struct("key", col("count").alias("repeats"))).alias("chosen")
    )
    keys = stored(representatives.select("chosen.*"), "keepers")
    join_key = struct(col("doc_id").cast("bigint").alias("doc_id"), text_checksum())
    keyed = documents.select(join_key.alias("key"), struct("*").alias("row"))
    unique_keys = keys.where("repeats = 1")
    duplicate_keys = keys.where("repeats > 1")
    deduplicated = keyed.join(unique_keys.hint("shuffle_hash"), "key", "left_semi")
    if not duplicate_keys.isEmpty():
        duplicates = keyed.join(duplicate_keys, "key", "left_semi")
        deduplicated = deduplicated.union(
            duplicates.groupBy("key").agg(min_by("row", to_json("row")).alias("row"))
        )
    return deduplicated.select("row.*")


def text_checksum() -> Column:
    """Return a checksum of `text`, used to distinguish rows that share a `doc_id`."""
    return xxhash64(coalesce(col("text").cast("string"), lit(""))).alias("text_check")


def hash_fraction(column: str) -> Column:
    """Hash `column` to a value in [0, 1) for deterministic sampling."""
    return shiftrightunsigned(xxhash64(column), 11) / float(1 << 53)
