"""Data quality checks for the source database's constraints: keys, column types and allowed values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from lakeweir.functions.text import is_integer, parse_int, parse_timestamp
from lakeweir.operators.joins import skew_aware_join, union_all
from lakeweir.shop import MAX_TEXT_LENGTH, TABLES, SourceTable

_PARSERS = {"int": parse_int, "timestamp_ntz": parse_timestamp}


def is_too_long(text: Column) -> Column:
    return length(text) > MAX_TEXT_LENGTH


def cast_staged_value(text: Column, data_type: str) -> Column:
    """Cast a staged string to its column's data type."""
    return text if data_type == "string" else _PARSERS[data_type](text)


def get_type_error(text: Column, data_type: str) -> Column:
    """Return the error code for a staged string that is invalid for `data_type`, or null if it is valid."""
    if data_type == "string":
        return when(is_too_long(text), "too_long")
    cast_failed = text.isNotNull() & cast_staged_value(text, data_type).isNull()
    if data_type == "int":
        return when(
            cast_failed, when(is_integer(text), "out_of_range").otherwise("not_integer")
        )
    return when(cast_failed, "not_timestamp")


def find_type_violations(staged: DataFrame, table: SourceTable) -> DataFrame:
    """Return one row for each staged value that is invalid for its column's data type."""
    checks = [
        struct(
            lit(name).alias("column_name"),
            get_type_error(col(name), data_type).alias("problem"),
            col(name).alias("bad_value"),
        )
        for name, data_type in table.columns.items()
    ]
    check_results = staged.select("line_id", inline(array(*checks)))
    return check_results.filter(col("problem").isNotNull()).withColumn(
        "value_length", length("bad_value")
    )


def find_primary_key_violations(existing: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the null and duplicate ids that would result from appending the staged rows to the existing rows."""
    ids = existing.select("id").unionByName(
        staged.select("id", "line_id"), allowMissingColumns=True
    )
    counts = ids.groupBy("id").agg(
        count_if(col("line_id").isNull()).alias("existing_rows"),
        count("line_id").alias("staged_rows"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    )
    is_duplicate = col("existing_rows") + col("staged_rows") > 1
    violation = when(col("id").isNull(), "null_key").when(is_duplicate, "duplicate_key")
    return counts.select(
        "id", violation.alias("violation"), *counts.columns[1:]
    ).filter("violation IS NOT NULL")


def find_domain_violations(
    df: DataFrame, column: str, allowed_values: Sequence[str]
) -> DataFrame:
    """Return the rows where `column` is not in `allowed_values`. Nulls pass, as in a SQL CHECK constraint."""
    return df.filter(col(column).isNotNull() & ~col(column).isin(*allowed_values))


def find_orphans(
    children: DataFrame, foreign_key: str, parents: DataFrame
) -> DataFrame:
    """Return the child rows whose non-null foreign key has no matching parent id."""
    parent_ids = parents.select(col("id").alias(foreign_key))
    return skew_aware_join(
        children.filter(col(foreign_key).isNotNull()),
        parent_ids,
        [foreign_key],
        "left_anti",
        spread_by=["id"],
    )


def find_foreign_key_violations(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the orphaned rows for every foreign key in the shop schema, checking each key independently."""
    return union_all(
        find_orphans(
            extracts[table.name].select("id", foreign_key.column),
            foreign_key.column,
            extracts[foreign_key.parent],
        ).select(
            lit(table.name).alias("child_table"),
            col("id").alias("child_id"),
            lit(foreign_key.parent).alias("parent_table"),
            col(foreign_key.column).alias("missing_id"),
        )
        for table in TABLES
        if (foreign_key := table.foreign_key)
    )
