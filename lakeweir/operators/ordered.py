"""Skew-resistant window scans over each key's preceding or following rows.

A window partitioned by key sorts all rows of a hot key in a single task. Instead, rows are range
partitioned by the key and ordering columns into equally sized slices, regardless of skew. A window runs
within each slice, and the few keys that span a slice boundary are joined to the aggregates of their
other slices. An input small enough to broadcast cannot overload a task, so it uses a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from lakeweir.operators.joins import find_hot_keys
from lakeweir.operators.sizing import is_broadcastable
from lakeweir.session import materialize


@dataclass(frozen=True)
class Scan:
    """A running aggregate over the preceding rows, or the following rows if `ahead` is set."""

    value: Column
    over_frame: Callable[[Column], Column]
    over_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    ahead: bool = False


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def previous_non_null(value: Column) -> Scan:
    """Build a scan for the nearest non-null value in the key's preceding rows."""
    return Scan(
        value,
        _last_non_null,
        lambda v, sort_key: max_by(v, when(v.isNotNull(), sort_key)),
        coalesce,
    )


def next_non_null(value: Column) -> Scan:
    """Build a scan for the nearest non-null value in the key's following rows."""
    return Scan(
        value,
        _last_non_null,
        lambda v, sort_key: min_by(v, when(v.isNotNull(), sort_key)),
        coalesce,
        True,
    )


def preceding_max(value: Column) -> Scan:
    """Build a scan for the maximum over the key's preceding rows."""
    return Scan(value, F.max, lambda v, _: F.max(v), greatest)


def preceding_sum(value: Column) -> Scan:
    """Build a scan for the sum over the key's preceding rows, or 0 if there are none."""
    return Scan(
        value,
        F.sum,
        lambda v, _: F.sum(v),
        lambda local, carryover: zeroifnull(local) + zeroifnull(carryover),
    )


def scan_in_order(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add a column for each scan, partitioned by `key` and sorted by `order` with nulls first."""
    return (_scan_unsliced if is_broadcastable(rows) else _scan_slices)(
        rows, key, order, **scans
    )


def apply_scan_steps(
    rows: DataFrame,
    key: Sequence[str],
    steps: Callable[[DataFrame, Callable], DataFrame],
) -> DataFrame:
    """Apply `steps(rows, scan)`, which runs several scans on the same key, calling `scan` like `scan_in_order`.

    Only rows with hot keys are sliced and materialized. All other rows need a single shuffle for all steps.
    """
    if is_broadcastable(rows):
        return steps(rows, _scan_unsliced)
    hot_keys = broadcast(materialize(find_hot_keys(rows, key), "hot-keys"))
    is_hot = struct(*key) == col("_key")
    non_skewed = steps(rows.join(hot_keys, is_hot, "left_anti"), _scan_unsliced)
    return (
        non_skewed
        if hot_keys.isEmpty()
        else non_skewed.unionByName(
            steps(rows.join(hot_keys, is_hot, "left_semi"), _scan_slices)
        )
    )


def _scan_unsliced(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    window_exprs = {
        name: scan.over_frame(scan.value).over(_build_window_spec(key, order, scan))
        for name, scan in scans.items()
    }
    return rows.withColumns(
        {
            name: scans[name].combine(expr, lit(None))
            for name, expr in window_exprs.items()
        }
    )


def _scan_slices(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices to give every reader the same partitioning.
    sliced = materialize(
        rows.repartitionByRange(*key, *order).withColumn(
            "_slice", spark_partition_id()
        ),
        "slices",
    )
    local_results = sliced.withColumns(
        {
            name: scan.over_frame(scan.value).over(
                _build_window_spec([*key, "_slice"], order, scan)
            )
            for name, scan in scans.items()
        }
    )
    carryover = broadcast(_compute_slice_carryover(sliced, key, order, scans))
    joined = local_results.withColumn("_key", struct(*key)).join(
        carryover, ["_key", "_slice"], "left"
    )
    result_columns = (
        scan.combine(col(name), col(f"_carried_{name}")).alias(name)
        for name, scan in scans.items()
    )
    return joined.select(*rows.columns, *result_columns)


def _compute_slice_carryover(
    sliced: DataFrame, key: Sequence[str], order: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    """Compute each scan's carryover from a key's preceding or following slices. Returns at most two rows per slice."""
    keyed = sliced.withColumn("_key", struct(*key))
    # Only the last key of a slice can continue into the next slice.
    boundary_keys = (
        keyed.groupBy("_slice").agg(F.max("_key").alias("_key")).select("_key")
    )
    slice_aggregates = (
        keyed.join(broadcast(boundary_keys), "_key", "left_semi")
        .groupBy("_key", "_slice")
        .agg(
            *(
                scan.over_slice(scan.value, struct(*order)).alias(name)
                for name, scan in scans.items()
            )
        )
    )
    carryover_columns = (
        scan.over_frame(col(name))
        .over(_build_window_spec(["_key"], ["_slice"], scan))
        .alias(f"_carried_{name}")
        for name, scan in scans.items()
    )
    return slice_aggregates.select("_key", "_slice", *carryover_columns)


def _build_window_spec(
    partition_by: Sequence[str], order: Sequence[str], scan: Scan
) -> WindowSpec:
    direction = desc if scan.ahead else asc
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
