"""Merge rows into lake tables using the key and ordering columns declared in each table's layout.

Incoming rows are reduced to one per key before any join, so key skew adds no cost. They are compared only with
existing rows that have the same keys, and only the changes are written, as a patch.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct

from lakeweir.operators.joins import prefilter_by_keys
from lakeweir.session import cached
from lakeweir.sources.table import BatchId, LakeTable, Notes


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by `order` (nulls sort first), plus any `aggregates` over all the key's rows."""
    value_columns = [
        name for name in rows.columns if name not in key and name not in aggregates
    ]
    latest = max_by(struct(*value_columns), struct(*order)).alias("_latest")
    aggregated = rows.groupBy(*key).agg(
        latest, *(expr.alias(name) for name, expr in aggregates.items())
    )
    output_columns = dict.fromkeys([*rows.columns, *aggregates])
    return aggregated.select(
        *(
            f"_latest.{name}" if name in value_columns else name
            for name in output_columns
        )
    )


def read_candidate_rows(table: LakeTable, keys: DataFrame) -> DataFrame:
    """Read the existing rows matching `keys`, which should be cached. The pruned scan may also return other rows."""
    join_key = [name for name in table.layout.patch_key if name in keys.columns]
    return table.read_near(
        keys, lambda existing: prefilter_by_keys(existing, keys, join_key)
    )


@contextmanager
def winning_rows(
    table: LakeTable, rows: DataFrame, remember: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Yield the latest incoming row per key if it is new or newer than the existing row, cached within the context.

    The `replaced` struct holds the existing row's key and ordering columns, plus those in `remember`. It is null
    for a new key.
    """
    with cached(
        get_latest_per_key(rows, table.layout.key, table.layout.order)
    ) as incoming:
        with cached(_filter_newer_than_stored(table, incoming, remember)) as upserts:
            yield upserts


def _filter_newer_than_stored(
    table: LakeTable, incoming: DataFrame, remember: Sequence[str] = ()
) -> DataFrame:
    key = list(table.layout.key)
    order = table.layout.order
    replaced_row = struct(*dict.fromkeys([*key, *order, *remember])).alias("replaced")
    existing = read_candidate_rows(table, incoming.select(*key)).select(
        *key, replaced_row
    )
    is_newer = col("replaced").isNull() | (
        struct(*order) > struct(*(f"replaced.{name}" for name in order))
    )
    return incoming.join(existing, key, "left").filter(is_newer)


def commit_upserts(
    table: LakeTable, upserts: DataFrame, batch: BatchId | None = None
) -> None:
    """Commit the result of `winning_rows`. The same commit removes each key from its previous partition."""
    replace_keys(table, None, upserts, batch)


@contextmanager
def bulk_upsert(table: LakeTable, rows: DataFrame) -> Iterator[DataFrame]:
    """Upsert a large batch directly into the partitions without a patch, yielding the result of `winning_rows`.

    Only partitions that contain a superseded row are rewritten. The write happens when the context exits.
    """
    table.merge_patches()
    with winning_rows(table, rows, remember=table.layout.partition_by) as upserts:
        stale_partitions = table.partitions_for(
            upserts.filter("replaced IS NOT NULL").select("replaced.*")
        )
        yield upserts
        unchanged_rows = table.read(stale_partitions).join(
            upserts, list(table.layout.key), "left_anti"
        )
        table.replace(
            stale_partitions, unchanged_rows.unionByName(table.layout.typed(upserts))
        )


def upsert(table: LakeTable, rows: DataFrame, batch: BatchId | None = None) -> None:
    """Upsert the latest row per key. The result is independent of batching, arrival order and duplicates."""
    latest = get_latest_per_key(rows, table.layout.key, table.layout.order)
    if table.has_applied(batch):
        # The job may have failed after committing but before updating the catalog.
        table.views.show(table.version)
    elif table.is_blank:
        table.append(latest, batch)
    else:
        with cached(latest) as incoming:
            commit_upserts(table, _filter_newer_than_stored(table, incoming), batch)


def replace_keys(
    table: LakeTable,
    keys: DataFrame | None,
    rows: DataFrame,
    batch: BatchId | None = None,
    notes: Notes = None,
) -> None:
    """Delete existing rows whose patch key appears in `keys` or `rows`, and insert `rows`."""
    if table.is_blank:
        table.append(rows, batch, notes)
    else:
        table.patch(rows, keys, batch, notes)


@contextmanager
def unseen_rows(table: LakeTable, rows: DataFrame) -> Iterator[DataFrame]:
    """Yield one row for each key not yet in the table, cached within the context.

    Keys are compared with null-safe equality. A row's key must determine its partition.
    """
    key = list(table.layout.key)
    with cached(rows.dropDuplicates(key)) as incoming:
        if table.is_blank:
            yield incoming
            return
        existing_keys = read_candidate_rows(table, incoming).select(
            *(col(name).alias(f"_stored_{name}") for name in key)
        )
        join_condition = [col(name).eqNullSafe(col(f"_stored_{name}")) for name in key]
        with cached(
            incoming.join(existing_keys, join_condition, "left_anti")
        ) as new_rows:
            yield new_rows


def append_unseen(
    table: LakeTable, rows: DataFrame, batch: BatchId | None = None
) -> None:
    """Append rows with new keys, deduplicating within the batch and against all earlier batches."""
    if table.has_applied(batch):
        return
    if table.is_blank:
        table.append(rows.dropDuplicates(list(table.layout.key)), batch)
        return
    with unseen_rows(table, rows) as new_rows:
        table.append(new_rows, batch)


def merge_partial_aggregates(
    table: LakeTable,
    rows: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    batch: BatchId | None = None,
) -> None:
    """Merge partial aggregates, such as counts, into the existing aggregates with the same patch keys.

    `combine` merges a key's partial aggregates and may drop the key. Unlike an upsert, this is not idempotent, so
    streaming callers must pass `batch`.
    """
    if table.has_applied(batch):
        return
    if table.is_blank:
        table.append(combine(rows), batch)
        return
    with cached(combine(rows)) as incoming:
        key = struct(*table.layout.patch_key)
        existing = read_candidate_rows(table, incoming).join(
            incoming.select(key.alias("_key")), key == col("_key"), "semi"
        )
        table.patch(combine(existing.unionByName(incoming)), incoming, batch)
