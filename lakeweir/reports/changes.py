"""Reports on the change data capture (CDC) events in the table topics."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
    xxhash64,
)

from lakeweir.functions.json import with_columns_once
from lakeweir.functions.time import format_epoch_millis, utc_date
from lakeweir.operators.envelope import (
    CHANGE_DEDUP_KEY,
    CHANGE_ORDER,
    capture_lag_millis,
    decode_records,
    decode_distinct_changes,
    deduplicate_changes,
    filter_valid_records,
)
from lakeweir.operators.merge import get_latest_per_key
from lakeweir.operators.ordered import preceding_max, previous_non_null, scan_in_order
from lakeweir.shop import (
    CREATE,
    DELETE,
    OPERATIONS,
    PURCHASES,
    READ,
    TABLES,
    UPDATE,
    SourceTable,
)

ROW_KEY = ("id", "topic")

# 2^14 HyperLogLog registers give a standard error of 0.8%; the quantiles have a relative rank error of at most 1/1000.
DISTINCT_SKETCH_BITS = 14
QUANTILE_ACCURACY = 1000
LAG_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def get_change_lineage(records: DataFrame, table: SourceTable) -> DataFrame:
    """Return each change to a table with its before image, source position and transaction metadata."""
    source_fields = (
        "version",
        "connector",
        "name",
        "snapshot",
        "db",
        "sequence",
        "schema",
        "table",
        "ts_ms",
    )
    flattened_changes = filter_valid_records(
        decode_records(records, [table], lineage=True)
    ).select(
        "id",
        *CHANGE_ORDER,
        "op",
        *(col(f"before.{name}").alias(f"before_{name}") for name in table.columns),
        *(col(f"source.{name}").alias(f"source_{name}") for name in source_fields),
        col("source.txId").alias("source_tx_id"),
        col("source.xmin").alias("source_xmin"),
        col("transaction.id").alias("transaction_id"),
        "transaction.total_order",
        "transaction.data_collection_order",
    )
    return deduplicate_changes(flattened_changes)


def filter_by_operation(records: DataFrame, operations: Sequence[str]) -> DataFrame:
    """Return changes with the given operation codes. Records whose raw text lacks them are skipped before parsing."""
    # JSON can encode a one-letter string in only two ways: literally or as a Unicode escape.
    op_codes = [code for code in OPERATIONS if code in operations]
    encodings = [*op_codes, *(f"\\u{ord(code):04x}" for code in op_codes)]
    predicates = (
        col("record_value").cast("string").contains(f'"{encoding}"')
        for encoding in encodings
    )
    candidates = records.filter(reduce(operator.or_, predicates, lit(False)))
    matching_records = filter_valid_records(decode_records(candidates)).filter(
        col("op").isin(list(operations))
    )
    changes = deduplicate_changes(
        matching_records.select("topic", "id", *CHANGE_ORDER, "op")
    )
    return changes.withColumn("captured_at", format_epoch_millis(col("ts_ms")))


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Report undeclared and missing fields in the after images, by topic.

    Decoding silently drops an `undeclared` field and reads a `missing` one as null, so schema changes in a source
    table would otherwise go unnoticed.
    """
    upserts = filter_valid_records(decode_records(records)).filter(col("op") != DELETE)
    field_names_expr = "json_object_keys(get_json_object(CAST(record_value AS STRING), '$.payload.after'))"
    declared_fields = coalesce(
        *(
            when(col("topic") == table.topic(), lit(list(table.columns)))
            for table in TABLES
        )
    )
    observed_schemas = with_columns_once(upserts, members=field_names_expr).select(
        *CHANGE_DEDUP_KEY, "members"
    )
    mismatched_changes = deduplicate_changes(
        observed_schemas.filter(col("members") != declared_fields)
    )
    drift_map = create_map(
        lit("undeclared"),
        array_except("members", declared_fields),
        lit("missing"),
        array_except(declared_fields, "members"),
    )
    drifted_fields = mismatched_changes.select(
        "topic", "ts_ms", explode(drift_map).alias("drift", "names")
    )
    return (
        drifted_fields.withColumn("field_name", explode("names"))
        .groupBy("topic", "field_name", "drift")
        .agg(
            count("*").alias("changes"),
            F.min("ts_ms").alias("first_ts_ms"),
            F.max("ts_ms").alias("last_ts_ms"),
        )
    )


def precombine(records: DataFrame) -> DataFrame:
    """Return the latest change for each row key and the number of changes it supersedes."""
    updated_at = when(col("op") != DELETE, col("after.updated_at")).alias("updated_at")
    changes = decode_distinct_changes(records, updated_at).select(
        "topic", "id", "op", *CHANGE_ORDER, "updated_at"
    )
    return get_latest_per_key(changes, ROW_KEY, CHANGE_ORDER, superseded=count("*") - 1)


def find_invalid_sequences(records: DataFrame) -> DataFrame:
    """Find changes that cannot validly follow the row's previous change, a sign of lost or out-of-order events.

    A change with the same LSN as its predecessor is a duplicate capture and is not reported.
    """
    previous_change = previous_non_null(struct("op", *CHANGE_ORDER))
    with_previous = scan_in_order(
        decode_distinct_changes(records), ROW_KEY, CHANGE_ORDER, before=previous_change
    )
    follows_delete = col("before.op") == DELETE
    problem = (
        when(col("lsn") == col("before.lsn"), None)
        .when(col("lsn") < col("before.lsn"), "lsn_backwards")
        .when((col("op") == CREATE) & ~follows_delete, "create_on_live_row")
        .when(col("op").isin(UPDATE, DELETE) & follows_delete, "change_after_delete")
    )
    checked_changes = with_previous.withColumns(
        {
            "previous_op": col("before.op"),
            "previous_ts_ms": col("before.ts_ms"),
            "problem": problem,
        }
    )
    return checked_changes.drop("before").filter(col("problem").isNotNull())


def find_out_of_order_changes(records: DataFrame) -> DataFrame:
    """Find changes that arrived after a newer change to the same row and would overwrite it under last-write-wins.

    Duplicated changes use their earliest arrival time. `behind_ms` is how far a change's `ts_ms` lags behind that of
    the newest change that arrived before it.
    """
    valid_records = filter_valid_records(decode_records(records))
    arrivals = valid_records.groupBy(*CHANGE_DEDUP_KEY).agg(
        F.min("op").alias("op"), F.min("record_ts").alias("arrived_at")
    )
    # Break arrival-time ties oldest first, so simultaneous arrivals are not out of order relative to each other.
    position = struct(*CHANGE_ORDER)
    with_preceding_max = scan_in_order(
        arrivals, ROW_KEY, ["arrived_at", *CHANGE_ORDER], newest=preceding_max(position)
    )
    behind_ms = (col("newest.ts_ms") - col("ts_ms")).alias("behind_ms")
    return with_preceding_max.filter(col("newest") > position).select(
        "topic", "id", *CHANGE_ORDER, "op", "arrived_at", behind_ms
    )


def summarize_transactions(records: DataFrame) -> DataFrame:
    """Summarize each source transaction across topics, including its number of missing events.

    Events are numbered from 1 within a transaction, so a lost event leaves a gap. Missing trailing events cannot be
    detected.
    """
    events = filter_valid_records(decode_records(records)).select(
        col("transaction.id").alias("transaction_id"),
        "transaction.total_order",
        "topic",
        "record_ts",
    )
    # Count topics with a bitmask (one bit per table topic) to avoid a second distinct aggregation.
    topic_bit = coalesce(
        *(
            when(col("topic") == table.topic(), 1 << bit)
            for bit, table in enumerate(TABLES)
        )
    )
    event_count = count_distinct("total_order")
    return (
        events.filter(col("transaction_id").isNotNull() & (col("total_order") >= 1))
        .groupBy("transaction_id")
        .agg(
            event_count.alias("events"),
            (F.max("total_order") - event_count).alias("missing_events"),
            bit_count(bit_or(topic_bit)).cast("bigint").alias("topics"),
            F.min("record_ts").alias("first_arrival"),
            F.max("record_ts").alias("last_arrival"),
        )
    )


def summarize_status_transitions(records: DataFrame) -> DataFrame:
    """Summarize the frequency and duration of order status transitions for purchases.

    A transition is two consecutive changes with different statuses. None is counted across a delete or a null status.
    """
    status = when(col("op") != DELETE, col("after.status_pedido")).alias("to_status")
    changes = decode_distinct_changes(records, status, tables=[PURCHASES]).select(
        "id", *CHANGE_ORDER, "to_status"
    )
    with_previous = scan_in_order(
        changes,
        ["id"],
        CHANGE_ORDER,
        before=previous_non_null(struct("to_status", "ts_ms")),
    )
    duration_ms = col("ts_ms") - col("before.ts_ms")
    return (
        with_previous.filter(col("before.to_status") != col("to_status"))
        .groupBy(col("before.to_status").alias("from_status"), "to_status")
        .agg(
            count("*").alias("transitions"),
            count_distinct("id").alias("purchases"),
            (avg(duration_ms) / 1000).alias("mean_seconds"),
            F.max(duration_ms).alias("max_ms"),
        )
    )


def estimate_changed_keys(records: DataFrame) -> DataFrame:
    """Estimate the distinct ids changed per day and per trailing 7-day window, using daily HyperLogLog sketches."""
    valid_records = filter_valid_records(decode_records(records))
    # Hash the ids first, because the sketch would skip an empty id.
    sketch = hll_sketch_agg(xxhash64("id"), DISTINCT_SKETCH_BITS).alias("sketch")
    daily_sketches = valid_records.groupBy(
        "topic", utc_date(col("ts_ms")).alias("date")
    ).agg(sketch)
    windowed_sketches = daily_sketches.withColumn(
        "capture_date", explode(sequence("date", date_add("date", 6)))
    )
    daily_estimate = when(
        col("date") == col("capture_date"), hll_sketch_estimate("sketch")
    )
    estimates = windowed_sketches.groupBy("topic", "capture_date").agg(
        F.max(daily_estimate).alias("keys_1d"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("keys_7d"),
    )
    return estimates.filter(col("keys_1d").isNotNull())


def estimate_lag_quantiles(records: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of commit-to-capture lag by topic and day, excluding snapshot reads."""
    with_lag = filter_valid_records(decode_records(records)).withColumn(
        "lag", capture_lag_millis()
    )
    lags = deduplicate_changes(
        with_lag.filter((col("op") != READ) & col("lag").isNotNull()).select(
            *CHANGE_DEDUP_KEY, "lag"
        )
    )
    quantiles = percentile_approx(
        "lag", list(LAG_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return lags.groupBy("topic", utc_date(col("ts_ms")).alias("capture_date")).agg(
        count("*").alias("changes"),
        F.max("lag").alias("max_ms"),
        *(quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)),
    )
