"""Change envelopes: decode and validate raw records, and encode changes as records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    struct,
    try_subtract,
    when,
)

from lakeweir.functions.json import JsonObjectParser, to_compact_json, with_columns_once
from lakeweir.functions.text import sql_string_literal
from lakeweir.functions.time import (
    epoch_micros,
    from_epoch_micros,
    is_valid_capture_time,
)
from lakeweir.shop import (
    DELETE,
    OPERATIONS,
    READ,
    SERVER_NAME,
    TABLES,
    Columns,
    SourceTable,
    struct_ddl,
)
from lakeweir.sources.datasets import RECORD_DEDUP_KEY

# Fields of an envelope's `source` and `transaction` objects.
SOURCE_FIELDS = {
    "version": "string",
    "connector": "string",
    "name": "string",
    "ts_ms": "bigint",
    "snapshot": "string",
    "db": "string",
    "sequence": "string",
    "schema": "string",
    "table": "string",
    "txId": "bigint",
    "lsn": "bigint",
    "xmin": "bigint",
}
TRANSACTION_FIELDS = {
    "id": "string",
    "total_order": "bigint",
    "data_collection_order": "bigint",
}

# A row's changes are ordered by capture time and then log position, never by offset or arrival order.
CHANGE_ORDER = ("ts_ms", "lsn")
CHANGE_DEDUP_KEY = ("id", "topic", *CHANGE_ORDER)

_VALUE_TEXT = "CAST(record_value AS STRING)"


def decode_records(
    records: DataFrame,
    tables: Sequence[SourceTable] = TABLES,
    server: str = SERVER_NAME,
    lineage: bool = False,
) -> DataFrame:
    """Decode records from the tables' topics, parsing each once with its own table's row schema.

    Adds the payload fields, where `before` and `after` hold the columns of all tables; the change's `id` and
    `lsn`; a `valid` flag; and `fault`, the rejection reason for invalid records other than tombstones. String
    fields in `before` and `source`, except the id, are decoded only when `lineage` is set. Supports both batch
    and streaming DataFrames.
    """
    parser, parse_sql = _build_envelope_parser(tables, server, lineage)
    topic_records = records.filter(
        col("topic").isin([table.topic(server) for table in tables])
    )
    return _unpack_and_validate(
        with_columns_once(topic_records, _envelope=parse_sql), parser
    )


def flatten_unchecked(records: DataFrame, table: SourceTable) -> DataFrame:
    """Add the after-image columns, `op` and `ts_ms` to each record of the table's topic, null if unparseable.

    Uses a plain projection, so it also works with continuous processing.
    """
    parser, parse_sql = _build_envelope_parser([table], SERVER_NAME, lineage=False)
    parsed = records.filter(col("topic") == table.topic()).withColumn(
        "_envelope", expr(parse_sql)
    )
    parsed_fields = expr("if(fault <=> 'malformed', NULL, struct(after.*, op, ts_ms))")
    return (
        _unpack_and_validate(parsed, parser)
        .withColumn("readable", parsed_fields)
        .select(*records.columns, "readable.*")
    )


def _build_envelope_parser(
    tables: Sequence[SourceTable], server: str, lineage: bool
) -> tuple[JsonObjectParser, str]:
    """Return the parser and SQL expression for the `_envelope` column, whose type is shared by all tables."""
    columns = {
        name: dtype for table in tables for name, dtype in table.wire_columns.items()
    }
    parser = JsonObjectParser("_envelope", _build_envelope_ddl(columns, lineage))
    when_clauses = (
        f"WHEN {sql_string_literal(table.topic(server))} "
        f"THEN {parser.parse(_VALUE_TEXT, _build_envelope_ddl(_mask_other_table_columns(table, columns), lineage))}"
        for table in tables
    )
    return parser, f"CASE topic {' '.join(when_clauses)} END"


def _unpack_and_validate(parsed: DataFrame, parser: JsonObjectParser) -> DataFrame:
    unpacked = parsed.withColumn("_payload", expr(f"{parser.value}.payload")).select(
        "*", "_payload.*"
    )
    row_id = expr(f"if(op = '{DELETE}', before.id, after.id)")
    format_error = expr(
        f"CASE WHEN NOT {parser.is_well_formed} THEN 'malformed' WHEN _payload IS NULL THEN 'no_payload' "
        f"WHEN NOT {parser.is_clean} THEN 'mistyped' END"
    )
    content_error = (
        when(expr(f"op IS NULL OR op NOT IN {OPERATIONS}"), "bad_op")
        .when(col("ts_ms").isNull() | ~is_valid_capture_time(col("ts_ms")), "no_time")
        .when(row_id.isNull(), "no_id")
    )
    validation_columns = {
        # Computed separately from `fault`, whose second parse would disable whole-stage codegen for a filter.
        "valid": expr(parser.is_clean) & content_error.isNull(),
        "fault": when(
            col("record_value").isNotNull(), coalesce(format_error, content_error)
        ),
    }
    return unpacked.withColumns(
        {"id": row_id, "lsn": col("source.lsn"), **validation_columns}
    ).drop("_envelope", "_payload")


def _mask_other_table_columns(table: SourceTable, columns: Columns) -> Columns:
    """Rename other tables' columns to unused placeholders, so they keep their positions but parse as null."""
    return {
        name if name in table.columns else f"(undeclared {name})": dtype
        for name, dtype in columns.items()
    }


def _get_columns_to_decode(columns: Columns, with_text: bool) -> Columns:
    """Return the columns to decode, omitting strings other than `id` unless `with_text` is set.

    Any JSON value parses as a string, so skipping unused string columns cannot hide a validation error.
    """
    return {
        name: dtype
        for name, dtype in columns.items()
        if with_text or dtype != "string" or name == "id"
    }


def _build_envelope_ddl(row_columns: Columns, lineage: bool) -> str:
    payload = {
        "before": struct_ddl(_get_columns_to_decode(row_columns, lineage)),
        "after": struct_ddl(row_columns),
        "source": struct_ddl(_get_columns_to_decode(SOURCE_FIELDS, lineage)),
        "op": "string",
        "ts_ms": "bigint",
        "transaction": struct_ddl(TRANSACTION_FIELDS),
    }
    return struct_ddl({"payload": struct_ddl(payload)})


def filter_valid_records(decoded: DataFrame) -> DataFrame:
    return decoded.filter("valid")


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Drop duplicate deliveries of each change. Partial aggregation reduces duplicates before the shuffle."""
    return changes.dropDuplicates(
        [name for name in CHANGE_DEDUP_KEY if name in changes.columns]
    )


def decode_distinct_changes(
    records: DataFrame, *columns: Column | str, tables: Sequence[SourceTable] = TABLES
) -> DataFrame:
    """Return valid, deduplicated changes with `topic`, `id`, `ts_ms`, `lsn`, `op` and the given columns."""
    valid_records = filter_valid_records(decode_records(records, tables))
    return deduplicate_changes(
        valid_records.select("topic", "id", *CHANGE_ORDER, "op", *columns)
    )


def change_columns(table: SourceTable) -> list[Column | str]:
    """Return the columns of a flattened change: `id`, the after image (null for deletes), `op`, `ts_ms` and `lsn`."""
    values = (
        when(col("op") != DELETE, col(f"after.{name}")).alias(name)
        for name in table.value_columns
    )
    return ["id", *values, "op", *CHANGE_ORDER]


def decode_table_changes(
    records: DataFrame, table: SourceTable, server: str = SERVER_NAME
) -> DataFrame:
    """Decode one table's valid records into flat rows, without deduplicating."""
    return filter_valid_records(decode_records(records, [table], server)).select(
        *change_columns(table)
    )


def capture_lag_millis() -> Column:
    """Return the milliseconds between a decoded change's commit and its capture."""
    return try_subtract("ts_ms", "source.ts_ms")


def decode_unwrapped(records: DataFrame, table: SourceTable) -> DataFrame:
    """Decode and deduplicate the table's records that were published without an envelope."""
    fields = {
        "payload": "string",
        "after": struct_ddl(table.wire_columns),
        "source": struct_ddl(_get_columns_to_decode(SOURCE_FIELDS, with_text=False)),
        "op": "string",
        "ts_ms": "bigint",
    }
    parser = JsonObjectParser("_bare", struct_ddl(fields))
    candidates = _filter_top_level_op(records.filter(col("topic") == table.topic()))
    parsed = with_columns_once(candidates, _bare=parser.parse(_VALUE_TEXT)).filter(
        parser.is_well_formed
    )
    unwrapped = parsed.withColumn("bare", expr(parser.value)).filter(
        "bare.op IS NOT NULL AND bare.payload IS NULL"
    )
    dedup_key = [name for name in RECORD_DEDUP_KEY if name != "topic"]
    flattened = unwrapped.selectExpr(
        *dedup_key,
        "bare.after.*",
        "bare.op",
        "bare.ts_ms",
        "bare.source.lsn",
        "bare.source.ts_ms AS commit_ms",
    )
    return flattened.dropDuplicates(dedup_key)


def wrap_bare_payloads(records: DataFrame) -> DataFrame:
    """Select records published as bare payloads and wrap them in an envelope so they can be applied."""
    unwrapped = _filter_top_level_op(records).filter(
        f"get_json_object({_VALUE_TEXT}, '$.payload') IS NULL"
    )
    return unwrapped.withColumn(
        "record_value",
        concat(lit(b'{"schema":null,"payload":'), "record_value", lit(b"}")),
    )


def _filter_top_level_op(records: DataFrame) -> DataFrame:
    """Keep records with a top-level `op`. Nearly all records are wrapped, and this cheap check skips their payloads."""
    return records.filter(f"get_json_object({_VALUE_TEXT}, '$.op') IS NOT NULL")


def row_image(table: SourceTable) -> Column:
    """Build an envelope's row image struct from the table's columns, with timestamps as epoch microseconds."""
    values = (
        epoch_micros(col(n)) if dtype == "timestamp_ntz" else col(n)
        for n, dtype in table.columns.items()
    )
    return struct(*(value.alias(name) for name, value in zip(table.columns, values)))


def restore_timestamps(df: DataFrame, table: SourceTable) -> DataFrame:
    """Convert the table's timestamp columns from epoch microseconds back to timestamps."""
    timestamp_columns = [
        name for name, dtype in table.columns.items() if dtype == "timestamp_ntz"
    ]
    return df.withColumns(
        {name: from_epoch_micros(col(name)) for name in timestamp_columns}
    )


def key_json() -> Column:
    """Serialize a captured change's record key as JSON."""
    return _wrap_payload(struct("id"))


def value_json(
    table: SourceTable, server: str = SERVER_NAME, brief: bool = False
) -> Column:
    """Serialize a captured change as a JSON envelope. With `brief`, omit fields that only hold defaults."""
    source = {
        "name": lit(server),
        "ts_ms": col("commit_ms"),
        "schema": lit(table.schema_name),
        "table": lit(table.name),
        "txId": col("tx_id"),
        "lsn": col("lsn"),
    }
    if not brief:
        source["snapshot"] = (col("op") == READ).cast("string")
        source = {
            name: source.get(name, lit(None).cast(dtype))
            for name, dtype in SOURCE_FIELDS.items()
        }
    is_delete = col("op") == DELETE
    payload = [
        when(is_delete, struct("id")).alias("before"),
        when(~is_delete, row_image(table)).alias("after"),
        struct(*(value.alias(name) for name, value in source.items())).alias("source"),
        col("op"),
        col("commit_ms").alias("ts_ms"),
    ]
    if not brief:
        payload.append(
            lit(None).cast(struct_ddl(TRANSACTION_FIELDS)).alias("transaction")
        )
    return _wrap_payload(struct(*payload))


def _wrap_payload(payload: Column) -> Column:
    return to_compact_json(
        struct(lit(None).cast("string").alias("schema"), payload.alias("payload"))
    )
