"""Schemas and readers for the input datasets, each stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lakeweir.shop import TABLES, USERS, Columns, ddl, struct_ddl
from lakeweir.sources.storage import Folder

RECORD_COLUMNS = {
    "record_key": "binary",
    "record_value": "binary",
    "topic": "string",
    "partition_no": "int",
    "record_offset": "bigint",
    "record_ts": "timestamp_ntz",
    "timestamp_type": "int",
}

# Offsets are reused after a reset, so the deduplication key includes the arrival timestamp.
RECORD_DEDUP_KEY = ("topic", "partition_no", "record_offset", "record_ts")

LOG_COLUMNS = {
    "lsn": "bigint",
    "tx_id": "bigint",
    "commit_ts": "timestamp_ntz",
    "schema_name": "string",
    "table_name": "string",
    "op": "string",
    "row_id": "string",
    **{
        f"new_{t.name}": struct_ddl({name: t.columns[name] for name in t.value_columns})
        for t in TABLES
    },
}

# CDC metadata columns that lake rows have in addition to their source table's columns.
CAPTURE_COLUMNS = {
    "op": "string",
    "ts_ms": "bigint",
    "ts_unix": "double",
    "year": "int",
    "month": "int",
    "day": "int",
}

FILE_COLUMNS = {
    "file_id": "bigint",
    "file_path": "string",
    "modified_at": "timestamp_ntz",
    "file_bytes": "binary",
}

DATASET_COLUMNS: dict[str, Columns] = {
    **{table.name: table.columns for table in TABLES},
    "topic_records": RECORD_COLUMNS,
    "wal_changes": LOG_COLUMNS,
    "lake_usuarios": USERS.wire_columns | CAPTURE_COLUMNS,
    "usuario_loads": {"line_id": "bigint", **dict.fromkeys(USERS.columns, "string")},
    "checkpoint_files": {
        "file_path": "string",
        "modified_at": "timestamp_ntz",
        "file_text": "string",
    },
    "doc_files": FILE_COLUMNS,
    "pdf_files": FILE_COLUMNS,
    "passages": {
        "passage_id": "bigint",
        "source_id": "bigint",
        "page_no": "int",
        "passage_text": "string",
        "embedding": "array<float>",
    },
    "questions": {
        "question_id": "bigint",
        "asked_at": "timestamp_ntz",
        "source_id": "bigint",
        "question_text": "string",
        "embedding": "array<float>",
    },
}

# Dimensionality of the embeddings in `passages` and `questions`.
EMBEDDING_DIMENSIONS = 64

# Warehouse tables stored alongside the lake. Their schemas are inferred from the files.
WAREHOUSE_DATASETS = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
)

# Maximum input bytes per cluster core in a micro-batch, so that a backlog is split into bounded batches.
BATCH_BYTES_PER_CORE = 1 << 30


def dataset_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or directory using the schema of dataset `name`, if one is declared."""
    reader = (
        spark.read.schema(ddl(DATASET_COLUMNS[name]))
        if name in DATASET_COLUMNS
        else spark.read
    )
    return reader.parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in `path`, using the schema of dataset `name`."""
    return stream_files(spark, path, ddl(DATASET_COLUMNS[name]), files_per_batch)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream a Parquet file or directory using the given DDL `schema`."""
    reader = spark.readStream.schema(schema).options(**options)
    # By default, Spark ignores files last modified more than a week before the newest file.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    source = Folder(spark, path)
    if source.is_file():
        # The file source accepts only directories and globs, so express a single file as a glob.
        parent, _, file_name = source.location.rpartition("/")
        path = f"{parent}/{{{file_name}}}"
    return reader.parquet(path)


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, dataset_path(data_dir, name), name)


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, dataset_path(data_dir, name), name)


def read_extracts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the extracts of the four source tables, keyed by table name."""
    return {table.name: read_dataset(spark, data_dir, table.name) for table in TABLES}
