"""SQL access to the lake and related tables."""

from pyspark.sql import DataFrame, SparkSession

from lakeweir.functions.time import (
    EPOCH_SQL,
    MIN_TIMESTAMP_MICROS,
    MAX_TIMESTAMP_MICROS,
    MICROSECOND_SQL,
)
from lakeweir.jobs.lake import DATE_PARTS, LAKE_COLUMNS
from lakeweir.sources.catalog import create_schema, create_view, register_folder
from lakeweir.sources.datasets import (
    DATASET_COLUMNS,
    WAREHOUSE_DATASETS,
    dataset_path,
    read_dataset,
)
from lakeweir.sources.storage import Folder

LAKE_TABLE = "usuarios"


def write_lake_folder(df: DataFrame, location: str) -> None:
    """Write lake rows to a new folder as plain Parquet that any engine can read, partitioned by year, month and day."""
    df.select(*LAKE_COLUMNS).hint("rebalance", *DATE_PARTS).write.partitionBy(
        *DATE_PARTS
    ).parquet(location)


def publish_lake_folder(
    spark: SparkSession, schema: str, schema_location: str, folder: str
) -> str:
    """Register the output of `write_lake_folder` as `<schema>.usuarios`. Republishing discovers new partitions."""
    create_schema(spark, schema, schema_location)
    register_folder(spark, f"{schema}.{LAKE_TABLE}", LAKE_COLUMNS, folder, DATE_PARTS)
    return f"{schema}.{LAKE_TABLE}"


def register_dataset(
    spark: SparkSession, data_dir: str, dataset: str, name: str
) -> None:
    """Register a dataset in place as the external table `name`."""
    register_folder(
        spark,
        name,
        dict(read_dataset(spark, data_dir, dataset).dtypes),
        dataset_path(data_dir, dataset),
    )


def create_current_users_view(spark: SparkSession, name: str, lake_table: str) -> None:
    """Create a view of each user's latest row in the lake, excluding users whose latest row is a delete."""

    def to_timestamp_sql(column: str) -> str:
        in_valid_range = (
            f"latest.{column} BETWEEN {MIN_TIMESTAMP_MICROS} AND {MAX_TIMESTAMP_MICROS}"
        )
        return f"CASE WHEN {in_valid_range} THEN {EPOCH_SQL} + {MICROSECOND_SQL} * latest.{column} END AS {column}"

    statement = f"""
        SELECT id, latest.nome, latest.sobrenome, latest.idade, latest.telefone, latest.email,
               {to_timestamp_sql("created_at")},
               {to_timestamp_sql("updated_at")},
               CAST({EPOCH_SQL} + INTERVAL '1' SECOND * (latest.ts_ms DIV 1000) AS STRING) AS captured_at,
               stored_rows
        FROM (SELECT id, max_by(struct(*), struct(ts_ms, year, month, day)) AS latest, count(*) AS stored_rows
              FROM {lake_table}
              GROUP BY id)
        WHERE latest.op <> 'd'
    """
    create_view(spark, name, statement)


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a SQL statement with the datasets in `data_dir` registered as temp views alongside the catalog tables."""
    folder = Folder(spark, data_dir)
    for name in (*DATASET_COLUMNS, *WAREHOUSE_DATASETS):
        if folder.exists(f"{name}.parquet"):
            read_dataset(spark, data_dir, name).createOrReplaceTempView(name)
    return spark.sql(statement)
