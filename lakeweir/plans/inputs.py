"""Input readers and defaults shared by several queries."""

import itertools
import zlib
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeweir.operators.envelope import deduplicate_changes, decode_table_changes
from lakeweir.operators.sizing import estimate_bucket_count
from lakeweir.reports.users import build_user_versions
from lakeweir.session import new_scratch_path
from lakeweir.shop import USERS
from lakeweir.sources.catalog import create_schema
from lakeweir.sources.datasets import read_dataset
from lakeweir.sources.storage import Folder

# Time at which the source tables were extracted.
EXTRACT_TIME = datetime(2024, 3, 12)

# Bulk archiving of a whole topic needs much larger files than live streaming does.
BULK_FLUSH_SIZE = 100_000

WORKSPACE_COMMENT = "Scratch tables of a query on"


def estimate_dataset_buckets(spark: SparkSession, data_dir: str, name: str) -> int:
    """Estimate the bucket count for a table loaded from the dataset."""
    return estimate_bucket_count(read_dataset(spark, data_dir, name))


def read_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "topic_records")


def read_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_table_changes(read_topics(spark, data_dir), USERS)


def read_user_versions(
    spark: SparkSession, data_dir: str, distinct: bool = False
) -> DataFrame:
    """Read all user versions. Deduplication (`distinct`) costs a shuffle and is not needed to select the latest one."""
    changes = read_user_changes(spark, data_dir)
    return build_user_versions(
        read_dataset(spark, data_dir, "lake_usuarios"),
        deduplicate_changes(changes) if distinct else changes,
    )


def prepare_workspace(
    spark: SparkSession, data_dir: str, datasets: Sequence[str], *schemas: str
) -> tuple[str, str]:
    """Create any missing `schemas` and return their name suffix and parent scratch directory.

    Rerunning a query on the same data reuses both, so reruns add nothing to the catalog. If the data differs or a
    schema was created externally, the suffixes `_2`, `_3` and so on are tried in turn.
    """
    input_folder = Folder(spark, data_dir)
    file_stats = [
        (
            input_folder.size(f"{name}.parquet"),
            input_folder.modified_millis(f"{name}.parquet"),
        )
        for name in datasets
    ]
    comment = f"{WORKSPACE_COMMENT} {input_folder.location} {zlib.crc32(repr(file_stats).encode()):08x}"
    for suffix in itertools.chain(
        [""], (f"_{number}" for number in itertools.count(2))
    ):
        existing_names = filter(
            spark.catalog.databaseExists, (name + suffix for name in schemas)
        )
        existing_schemas = [spark.catalog.getDatabase(name) for name in existing_names]
        if all(
            schema.description == comment
            and Folder(spark, schema.locationUri).exists("")
            for schema in existing_schemas
        ):
            break
    location = (
        existing_schemas[0].locationUri.rpartition("/")[0]
        if existing_schemas
        else new_scratch_path(spark, schemas[0])
    )
    for name in schemas:
        create_schema(spark, name + suffix, f"{location}/{name}", comment)
    return suffix, location
