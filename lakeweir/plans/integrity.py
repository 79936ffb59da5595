"""Data integrity queries on the source tables: loads, inserts, cascading deletes and constraint checks."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeweir.jobs.source_tables import (
    bootstrap,
    erase_users,
    insert_users,
    open_rejected_lines,
    open_users,
    seed_users,
)
from lakeweir.operators import constraints
from lakeweir.plans.inputs import (
    WORKSPACE_COMMENT,
    estimate_dataset_buckets,
    read_user_versions,
    prepare_workspace,
)
from lakeweir.reports.users import find_deleted_users, reconcile
from lakeweir.session import materialize, new_scratch_path
from lakeweir.shop import PAYMENT_STATUSES, TABLES, USERS
from lakeweir.sources.datasets import read_dataset, read_extracts


def bootstrap_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the shop's schemas and tables, load the extracts, and count the loaded and rejected rows.

    Idempotent. Raises ValueError if a schema with one of those names was created externally.
    """
    schemas = list(dict.fromkeys(table.schema_name for table in TABLES))
    for name in filter(spark.catalog.databaseExists, schemas):
        if not (spark.catalog.getDatabase(name).description or "").startswith(
            WORKSPACE_COMMENT
        ):
            raise ValueError(
                f"The schema {name} exists already; the bootstrap command loads into it"
            )
    suffix, location = prepare_workspace(
        spark, data_dir, [table.name for table in TABLES], *schemas
    )
    return bootstrap(spark, read_extracts(spark, data_dir), location, suffix)


def insert_staged_users(
    spark: SparkSession, data_dir: str, load_time: datetime = datetime(2024, 3, 12, 6)
) -> DataFrame:
    """Insert the staged rows that pass validation and return the users table."""
    scratch_dir = new_scratch_path(spark, "user-load")
    users = open_users(
        spark,
        f"{scratch_dir}/usuario",
        estimate_dataset_buckets(spark, data_dir, "usuario"),
    )
    seed_users(users, read_dataset(spark, data_dir, "usuario"))
    staged_users = read_dataset(spark, data_dir, "usuario_loads")
    insert_users(
        users,
        open_rejected_lines(spark, f"{scratch_dir}/refused"),
        staged_users,
        load_time,
    )
    return users.read().select(
        *USERS.columns, col("line_id").isNotNull().alias("inserted")
    )


def cascade_user_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four tables without the deleted users' data, and list the rows that were erased."""
    deleted_users = materialize(
        find_deleted_users(read_user_versions(spark, data_dir)), "deleted-users"
    )
    return erase_users(
        read_extracts(spark, data_dir),
        deleted_users,
        new_scratch_path(spark, "erasure"),
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate ids across the existing and staged users combined."""
    users, staged_users = (
        read_dataset(spark, data_dir, name) for name in ("usuario", "usuario_loads")
    )
    return constraints.find_primary_key_violations(users, staged_users)


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that are too long or cannot be cast to their column's type."""
    return constraints.find_type_violations(
        read_dataset(spark, data_dir, "usuario_loads"), USERS
    )


def check_payment_status(
    spark: SparkSession, data_dir: str, allowed: Sequence[str] = PAYMENT_STATUSES
) -> DataFrame:
    """Find payments whose status is not in `allowed`."""
    return constraints.find_domain_violations(
        read_dataset(spark, data_dir, "pagamento"), "status", allowed
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses, purchases and payments whose parent row is missing."""
    return constraints.find_foreign_key_violations(read_extracts(spark, data_dir))


def reconcile_replica_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each user's replicated state matches the source table, and where it differs."""
    return reconcile(
        read_user_versions(spark, data_dir), read_dataset(spark, data_dir, "usuario")
    )
