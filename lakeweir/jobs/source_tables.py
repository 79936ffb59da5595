"""The shop's source tables: load them with constraint checks, insert staged users and cascade user deletes."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    lit,
    when,
)

from lakeweir.functions.time import timestamp_literal
from lakeweir.operators.constraints import (
    cast_staged_value,
    is_too_long,
    get_type_error,
)
from lakeweir.operators.joins import skew_aware_join, prefilter_by_keys, union_all
from lakeweir.operators.merge import append_unseen
from lakeweir.session import cached, materialize, side_by_side
from lakeweir.shop import TABLES, USERS, ForeignKey, SourceTable
from lakeweir.sources.catalog import create_schema, insert_missing, register_folder
from lakeweir.sources.datasets import DATASET_COLUMNS
from lakeweir.sources.layout import Layout
from lakeweir.sources.table import LakeTable


def bootstrap(
    spark: SparkSession,
    extracts: Mapping[str, DataFrame],
    location: str,
    schema_suffix: str = "",
) -> DataFrame:
    """Create any missing schemas and tables and load the extracts, parent tables first.

    Rows that violate a constraint are written to `<table>_refused` with their `outcome`. Existing rows
    are skipped, so the load is idempotent. Returns stored row counts by table and outcome.
    """
    loaded_ids, outcomes = {}, []
    for table in TABLES:
        schema = table.schema_name + schema_suffix
        name = f"{schema}.{table.name}"
        folder = f"{location}/{table.schema_name}/{table.name}"
        create_schema(spark, schema, f"{location}/{table.schema_name}")
        register_folder(spark, name, table.columns, folder)
        register_folder(
            spark,
            f"{name}_refused",
            {**table.columns, "outcome": "string"},
            f"{folder}_refused",
        )

        with cached(
            _with_load_outcome(extracts[table.name], table, loaded_ids)
        ) as checked_df, side_by_side(spark) as submit:
            submit(
                insert_missing, checked_df.filter("outcome = 'loaded'"), name, ["id"]
            )
            submit(
                insert_missing,
                checked_df.filter("outcome <> 'loaded'"),
                f"{name}_refused",
                ["id"],
            )

        loaded_ids[table.name] = spark.table(name).select("id")
        outcome_df = spark.table(name).select(lit("loaded").alias("outcome"))
        outcome_df = outcome_df.unionByName(
            spark.table(f"{name}_refused").select("outcome")
        )
        outcomes.append(
            outcome_df.select(lit(table.name).alias("table_name"), "outcome")
        )
    return (
        union_all(outcomes)
        .groupBy("table_name", "outcome")
        .agg(count("*").alias("row_count"))
    )


def _with_load_outcome(
    df: DataFrame, table: SourceTable, loaded_ids: Mapping[str, DataFrame]
) -> DataFrame:
    length_violations = [
        is_too_long(col(name))
        for name, dtype in table.columns.items()
        if dtype == "string"
    ]
    outcome = when(array_contains(array(*length_violations), True), "too_long")
    for name, allowed in table.allowed_values.items():
        outcome = outcome.when(~col(name).isin(*allowed), f"bad_{name}")
    if fk := table.foreign_key:
        parent_ids = loaded_ids[fk.parent].select(
            col("id").alias(fk.column), lit(True).alias("has_parent")
        )
        df = skew_aware_join(df, parent_ids, [fk.column], "left", spread_by=["id"])
        outcome = outcome.when(
            col(fk.column).isNotNull() & col("has_parent").isNull(), "orphan"
        )
    return df.select(*table.columns, outcome.otherwise("loaded").alias("outcome"))


def open_users(spark: SparkSession, location: str, buckets: int = 1) -> LakeTable:
    """Open the users table. `line_id` identifies the staged line that a user was loaded from, if any."""
    return LakeTable(
        spark,
        location,
        Layout({**USERS.columns, "line_id": "bigint"}, key=("id",), buckets=buckets),
    )


def seed_users(users: LakeTable, extract: DataFrame) -> None:
    """Load the extract, unless the table is already initialised."""
    if not users.version.number:
        users.append(extract.withColumn("line_id", lit(None)))


def open_rejected_lines(spark: SparkSession, location: str) -> LakeTable:
    """Open the table of rejected staged lines, each stored unchanged with its rejection `reason`."""
    columns = {**DATASET_COLUMNS["usuario_loads"], "reason": "string"}
    return LakeTable(spark, location, Layout(columns, key=("line_id",)))


def insert_users(
    users: LakeTable,
    rejects: LakeTable,
    staged_df: DataFrame,
    load_time: datetime | None = None,
) -> None:
    """Insert the first valid staged line for each new id, and write invalid or duplicate lines to `rejects`.

    Missing timestamps are set to `load_time`, which defaults to now. Reloading the same lines is idempotent.
    """
    errors = (
        concat(lit(f"{name}_"), get_type_error(col(name), dtype))
        for name, dtype in USERS.columns.items()
    )
    checked_df = staged_df.withColumn(
        "reason", coalesce(when(col("id").isNull(), "null_key"), *errors)
    )
    first_lines = (
        checked_df.filter(col("reason").isNull())
        .groupBy("id")
        .agg(F.min("line_id").alias("first_line"))
    )
    existing_df = prefilter_by_keys(users.read(), staged_df, ["id"]).selectExpr(
        "id", "true AS is_stored", "line_id AS stored_line"
    )
    lines = skew_aware_join(
        checked_df,
        first_lines.join(existing_df, "id", "left"),
        ["id"],
        "left",
        spread_by=["line_id"],
    )
    is_duplicate = col("line_id") > col("first_line")
    key_error = when(col("is_stored"), "existing_key").when(
        is_duplicate, "duplicate_key"
    )
    pending_df = lines.filter(~col("line_id").eqNullSafe(col("stored_line")))

    load_ts = timestamp_literal(load_time or datetime.now(UTC))
    typed_columns = {
        name: cast_staged_value(col(name), dtype)
        for name, dtype in USERS.columns.items()
    }
    typed_columns |= {
        name: coalesce(typed_columns[name], load_ts)
        for name in ("created_at", "updated_at")
    }
    with cached(
        pending_df.select(
            *staged_df.columns, coalesce("reason", key_error).alias("reason")
        )
    ) as classified_df:
        append_unseen(rejects, classified_df.filter(col("reason").isNotNull()))
        users.append(
            classified_df.filter(col("reason").isNull()).withColumns(typed_columns)
        )


def erase_users(
    extracts: Mapping[str, DataFrame], user_deletes: DataFrame, location: str
) -> DataFrame:
    """Cascade user deletes (`id`, `ts_ms`) through the foreign keys and return the erased rows.

    The cleaned tables are written to `<location>/<table>`. For each erased row, `<location>/erased/<table>` records
    only its id and the user delete that triggered the erasure.
    """
    deletes_by_table = {
        USERS.name: user_deletes.selectExpr(
            "id", "id AS user_id", "ts_ms AS deleted_ms"
        )
    }
    report_dfs = []
    with side_by_side(user_deletes.sparkSession) as submit:
        for table in TABLES:
            df, fk = extracts[table.name], table.foreign_key or ForeignKey(
                "id", table.name
            )
            child_keys = df.select("id", col(fk.column).alias("owner"))
            parent_deletes = deletes_by_table[fk.parent].withColumnRenamed(
                "id", "owner"
            )
            to_erase_df = skew_aware_join(
                child_keys, parent_deletes, ["owner"], "inner", spread_by=["id"]
            ).drop("owner")
            erased_df = materialize(
                to_erase_df, "erased", f"{location}/erased/{table.name}"
            )
            submit(
                df.join(erased_df, "id", "left_anti").write.parquet,
                f"{location}/{table.name}",
            )
            # Keep the original user deletes so they cascade even when the user is missing from the users table.
            deletes_by_table.setdefault(table.name, erased_df)
            report_dfs.append(
                erased_df.select(lit(table.name).alias("table_name"), "*")
            )
    return union_all(report_dfs)
