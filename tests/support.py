"""Helpers for building inputs and comparing results."""

import io
import json
import math
import random
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from lakeweir.plans.sql import load_expected_result_sql
from lakeweir.shop import USERS, ddl
from lakeweir.sources.datasets import DATASET_COLUMNS

# Disable broadcast joins and partition coalescing so small inputs exercise the same code paths as large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}

FEBRUARY_9_MS = 1_707_436_800_000
DAY_MS = 86_400_000


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns or "*"))),
        key=repr,
    )


def read_rows(data_dir, dataset):
    return pq.read_table(f"{data_dir}/{dataset}.parquet").to_pylist()


def make_dataset_df(spark, dataset, rows):
    """Build a DataFrame with the dataset's schema from dicts. Missing columns are null."""
    columns = DATASET_COLUMNS[dataset]
    return spark.createDataFrame(
        [tuple(row.get(name) for name in columns) for row in rows], ddl(columns)
    )


def make_payload(row_id, op="u", ts_ms=FEBRUARY_9_MS, lsn=1, **values):
    image = {"id": row_id, **values}
    before, after = (image, None) if op == "d" else (None, image)
    return {
        "before": before,
        "after": after,
        "source": {"lsn": lsn, "ts_ms": ts_ms},
        "op": op,
        "ts_ms": ts_ms,
    }


def make_envelope(*args, **kwargs):
    return json.dumps(
        {"schema": None, "payload": make_payload(*args, **kwargs)}
    ).encode()


def make_records(values, topic=USERS.topic(), first_offset=0):
    """Wrap values as records in a single topic partition, with timestamps one second apart."""
    return [
        {
            "record_value": value,
            "topic": topic,
            "partition_no": 0,
            "record_offset": offset,
            "record_ts": datetime(2024, 3, 1) + timedelta(seconds=offset),
            "timestamp_type": 0,
        }
        for offset, value in enumerate(values, first_offset)
    ]


def split_into_random_batches(data_dir, dataset, num_batches, seed=5):
    """Shuffle a dataset's rows and split them into `num_batches` Arrow tables."""
    table = pq.read_table(f"{data_dir}/{dataset}.parquet")
    indices = random.Random(seed).sample(range(len(table)), len(table))
    return [table.take(indices[i::num_batches]) for i in range(num_batches)]


def run_duckdb(data_dir, statement):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return pa.table(connection.sql(statement))


@cache
def expected_result(data_dir, query):
    return run_duckdb(data_dir, load_expected_result_sql()[query])


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match, ignoring row order and comparing floats with a tolerance."""

    def sort_key(row):
        return repr([value for value in row.values() if not isinstance(value, float)])

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-13, abs_tol=1e-9)
        return left == right

    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)} are not {list(expected_row)}"
        assert all(
            map(values_match, row.values(), expected_row.values())
        ), f"\n     got {row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df, data_dir, query):
    expected = expected_result(data_dir, query)
    assert_same_rows(
        collect_rows(df.select(*expected.column_names)), expected.to_pylist()
    )


def write_datasets(folder, **tables):
    """Write each Arrow table to `folder` as a Parquet file and return the folder path."""
    Path(folder).mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def read_rows_on_disk(folder):
    """Count the rows in all Parquet files under `folder`, including obsolete files."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
    )


def list_catalog_tables(spark):
    schemas = [schema.name for schema in spark.catalog.listDatabases()]
    return {
        schema: collect_tuples(
            spark.sql(f"SHOW TABLES IN {schema}").filter("NOT isTemporary")
        )
        for schema in schemas
    }


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan, including adaptive query execution changes."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return plan.getvalue()
