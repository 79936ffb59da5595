"""Tests for batch job outputs and idempotency."""

import json
import shutil
import time
from collections import Counter
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from lakeweir.jobs import source_tables, sql_access
from lakeweir.jobs.capture import CaptureSettings, capture, open_topics
from lakeweir.jobs.replication import follow_users, replicate_users
from lakeweir.operators.envelope import (
    SOURCE_FIELDS,
    decode_records,
    restore_timestamps,
)
from lakeweir.plans import get_named_queries
from lakeweir.plans.capture import capture_users_to_topic
from lakeweir.plans.inputs import EXTRACT_TIME
from lakeweir.shop import PAYMENTS, TABLES, USERS
from lakeweir.sources.datasets import read_dataset, read_extracts, stream_parquet
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_catalog_tables,
    split_into_random_batches,
    make_dataset_df,
    collect_rows,
    run_duckdb,
    collect_tuples,
)

PUBLISHED_USERS_SQL = """
    SELECT * REPLACE (epoch_us(created_at) AS created_at, epoch_us(updated_at) AS updated_at)
    FROM (SELECT id, 'r' AS op, 0 AS lsn, 1710201600000 AS commit_ms, * EXCLUDE (id) FROM usuario
          UNION
          SELECT row_id, op, lsn, epoch_us(commit_ts) // 1000, unnest(CASE WHEN op <> 'd' THEN new_usuario END)
          FROM wal_changes
          WHERE schema_name = 'usuario' AND table_name = 'usuario' AND commit_ts >= '2024-03-12')
"""


def assert_valid_topic_log(records, late_lsns=()):
    """Assert that offsets are contiguous and each key's changes are in one partition, ordered by delivery, then LSN."""
    next_offsets, last_seen = Counter(), {}
    for record in sorted(records, key=lambda record: record["record_offset"]):
        partition = (record["topic"], record["partition_no"])
        row_key = (record["topic"], record["id"])
        assert record["record_offset"] == next_offsets[partition]
        position = (record["lsn"] in late_lsns, record["lsn"])
        previous_partition, previous_position = last_seen.get(row_key, (partition, ()))
        assert previous_partition == partition and previous_position < position
        next_offsets[partition] += 1
        last_seen[row_key] = partition, position


def test_capture_publishes_snapshot_then_wal_changes(
    spark, cluster_like, awkward_dir, tmp_path
):
    for name in ("usuario", "wal_changes"):
        shutil.copy(f"{awkward_dir}/{name}.parquet", tmp_path)
    published = collect_rows(capture_users_to_topic(spark, str(tmp_path)))
    expected = run_duckdb(awkward_dir, PUBLISHED_USERS_SQL)
    assert_same_rows(
        [{name: row[name] for name in expected.column_names} for row in published],
        expected.to_pylist(),
    )
    assert_valid_topic_log(published)


def test_capture_resumes_with_late_rows_without_duplicates(spark, data_dir, tmp_path):
    extracts = read_extracts(spark, data_dir)
    wal_df = read_dataset(spark, data_dir, "wal_changes")
    for run, available_wal_df in enumerate(
        (wal_df.filter("pmod(hash(lsn), 2) = 0"), wal_df, wal_df)
    ):
        # Rerunning with a later snapshot time must not skip the intervening changes.
        settings = CaptureSettings(
            EXTRACT_TIME + timedelta(days=5 * run), (USERS, PAYMENTS), server="shop"
        )
        capture(open_topics(spark, str(tmp_path)), extracts, available_wal_df, settings)

    published = collect_rows(
        decode_records(open_topics(spark, str(tmp_path)).read(), server="shop")
    )
    users = [
        record for record in published if record["topic"] == "shop.usuario.usuario"
    ]
    assert {record["topic"] for record in published} == {
        "shop.usuario.usuario",
        "shop.compras.pagamento",
    }
    assert len(users) == len(run_duckdb(data_dir, PUBLISHED_USERS_SQL))
    late_lsns = {
        lsn for (lsn,) in collect_tuples(wal_df.filter("pmod(hash(lsn), 2) = 1"), "lsn")
    }
    assert_valid_topic_log(published, late_lsns)
    ids_per_partition = Counter(
        {record["id"]: record["partition_no"] for record in users}.values()
    )
    assert all(
        ids_per_partition[partition] >= ids_per_partition.total() / 5
        for partition in range(3)
    )
    for record in published:
        assert record["valid"]
        assert json.loads(record["record_key"]) == {
            "schema": None,
            "payload": {"id": record["id"]},
        }
        assert list(json.loads(record["record_value"])["payload"]["source"]) == list(
            SOURCE_FIELDS
        )


def test_replication_resumes_with_new_wal_changes(spark, awkward_dir, tmp_path):
    users_df, wal_df = (
        read_dataset(spark, awkward_dir, name) for name in ("usuario", "wal_changes")
    )
    for available_wal_df in (wal_df.filter("lsn < 1050000000000000"), wal_df):
        table_name = replicate_users(
            users_df,
            available_wal_df,
            EXTRACT_TIME,
            str(tmp_path),
            "resumed",
            buckets=2,
        )
    assert_matches_sql(
        restore_timestamps(spark.table(table_name), USERS),
        awkward_dir,
        "replicate_users_end_to_end",
    )


def test_continuous_replication_exposes_new_wal_files_in_sql(
    spark, small_dir, tmp_path
):
    (tmp_path / "log").mkdir()
    users_df = read_dataset(spark, small_dir, "usuario")
    wal_stream = stream_parquet(spark, str(tmp_path / "log"), "wal_changes")
    queries = follow_users(
        users_df,
        wal_stream,
        EXTRACT_TIME,
        str(tmp_path / "replica"),
        "standing",
        trigger_seconds=0.1,
    )
    try:
        for batch_number, batch in enumerate(
            split_into_random_batches(small_dir, "wal_changes", 2)
        ):
            pq.write_table(batch, tmp_path / "upload")
            (tmp_path / "upload").rename(tmp_path / "log" / f"{batch_number}.parquet")
            for query in queries:
                time.sleep(0.3)
                query.processAllAvailable()
        assert_matches_sql(
            restore_timestamps(spark.table("standing.usuarios"), USERS),
            small_dir,
            "replicate_users_end_to_end",
        )
    finally:
        for query in queries:
            query.stop()


@pytest.mark.parametrize(
    "query",
    [
        "bootstrap_source_tables",
        "publish_lake_catalog",
        "sql_current_users",
        "sql_benchmark_revenue",
        "replicate_users_end_to_end",
    ],
)
def test_rerun_leaves_catalog_unchanged(spark, small_dir, query):
    get_named_queries()[query](spark, small_dir)
    tables_before = list_catalog_tables(spark)
    assert_matches_sql(get_named_queries()[query](spark, small_dir), small_dir, query)
    assert list_catalog_tables(spark) == tables_before


def test_bootstrap_is_idempotent(spark, awkward_dir, tmp_path):
    extracts = read_extracts(spark, awkward_dir)
    first, second = (
        collect_tuples(
            source_tables.bootstrap(spark, extracts, str(tmp_path), "_again")
        )
        for _ in range(2)
    )
    assert first == second
    assert dict(spark.table("compras_again.pagamento").dtypes) == PAYMENTS.columns
    rejected_df = spark.table("compras_again.pagamento_refused")
    assert ("of a refused purchase", "orphan") in collect_tuples(
        rejected_df, "id", "outcome"
    )
    with pytest.raises(ValueError, match="exists already"):
        source_tables.bootstrap(spark, extracts, str(tmp_path / "elsewhere"), "_again")


def test_staged_rows_are_inserted_once_or_rejected_with_reason(spark, tmp_path):
    users = source_tables.open_users(spark, str(tmp_path / "users"))
    rejects = source_tables.open_rejected_lines(spark, str(tmp_path / "refused"))
    rows = [
        {"id": "a", "idade": "old"},
        {"id": "a"},
        {"id": "a"},
        {"id": None},
        {"id": ""},
        {"id": ""},
    ]
    staged_df = make_dataset_df(
        spark,
        "usuario_loads",
        [{**row, "line_id": line_id} for line_id, row in enumerate(rows)],
    )
    source_tables.insert_users(users, rejects, staged_df.filter("line_id < 5"))
    source_tables.insert_users(users, rejects, staged_df)

    assert collect_tuples(users.read(), "id", "line_id") == [("", 4), ("a", 1)]
    assert collect_tuples(rejects.read(), "line_id", "reason") == [
        (0, "idade_not_integer"),
        (2, "duplicate_key"),
        (3, "null_key"),
        (5, "existing_key"),
    ]
    (load_time,) = {
        ts
        for timestamps in collect_tuples(users.read(), "created_at", "updated_at")
        for ts in timestamps
    }
    assert abs(datetime.now(UTC) - load_time.replace(tzinfo=UTC)) < timedelta(
        minutes=10
    )


def test_user_erasure_leaves_other_rows_unchanged(spark, awkward_dir, tmp_path):
    extracts = read_extracts(spark, awkward_dir)
    deleted_df = spark.createDataFrame(
        [("tie", 1), ("hot", 2)], "id string, ts_ms bigint"
    )
    erased_keys = set(
        collect_tuples(
            source_tables.erase_users(extracts, deleted_df, str(tmp_path)),
            "table_name",
            "id",
        )
    )

    assert {name for name, _ in erased_keys} == {table.name for table in TABLES}
    for table in TABLES:
        cleaned_df = spark.read.parquet(str(tmp_path / table.name))
        expected = [
            row
            for row in collect_rows(extracts[table.name])
            if (table.name, row["id"]) not in erased_keys
        ]
        assert_same_rows(collect_rows(cleaned_df), expected)
        assert spark.read.parquet(str(tmp_path / "erased" / table.name)).columns == [
            "id",
            "user_id",
            "deleted_ms",
        ]


def test_published_lake_table_supports_inserts_and_new_partitions(
    spark, data_dir, tmp_path
):
    users_df = read_dataset(spark, data_dir, "lake_usuarios")
    table_dir = str(tmp_path / "usuarios")
    sql_access.write_lake_folder(users_df.filter("month = 12"), table_dir)
    table_name = sql_access.publish_lake_folder(
        spark, "growing", str(tmp_path), table_dir
    )
    users_df.filter("month = 1").write.insertInto(table_name)
    users_df.filter("month = 2").write.mode("append").partitionBy(
        "year", "month", "day"
    ).parquet(table_dir)
    assert spark.table(table_name).filter(col("month") == 2).isEmpty()

    sql_access.publish_lake_folder(spark, "growing", str(tmp_path), table_dir)
    assert collect_tuples(spark.table(table_name)) == collect_tuples(users_df)
