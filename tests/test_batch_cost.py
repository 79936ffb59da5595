"""Test that a small micro-batch writes no extra rows when the table is ten times larger. All data is synthetic."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeweir.jobs.lake import DAILY_KEY, GLOBAL_KEY, open_lake
from lakeweir.jobs.quarantine import open_rejects
from lakeweir.jobs.replication import replicate_users
from lakeweir.plans.inputs import EXTRACT_TIME
from lakeweir.retrieval.index import DocumentIndex
from lakeweir.shop import PURCHASES, USERS
from lakeweir.sources.datasets import read_dataset, stream_dataset
from lakeweir.streaming.activity import EditSessions
from lakeweir.streaming.address_view import AddressView
from lakeweir.streaming.ingest import ingest_users, mirror_tables, open_mirrors
from lakeweir.streaming.purchases import PurchaseTotals
from lakeweir.streaming.recovery import ingest_counted_users, open_counted_users
from lakeweir.streaming.retrieval import refresh_index
from lakeweir.streaming.runner import Schedule
from tests.support import make_envelope, make_records, read_rows_on_disk

BATCH_SIZE = 116
TABLE_SIZES = (300, 3000)


def generate_rows(dataset, num_keys, version):
    """Generate rows for the first `num_keys` keys at the given version."""
    keys = list(map(str, range(num_keys)))
    if dataset == "topic_records":
        values = [
            make_envelope(key, lsn=version, nome=f"name {key}", valor=str(version))
            for key in keys
        ]
        return make_records(values, USERS.topic()) + make_records(
            values, PURCHASES.topic()
        )
    change = {
        "tx_id": 1,
        "commit_ts": EXTRACT_TIME,
        "schema_name": "usuario",
        "table_name": "usuario",
        "op": "u",
    }
    upload = {"modified_at": datetime(2024, 1, version), "file_bytes": b"text"}
    numbered_keys = enumerate(keys, version * 10_000)
    return [
        {
            **change,
            **upload,
            **dict.fromkeys(["id", "usuario_id", "row_id", "file_path"], key),
            "lsn": n,
            "file_id": n,
        }
        for n, key in numbered_keys
    ]


def make_lake_stream_starter(key):
    return lambda spark, data, out, schedule: ingest_users(
        stream_dataset(spark, data, "topic_records"),
        open_lake(spark, out, key),
        open_rejects(spark, f"{out}/bad"),
        schedule,
    )


def mirrors(spark, data, out, schedule):
    stream = stream_dataset(spark, data, "topic_records")
    return mirror_tables(
        stream, open_mirrors(spark, out), open_rejects(spark, f"{out}/bad"), schedule
    )


def counted_users(spark, data, out, schedule):
    return ingest_counted_users(
        stream_dataset(spark, data, "topic_records"),
        open_counted_users(spark, out),
        schedule,
    )


def make_summary_stream_starter(job_class):
    return lambda spark, data, out, schedule: job_class(spark, out).start(
        stream_dataset(spark, data, "topic_records"), schedule
    )


def address_view(spark, data, out, schedule):
    view = AddressView(spark, out, EXTRACT_TIME)
    view.seed(
        read_dataset(spark, data, "usuario"), read_dataset(spark, data, "endereco")
    )
    return view.start(stream_dataset(spark, data, "wal_changes"), schedule)


def document_index(spark, data, out, schedule):
    return refresh_index(
        stream_dataset(spark, data, "doc_files"), DocumentIndex(spark, out), schedule
    )


def whole_flow(spark, data, out, _):
    users_df = read_dataset(spark, data, "usuario")
    wal_df = read_dataset(spark, data, "wal_changes")
    replicate_users(users_df, wal_df, EXTRACT_TIME, out, Path(out).parent.name)


STREAMS = {
    "daily_lake": ("topic_records", make_lake_stream_starter(DAILY_KEY)),
    "current_users": ("topic_records", make_lake_stream_starter(GLOBAL_KEY)),
    "counted_users": ("topic_records", counted_users),
    "mirrors": ("topic_records", mirrors),
    "purchase_totals": ("topic_records", make_summary_stream_starter(PurchaseTotals)),
    "edit_sessions": ("topic_records", make_summary_stream_starter(EditSessions)),
    "address_view": ("wal_changes", address_view),
    "document_index": ("doc_files", document_index),
    "whole_flow": ("wal_changes", whole_flow),
}


@pytest.fixture(scope="module")
def rows_written(spark, small_dir, tmp_path_factory):
    """Return row count futures keyed by (stream, table size). Small jobs are mostly idle, so four run concurrently."""

    def measure_rows_written(name, table_size, folder):
        dataset, start_stream = STREAMS[name]

        def write_input_batch(dataset, num_keys, version):
            schema = pq.read_schema(f"{small_dir}/{dataset}.parquet")
            target = folder / f"{dataset}.parquet"
            target.mkdir(exist_ok=True)
            pq.write_table(
                pa.Table.from_pylist(generate_rows(dataset, num_keys, version), schema),
                target / f"{version}.parquet",
            )

        write_input_batch("usuario", table_size, 1)
        write_input_batch("endereco", table_size, 1)
        row_counts = []
        for version, num_keys in enumerate((table_size, BATCH_SIZE), 1):
            write_input_batch(dataset, num_keys, version)
            if query := start_stream(
                spark,
                str(folder),
                str(folder / "out"),
                Schedule(str(folder / "run"), until_caught_up=True),
            ):
                query.awaitTermination()
            row_counts.append(read_rows_on_disk(folder / "out"))
        return row_counts[1] - row_counts[0]

    with ThreadPoolExecutor(4) as pool:
        cases = [(name, size) for name in STREAMS for size in TABLE_SIZES]
        return {
            case: pool.submit(
                measure_rows_written, *case, tmp_path_factory.mktemp(case[0])
            )
            for case in cases
        }


@pytest.mark.parametrize("name", STREAMS)
def test_rows_written_per_batch_are_independent_of_table_size(rows_written, name):
    small_table_writes, large_table_writes = (
        rows_written[name, size].result() for size in TABLE_SIZES
    )
    assert BATCH_SIZE <= large_table_writes == small_table_writes <= 5 * BATCH_SIZE
