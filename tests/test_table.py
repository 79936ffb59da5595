"""Tests for lake tables and their merge operations."""

import json
import random
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, raise_error

from lakeweir.jobs import lake as jobs
from lakeweir.jobs.upkeep import (
    compact_files,
    find_obsolete_folders,
    expire_replaced_folders,
)
from lakeweir.operators.capture import get_changes_since
from lakeweir.operators.envelope import decode_table_changes
from lakeweir.operators.merge import (
    append_unseen,
    bulk_upsert,
    merge_partial_aggregates,
    replace_keys,
    upsert,
)
from lakeweir.shop import USERS
from lakeweir.sources.catalog import create_schema
from lakeweir.sources.datasets import read_dataset
from lakeweir.sources.layout import Layout
from lakeweir.sources.storage import Folder
from lakeweir.sources.table import BatchId, LakeTable
from tests.support import (
    DAY_MS,
    FEBRUARY_9_MS,
    make_envelope,
    make_dataset_df,
    make_records,
    read_rows_on_disk,
    collect_tuples,
)

COLUMNS = {"id": "string", "seq": "bigint", "zone": "string"}


@pytest.fixture
def table(spark, tmp_path):
    return LakeTable(
        spark,
        str(tmp_path / "a table"),
        Layout(COLUMNS, ("id",), ("seq",), ("zone",), buckets=3),
    )


def rows(spark, *values):
    return spark.createDataFrame(list(values), "id string, seq bigint, zone string")


def make_user_changes(spark, *envelopes):
    return decode_table_changes(
        make_dataset_df(spark, "topic_records", make_records(envelopes)), USERS
    )


def test_upsert_keeps_latest_row_per_key_regardless_of_batching(spark, table):
    rng = random.Random(3)
    zones = ["north", "a/b=c%", "é ?"]
    changes = [
        (str(rng.randrange(12)), seq, rng.choice(zones))
        for seq in rng.sample(range(60), 60)
    ]
    changes.append(("only null", None, "north"))
    for start in (0, 40, 20, 30):
        upsert(table, rows(spark, *changes[start : start + 21]))

    latest_by_key = {
        row[0]: row for row in sorted(changes, key=lambda row: row[1] or -1)
    }
    assert collect_tuples(LakeTable(spark, table.location).read()) == sorted(
        latest_by_key.values(), key=repr
    )


def test_bulk_upsert_commits_atomically_and_skips_unaffected_partitions(spark, table):
    upsert(table, rows(spark, ("a", 1, "north"), ("b", 1, "north"), ("c", 1, "south")))
    initial_version = table.version
    batch_df = rows(
        spark,
        ("a", 2, "south"),
        ("a", 2, "south"),
        ("c", 0, "too old"),
        ("d", 1, "east"),
    )
    with pytest.raises(InterruptedError), bulk_upsert(table, batch_df):
        raise InterruptedError
    assert table.version == initial_version

    with bulk_upsert(table, batch_df) as upserted_df:
        assert collect_tuples(upserted_df, "id", "replaced.zone") == [
            ("a", "north"),
            ("d", None),
        ]
    assert collect_tuples(table.read()) == [
        ("a", 2, "south"),
        ("b", 1, "north"),
        ("c", 1, "south"),
        ("d", 1, "east"),
    ]
    assert (
        table.version.number == initial_version.number + 1 and not table.version.patches
    )
    assert [
        Path(folder).name
        for folder in initial_version.folders
        if folder in table.version.folders
    ] == ["zone=south"]


def test_upsert_writes_only_changed_rows_and_merge_rewrites_only_their_old_partitions(
    spark, table, tmp_path
):
    upsert(table, rows(spark, *[(str(n), 1, f"zone {n % 2}") for n in range(40)]))
    initial_folders = set(table.version.folders)
    upsert(
        table,
        rows(spark, ("0", 2, "zone 1"), ("1", 0, "too old"), ("new", 1, "zone 0")),
    )
    assert read_rows_on_disk(tmp_path) == 42
    assert collect_tuples(get_changes_since(table, 1), "id", "op") == [
        ("0", "u"),
        ("new", "c"),
    ]
    assert collect_tuples(
        table.read([("zone 0",)]).filter("id IN ('0', 'new')"), "id"
    ) == [("new",)]

    patched_rows = collect_tuples(table.read())
    table.merge_patches()
    assert (
        len(initial_folders) == 2
        and len(initial_folders - set(table.version.folders)) == 1
    )
    assert collect_tuples(table.read().filter("id IN ('0', '1')")) == [
        ("0", 2, "zone 1"),
        ("1", 1, "zone 1"),
    ]
    assert collect_tuples(table.read()) == patched_rows and not table.version.patches


def test_patches_are_immediately_visible_in_sql_and_auto_compacted_and_merged(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("lakeweir.sources.table.FOLDERS_TO_GATHER", 3)
    layout = Layout(COLUMNS, ("id", "seq"), changed_by=("id",))
    rng = random.Random(9)
    expected = [(key, 0, "x") for key in (None, *"abcde")]
    table = LakeTable(spark, str(tmp_path), layout)
    table.views.register("default.grouped", table.version)
    table.append(rows(spark, *expected))
    for batch_number in range(4):
        keys = rng.sample([None, *"abcdef"], 3)
        new_rows = [(key, seq, "y") for key in keys for seq in range(rng.randrange(3))]
        expected = sorted(
            [row for row in expected if row[0] not in keys] + new_rows, key=repr
        )
        table = LakeTable(spark, str(tmp_path))
        replace_keys(
            table,
            rows(spark, *[(key, 0, "") for key in keys]),
            rows(spark, *new_rows),
            BatchId("stream", batch_number),
        )
        assert (
            collect_tuples(table.read())
            == collect_tuples(spark.table("default.grouped"))
            == expected
        )
        assert 0 < len(table.version.patches) < 3

    monkeypatch.setattr("lakeweir.sources.table.SMALL_BYTES", 0)
    replace_keys(table, None, rows(spark))
    assert (
        not table.version.patches
        and collect_tuples(spark.table("default.grouped")) == expected
    )


def test_stream_reads_committed_appends_exactly_once_and_skips_failed_appends(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr("lakeweir.sources.table.FOLDERS_TO_GATHER", 2)
    writer = table.read_stream().writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )

    def simulate_crash(*_):
        raise OSError("made-up crash")

    table.append(rows(spark, ("committed", 1, "x")))
    for method_name, row_id in (
        ("publish_text", "failed"),
        ("move", "cut short after its commit"),
    ):
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="made-up crash"
        ):
            patch.setattr(Folder, method_name, simulate_crash)
            table.append(rows(spark, (row_id, 1, "x")))
    reopened = LakeTable(spark, table.location)
    reopened.append(rows(spark, ("gathered with the others", 1, "x")))

    writer.trigger(availableNow=True).start(str(tmp_path / "seen")).awaitTermination()
    assert collect_tuples(spark.read.parquet(str(tmp_path / "seen"))) == collect_tuples(
        reopened.read()
    )
    assert reopened.read().count() == 3 and len(reopened.version.folders) == 1


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(rows(spark, ("a", 1, "x")))
    with pytest.raises(Exception, match="out of luck"):
        table.replace(
            table.partitions,
            rows(spark, ("b", 1, "x")).withColumn("seq", raise_error("out of luck")),
        )
    assert collect_tuples(LakeTable(spark, table.location).read()) == [("a", 1, "x")]


def test_reads_support_snapshot_isolation_and_time_travel(spark, table):
    upsert(table, rows(spark, ("a", 1, "x")))
    snapshot_df = table.read()
    upsert(table, rows(spark, ("a", 2, "y")))
    table.merge_patches()

    assert (
        collect_tuples(snapshot_df)
        == collect_tuples(LakeTable(spark, table.location, version=1).read())
        == [("a", 1, "x")]
    )
    assert [folder.split("/")[::2] for folder in find_obsolete_folders(table)] == [
        ["data", "zone=x"],
        ["patches"],
    ]
    assert find_obsolete_folders(LakeTable(spark, table.location, version=1)) == []


def test_concurrent_writer_fails_without_overwriting_first_commit(spark, table):
    concurrent_writer = LakeTable(spark, table.location, table.layout)
    table.append(rows(spark, ("a", 1, "x")))
    with pytest.raises(FileExistsError):
        concurrent_writer.append(rows(spark, ("b", 1, "x")))
    assert collect_tuples(LakeTable(spark, table.location).read(), "id") == [("a",)]


def test_replayed_batches_are_deduplicated_per_stream(spark, table):
    def sum_counts(counts_df):
        return counts_df.groupBy("id", "zone").agg(F.sum("seq").alias("seq"))

    for batch_id in (BatchId("one", 0), BatchId("one", 0), BatchId("two", 0)):
        merge_partial_aggregates(
            table, rows(spark, ("a", 1, "x")), sum_counts, batch_id
        )
    assert collect_tuples(table.read()) == [("a", 2, "x")]


def test_append_unseen_deduplicates_keys_including_nulls(spark, tmp_path):
    log_table = LakeTable(spark, str(tmp_path), Layout(COLUMNS, ("id", "seq")))
    append_unseen(log_table, rows(spark, ("a", None, "x"), ("a", None, "x")))
    initial_folders = set(log_table.version.folders)
    append_unseen(log_table, rows(spark, ("a", None, "x"), ("a", 0, "x")))

    assert collect_tuples(log_table.read(), "seq") == [(0,), (None,)]
    assert initial_folders < set(log_table.version.folders)


def test_compaction_and_rebucketing_preserve_rows(spark, table):
    for batch_number in range(3):
        table.append(rows(spark, *[(f"{batch_number} {n}", 1, "x") for n in range(3)]))
    table.append(
        rows(spark, *[(str(n), 1, "large") for n in range(70)], ("alone", 1, "fine"))
    )
    expected = collect_tuples(table.read())
    initial_folders = set(table.version.folders)

    compact_files(table, rows_per_file=20)
    rows_per_file = Counter(
        collect_tuples(table.read().select("zone", input_file_name()))
    )
    files_per_zone = Counter(zone for zone, _ in rows_per_file)
    assert (
        max(rows_per_file.values()) <= 20
        and files_per_zone["x"] == 1
        and files_per_zone["large"] <= 8
    )
    assert [
        folder.rpartition("=")[2]
        for folder in initial_folders & set(table.version.folders)
    ] == ["fine"]
    compacted_version = table.version
    compact_files(table, rows_per_file=20)
    assert table.version == compacted_version

    table.rebucket(50)
    assert table.read_near(rows(spark, ("0 0", 0, "")).select("id")).count() < 10
    upsert(table, rows(spark, ("0 0", 0, "too old")))
    assert collect_tuples(table.read()) == expected


def test_replaced_files_expire_after_retention_only_if_written_by_same_run(
    spark, table, tmp_path
):
    table.append(rows(spark, ("a", 1, "of another run")))
    reopened = LakeTable(spark, table.location)
    for seq in (2, 3):
        reopened.overwrite(rows(spark, ("a", seq, "x")))
    assert (
        expire_replaced_folders(reopened, timedelta(hours=1)) == []
        and read_rows_on_disk(tmp_path) == 3
    )

    (skipped_folder,) = expire_replaced_folders(reopened, timedelta(0))
    assert (
        skipped_folder.endswith("of another run") and read_rows_on_disk(tmp_path) == 2
    )
    assert collect_tuples(reopened.read()) == [("a", 3, "x")]


def test_version_file_size_stays_bounded_for_append_only_table(spark, tmp_path):
    log_table = LakeTable(spark, str(tmp_path), Layout({"seq": "bigint"}))
    for batch_number in (0, *range(22)):
        log_table.append(
            spark.range(batch_number, batch_number + 1, numPartitions=1).toDF("seq"),
            BatchId("stream", batch_number),
        )
    sizes = [
        file.stat().st_size
        for file in sorted(Path(tmp_path, "versions").glob("*.json"))
    ]
    assert max(sizes) < 1.05 * max(sizes[:8])
    assert sorted(collect_tuples(log_table.read())) == [
        (batch_number,) for batch_number in range(22)
    ]


def test_open_rejects_missing_table_or_mismatched_key(spark, table):
    with pytest.raises(FileNotFoundError):
        LakeTable(spark, table.location)
    table.append(rows(spark))
    with pytest.raises(ValueError, match="another key"):
        LakeTable(spark, table.location, Layout(COLUMNS, ("id", "zone")))


def test_finds_latest_version_when_early_versions_have_expired(spark, table, tmp_path):
    table.append(rows(spark))
    metadata = json.loads(
        (tmp_path / "a table" / "versions" / "000000000001.json").read_text()
    )
    (tmp_path / "expired" / "versions").mkdir(parents=True)
    for version in random.Random(1).sample(range(95, 130), 35):
        (tmp_path / "expired" / "versions" / f"{version:012d}.json").write_text(
            json.dumps({**metadata, "number": version})
        )
    assert LakeTable(spark, str(tmp_path / "expired")).version.number == 129


def test_rejects_location_containing_glob_pattern(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        LakeTable(spark, str(tmp_path / "lake[1]"), Layout(COLUMNS))


def test_registered_view_reflects_commits_from_later_writers(spark, table, tmp_path):
    create_schema(spark, "published", str(tmp_path))
    upsert(table, rows(spark, ("a", 1, "it's/x"), ("hidden", 0, "y")))
    table.views.register("published.things", table.version, "seq > 0")
    assert collect_tuples(spark.table("published.things")) == [("a", 1, "it's/x")]
    initial_tables = collect_tuples(spark.sql("SHOW TABLES IN published"))

    reopened = LakeTable(spark, table.location)
    upsert(reopened, rows(spark, ("a", 2, "y")))
    assert collect_tuples(spark.table("published.things")) == [("a", 2, "y")]
    reopened.merge_patches()
    expire_replaced_folders(reopened, timedelta(0))
    assert collect_tuples(spark.table("published.things")) == [("a", 2, "y")]
    assert collect_tuples(spark.sql("SHOW TABLES IN published")) == initial_tables


def test_tombstone_persists_until_newer_change(spark, tmp_path):
    lake = jobs.open_lake(spark, str(tmp_path), jobs.GLOBAL_KEY)
    jobs.merge_changes(
        lake, make_user_changes(spark, make_envelope("a", "d", FEBRUARY_9_MS + 5))
    )
    jobs.merge_changes(
        lake, make_user_changes(spark, make_envelope("a", "u", FEBRUARY_9_MS + 4))
    )
    assert jobs.drop_deletes(lake.read()).isEmpty()

    jobs.merge_changes(
        lake, make_user_changes(spark, make_envelope("a", "c", FEBRUARY_9_MS + DAY_MS))
    )
    assert collect_tuples(lake.read(), "op", "day") == [("c", 10)]


def test_merge_and_date_repair_are_idempotent(spark, awkward_dir, tmp_path):
    lake = jobs.open_lake(spark, str(tmp_path))
    jobs.import_rows(lake, read_dataset(spark, awkward_dir, "lake_usuarios"))
    user_changes_df = decode_table_changes(
        read_dataset(spark, awkward_dir, "topic_records"), USERS
    )
    assert not jobs.repair_dates(lake).isEmpty()
    jobs.merge_changes(lake, user_changes_df)
    folders = set(lake.version.folders)

    assert jobs.repair_dates(lake).isEmpty()
    jobs.merge_changes(lake, user_changes_df)
    assert set(lake.version.folders) == folders

    year_boundary_files = jobs.read_days(
        lake, date(2023, 12, 31), date(2024, 1, 1)
    ).inputFiles()
    assert year_boundary_files and all(
        "month=12/day=31/" in file or "month=1/day=1/" in file
        for file in year_boundary_files
    )
