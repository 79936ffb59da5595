"""End-to-end CLI tests that run commands in sequence, as an operator would."""

import shlex

import pytest

from lakeweir import cli
from lakeweir.jobs.lake import drop_deletes
from lakeweir.operators.envelope import restore_timestamps
from lakeweir.shop import USERS
from lakeweir.sources.table import LakeTable
from tests.support import assert_matches_sql, read_rows, collect_tuples


@pytest.fixture
def run(spark, awkward_dir, tmp_path, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(command):
        cli.main(
            shlex.split(
                command.replace("$DATA", awkward_dir).replace("$OUT", str(tmp_path))
            )
        )
        return capsys.readouterr().out

    return run_command


def test_capture_ingest_publish_and_query(spark, awkward_dir, run):
    run("capture --data-dir $DATA --topics $OUT/topics --snapshot-time 2024-03-12")
    path_args = "--table $OUT/lake --rejects $OUT/bad --checkpoint $OUT/run"
    run(f"ingest --source $OUT/topics {path_args} --current-only --until-caught-up")
    run("purge-deleted --table $OUT/lake")
    run(
        "publish --table $OUT/lake --schema operated --schema-location $OUT --name usuarios"
    )

    published_df = restore_timestamps(spark.table("operated.usuarios"), USERS)
    assert_matches_sql(published_df, awkward_dir, "replicate_users_end_to_end")
    statement = "SELECT lake.nome FROM operated.usuarios lake JOIN usuario USING (id) WHERE id = 'hot'"
    assert "later commit" in run(f'sql --data-dir $DATA --statement "{statement}"')
    assert "continue" in run("audit-checkpoints --folder $OUT/run --restart-points")
    assert "year=2024" in run("list-obsolete --table $OUT/lake")


def test_archive_and_backfill(spark, awkward_dir, tmp_path, run):
    run(
        "archive --source $DATA/topic_records.parquet --location $OUT/archive --checkpoint $OUT/run --until-caught-up"
    )
    run("import-lake --rows $DATA/lake_usuarios.parquet --table $OUT/lake")
    run(
        "backfill --source $OUT/archive --table $OUT/lake --first-day 2024-02-08 --last-day 2024-02-14"
    )
    assert_matches_sql(
        LakeTable(spark, str(tmp_path / "lake")).read(),
        awkward_dir,
        "backfill_lake_from_archive",
    )
    assert run("repair-dates --table $OUT/lake") != "Moved 0 rows\n"


def test_merge_and_compact(spark, awkward_dir, tmp_path, run):
    run(
        "import-lake --rows $DATA/lake_usuarios.parquet --table $OUT/lake --current-only"
    )
    run("merge --source $DATA/topic_records.parquet --table $OUT/lake")
    run("compact --table $OUT/lake")
    lake = LakeTable(spark, str(tmp_path / "lake"))
    assert_matches_sql(drop_deletes(lake.read()), awkward_dir, "merge_changes_global")


def test_preview_prints_all_records_without_truncation(awkward_dir, run):
    output = run("preview --source $DATA/topic_records.parquet --until-caught-up")
    records = [
        row
        for row in read_rows(awkward_dir, "topic_records")
        if row["topic"] == USERS.topic()
    ]
    assert '"ts_ms"' in output and output.count("partition_no=") == len(records)
    assert "@example." in run(
        "preview --source $DATA/topic_records.parquet --decoded --until-caught-up"
    )


def test_audit_checkpoints_reports_offset_resets_and_corruption(spark, tmp_path, run):
    offsets_dir = tmp_path / "checkpoints" / "first run" / "offsets"
    offsets_dir.mkdir(parents=True)
    for batch_id, offset in ((9, 50), (10, 3)):
        (offsets_dir / str(batch_id)).write_text('v1\n\n{"topic":{"0":%d}}' % offset)
    run("audit-checkpoints --folder $OUT/checkpoints --output $OUT/report")
    report_df = spark.read.parquet(str(tmp_path / "report"))
    offset_changes = collect_tuples(report_df, "run_id", "advance", "movement")
    assert offset_changes == [("first run", -47, "reset"), ("first run", None, "first")]
    (offsets_dir / "11").touch()
    assert "corrupt" in run(
        "audit-checkpoints --folder $OUT/checkpoints --restart-points"
    )


def test_index_and_ask(tmp_path, run):
    (tmp_path / "docs").mkdir()
    (tmp_path / "docs" / "letter.txt").write_text(
        "Sales grew. The warehouse moved to the harbour. Costs fell."
    )
    assert run("index-documents --documents $OUT/docs --index $OUT/index").startswith(
        "1 chunks"
    )
    output = run(
        "ask --index $OUT/index --answers $OUT/answers --question 'Where is the warehouse?'"
    )
    assert "moved to the harbour" in output


@pytest.mark.parametrize(
    ("command", "table"),
    [
        (
            "mirror --source $DATA/topic_records.parquet --rejects $OUT/bad --location",
            "endereco",
        ),
        ("log-changes --source $DATA/topic_records.parquet --location", ""),
        ("count-changes --source $DATA/topic_records.parquet --location", "totals"),
        ("track-sessions --source $DATA/topic_records.parquet --location", "sessions"),
        ("total-purchases --source $DATA/topic_records.parquet --location", "totals"),
        (
            "enrich-purchases --log $DATA/wal_changes.parquet --users $DATA/usuario.parquet --location",
            "",
        ),
        ("match-payments --log $DATA/wal_changes.parquet --location", "pairs"),
        (
            "join-addresses --data-dir $DATA --log $DATA/wal_changes.parquet --extract-time 2024-03-12 --location",
            "view",
        ),
        (
            "follow-log --data-dir $DATA --snapshot-time 2024-03-12 --include compras.pagamento --topics",
            "",
        ),
        (
            "serve-questions --questions $DATA/questions.parquet --index $OUT/index --answers",
            "answers",
        ),
        ("follow-documents --documents $DATA/doc_files.parquet --index", "chunks"),
        (
            "follow-questions --questions $DATA/questions.parquet --passages $DATA/passages.parquet --answers",
            "answers",
        ),
    ],
    ids=lambda value: value.partition(" ")[0],
)
def test_streaming_commands_populate_output_tables(
    spark, tmp_path, run, command, table
):
    run(f"{command} $OUT/tables --checkpoint $OUT/run --until-caught-up")
    assert not LakeTable(spark, str(tmp_path / "tables" / table)).read().isEmpty()


def test_replayed_unwrapped_rejects_appear_in_change_feed(spark, tmp_path, run):
    path_args = "--table $OUT/lake --rejects $OUT/bad"
    run(
        f"ingest --source $DATA/topic_records.parquet {path_args} --checkpoint $OUT/run --until-caught-up"
    )
    run(f"replay-unwrapped {path_args}")
    run("read --table $OUT/lake --since-version 1 --output $OUT/changes")
    # All other unwrapped records have a type mismatch or are superseded by a later change on the same day.
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "changes")), "id", "op", "new_op"
    ) == [("bare", "c", "d")]


def test_query_command_runs_named_query_with_parameters(run):
    output = run(
        "query check_payment_status --data-dir $DATA --allowed Rejeitado Expirado"
    )
    assert "Pago" in output and "Expirado" not in output
