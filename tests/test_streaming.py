"""Test that streaming jobs match batch results despite out-of-order input, restarts and a crash between writes."""

import hashlib
import time
from itertools import groupby
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, octet_length, spark_partition_id

from lakeweir.jobs.lake import DAILY_KEY, GLOBAL_KEY, open_lake, drop_deletes
from lakeweir.jobs.quarantine import open_rejects
from lakeweir.plans import retrieval
from lakeweir.plans.inputs import EXTRACT_TIME
from lakeweir.retrieval.calls import open_completion_cache
from lakeweir.retrieval.index import DocumentIndex
from lakeweir.retrieval.models import ExtractiveStubModel
from lakeweir.shop import USERS
from lakeweir.sources.datasets import (
    RECORD_DEDUP_KEY,
    read_dataset,
    stream_dataset,
    stream_parquet,
)
from lakeweir.sources.storage import Folder
from lakeweir.sources.table import LakeTable
from lakeweir.sources.topics import from_kafka_columns, kafka_options, to_kafka_columns
from lakeweir.streaming.activity import ChangeCounts, EditSessions
from lakeweir.streaming.address_view import AddressView
from lakeweir.streaming.archive import archive_stream, open_archive
from lakeweir.streaming.ingest import (
    ingest_users,
    log_user_changes,
    mirror_tables,
    open_change_log,
    open_mirrors,
)
from lakeweir.streaming.preview import decoded_view, print_continuously, raw_view
from lakeweir.streaming.purchases import (
    PaymentMatcher,
    PurchaseTotals,
    enrich_purchases,
    open_enriched_purchases,
)
from lakeweir.streaming.recovery import run_restart_drill
from lakeweir.streaming.retrieval import (
    answer_from_documents,
    answer_stream,
    open_answer_log,
    open_document_answer_log,
    refresh_index,
)
from lakeweir.streaming.runner import Schedule
from tests.fakes import RecordingModel
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    split_into_random_batches,
    make_envelope,
    expected_result,
    make_dataset_df,
    read_rows,
    make_records,
    collect_rows,
    collect_tuples,
)


@pytest.fixture
def feed(spark, awkward_dir, tmp_path, monkeypatch):
    """Feed a dataset to a streaming job in three random batches, restarting the query for each.

    The second batch crashes right after its `crash_after`-th table commit, so the third run replays it.
    """

    def run(dataset, start_query, crash_after=1):
        input_dir = tmp_path / "inbox"
        schedule = Schedule(str(tmp_path / "checkpoint"), until_caught_up=True)
        input_dir.mkdir()
        original_publish = Folder.publish_text
        commits = []

        def publish_and_crash(*args):
            original_publish(*args)
            commits.append(args)
            if len(commits) == crash_after:
                raise OSError("made-up crash")

        def run_batch(batch_number, batch):
            pq.write_table(batch, input_dir / f"{batch_number}.parquet")
            start_query(
                stream_parquet(spark, str(input_dir), dataset), schedule
            ).awaitTermination()

        first, second, third = split_into_random_batches(awkward_dir, dataset, 3)
        run_batch(1, first)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(Folder, "publish_text", publish_and_crash)
            run_batch(2, second)
        run_batch(3, third)

    return run


@pytest.fixture
def at(tmp_path):
    return lambda name="tables": str(tmp_path / name)


@pytest.mark.parametrize(
    ("key", "query"),
    [(DAILY_KEY, "stream_users_to_lake"), (GLOBAL_KEY, "stream_current_users")],
)
def test_user_ingestion(spark, awkward_dir, feed, at, key, query):
    def start_query(stream, schedule):
        rejects = open_rejects(spark, at("rejects"))
        return ingest_users(
            stream, open_lake(spark, at(), key, buckets=2), rejects, schedule
        )

    feed("topic_records", start_query)
    lake_df = open_lake(spark, at(), key).read()
    assert_matches_sql(
        lake_df if key == DAILY_KEY else drop_deletes(lake_df), awkward_dir, query
    )


def test_sql_view_reflects_all_batches_after_crash_and_compaction(
    spark, awkward_dir, feed, at, monkeypatch
):
    monkeypatch.setattr("lakeweir.sources.table.SMALL_BYTES", 0)
    monkeypatch.setattr("lakeweir.sources.table.MERGE_SHARE", 0)
    empty_table = open_lake(spark, at(), GLOBAL_KEY)
    empty_table.views.register("default.live_users", empty_table.version, "op <> 'd'")

    def start_query(stream, schedule):
        return ingest_users(
            stream,
            open_lake(spark, at(), GLOBAL_KEY),
            open_rejects(spark, at("rejects")),
            schedule,
        )

    feed("topic_records", start_query, crash_after=2)
    assert not LakeTable(spark, at()).version.patches
    assert_matches_sql(
        spark.table("default.live_users"), awkward_dir, "stream_current_users"
    )


def test_mirrors_all_tables_and_quarantines_invalid_records(
    spark, awkward_dir, feed, at
):
    def start_query(stream, schedule):
        return mirror_tables(
            stream,
            open_mirrors(spark, at()),
            open_rejects(spark, at("rejects")),
            schedule,
        )

    feed("topic_records", start_query, crash_after=3)
    expected = expected_result(awkward_dir, "stream_replicate_all_tables").drop_columns(
        "row_json"
    )
    mirrored_rows = [
        row
        for name, mirror in open_mirrors(spark, at()).items()
        for row in collect_rows(
            drop_deletes(mirror.read()).select(
                lit(name).alias("table_name"), "id", "ts_ms", "lsn"
            )
        )
    ]
    assert_same_rows(mirrored_rows, expected.to_pylist())
    rejected_df = (
        open_rejects(spark, at("rejects"))
        .read()
        .withColumn("value_bytes", octet_length("record_value"))
    )
    assert_matches_sql(rejected_df, awkward_dir, "quarantine_bad_records")


def test_change_log(spark, awkward_dir, feed, at):
    feed(
        "topic_records",
        lambda stream, schedule: log_user_changes(
            stream, open_change_log(spark, at()), schedule
        ),
    )
    assert_matches_sql(
        open_change_log(spark, at()).read(), awkward_dir, "stream_dedupe_changes"
    )


def test_archive_deduplicates_records_and_respects_flush_size(
    spark, awkward_dir, feed, at
):
    def start_query(stream, schedule):
        return archive_stream(
            stream.filter(col("topic") == USERS.topic()),
            open_archive(spark, at()),
            schedule,
        )

    feed("topic_records", start_query)
    archived_df = open_archive(spark, at()).read()
    expected_by_key = {
        tuple(row[name] for name in RECORD_DEDUP_KEY): row
        for row in read_rows(awkward_dir, "topic_records")
        if row["topic"] == USERS.topic()
    }
    assert_same_rows(
        collect_rows(archived_df.drop("arrival_date")), list(expected_by_key.values())
    )
    assert (
        max(
            pq.read_metadata(urlparse(file).path).num_rows
            for file in archived_df.inputFiles()
        )
        == 10
    )


def test_change_counts(spark, awkward_dir, feed, at):
    feed(
        "topic_records",
        lambda stream, schedule: ChangeCounts(spark, at()).start(stream, schedule),
    )
    assert_matches_sql(
        ChangeCounts(spark, at()).totals.read(), awkward_dir, "stream_change_counts"
    )


def test_edit_sessions(spark, awkward_dir, feed, at):
    feed(
        "topic_records",
        lambda stream, schedule: EditSessions(spark, at(), buckets=2).start(
            stream, schedule
        ),
    )
    assert_matches_sql(
        EditSessions(spark, at()).sessions.read(), awkward_dir, "stream_edit_sessions"
    )


def test_purchase_totals(spark, awkward_dir, feed, at):
    feed(
        "topic_records",
        lambda stream, schedule: PurchaseTotals(spark, at(), buckets=3).start(
            stream, schedule
        ),
    )
    assert_matches_sql(
        PurchaseTotals(spark, at()).totals.read(), awkward_dir, "stream_purchase_totals"
    )


def test_enriched_purchases(spark, awkward_dir, feed, at):
    users_df = read_dataset(spark, awkward_dir, "usuario")

    def start_query(stream, schedule):
        return enrich_purchases(
            stream, users_df, open_enriched_purchases(spark, at()), schedule
        )

    feed("wal_changes", start_query)
    assert_matches_sql(
        open_enriched_purchases(spark, at()).read(),
        awkward_dir,
        "stream_enrich_purchases",
    )


def test_payment_matches(spark, awkward_dir, feed, at):
    feed(
        "wal_changes",
        lambda stream, schedule: PaymentMatcher(spark, at()).start(stream, schedule),
        crash_after=2,
    )
    assert_matches_sql(
        PaymentMatcher(spark, at()).result(), awkward_dir, "stream_match_payments"
    )


def test_address_view(spark, awkward_dir, feed, at):
    def start_query(stream, schedule):
        view = AddressView(spark, at(), EXTRACT_TIME, buckets=3)
        view.seed(
            read_dataset(spark, awkward_dir, "usuario"),
            read_dataset(spark, awkward_dir, "endereco"),
        )
        return view.start(stream, schedule)

    feed("wal_changes", start_query, crash_after=2)
    assert_matches_sql(
        AddressView(spark, at(), EXTRACT_TIME).view.read(),
        awkward_dir,
        "stream_address_view",
    )


def test_incremental_index_refresh_matches_full_build(spark, awkward_dir, feed, at):
    feed(
        "doc_files",
        lambda stream, schedule: refresh_index(
            stream, DocumentIndex(spark, at(), buckets=2), schedule
        ),
    )
    full_build_df = retrieval.build_document_index(spark, awkward_dir)
    assert collect_tuples(DocumentIndex(spark, at()).chunks.read()) == collect_tuples(
        full_build_df
    )


def test_questions_are_answered_exactly_once(spark, awkward_dir, feed, at):
    passages_df = read_dataset(spark, awkward_dir, "passages")
    model = RecordingModel(at("calls"))

    def start_query(stream, schedule):
        cache = open_completion_cache(spark, at("completions"), model)
        return answer_stream(
            stream, passages_df, cache, open_answer_log(spark, at()), schedule
        )

    feed("questions", start_query)
    prompts = {
        row["question_id"]: row["prompt"]
        for row in expected_result(awkward_dir, "build_prompts").to_pylist()
    }
    hits = {}
    for hit in (
        expected_result(awkward_dir, "retrieve_nearest_passages")
        .sort_by("hit_rank")
        .to_pylist()
    ):
        hits.setdefault(hit["question_id"], []).append(hit["passage_id"])

    def build_expected_row(question_id):
        if question_id in prompts and question_id in hits:
            return (
                question_id,
                "answered",
                hits[question_id],
                hashlib.sha256(prompts[question_id].encode()).hexdigest(),
            )
        return (
            question_id,
            "no_vector" if question_id in prompts else "blank",
            None,
            None,
        )

    answers = collect_tuples(
        open_answer_log(spark, at()).read(),
        "question_id",
        "outcome",
        "passage_ids",
        "answer",
    )
    assert answers == sorted(
        (
            build_expected_row(row["question_id"])
            for row in read_rows(awkward_dir, "questions")
        ),
        key=repr,
    )
    assert len(model.texts()) == len({answer for *_, answer in answers if answer})


def test_answering_from_documents_continues_after_rejected_prompts(
    spark, awkward_dir, feed, at
):
    index = DocumentIndex(spark, at("index"))
    index.refresh(read_dataset(spark, awkward_dir, "doc_files"))
    prompts = dict(
        collect_tuples(
            index.prompts(read_dataset(spark, awkward_dir, "questions")),
            "question_id",
            "prompt",
        )
    )
    model = RecordingModel(
        at("calls"),
        limit=sorted(map(len, prompts.values()))[-len(prompts) // 5],
        error=ValueError,
    )

    def start_query(stream, schedule):
        cache = open_completion_cache(spark, at("completions"), model)
        answer_log = open_document_answer_log(spark, at())
        return answer_from_documents(stream, index, cache, answer_log, schedule)

    def build_expected_fields(prompt):
        if prompt is None or len(prompt) > model.limit:
            return "refused" if prompt else "blank", prompt, None
        return "answered", prompt, hashlib.sha256(prompt.encode()).hexdigest()

    feed("questions", start_query)
    answers = collect_tuples(
        LakeTable(spark, at()).read(), "question_id", "outcome", "prompt", "answer"
    )
    question_ids = [row["question_id"] for row in read_rows(awkward_dir, "questions")]
    assert answers == sorted(
        ((qid, *build_expected_fields(prompts.get(qid))) for qid in question_ids),
        key=repr,
    )
    assert model.texts() == sorted(
        {prompt for prompt in prompts.values() if len(prompt) <= model.limit}
    )


def test_questions_are_answered_when_index_is_empty(spark, data_dir, at):
    stream = stream_dataset(spark, data_dir, "questions")
    answer_log = open_answer_log(spark, at())
    cache = open_completion_cache(spark, at("completions"), ExtractiveStubModel())
    schedule = Schedule(at("checkpoint"), until_caught_up=True)
    answer_stream(
        stream, make_dataset_df(spark, "passages", []), cache, answer_log, schedule
    ).awaitTermination()
    answered_df = (
        answer_log.read()
        .filter("outcome = 'answered'")
        .selectExpr("passage_ids", "answer IS NOT NULL")
    )
    assert collect_tuples(answered_df.distinct()) == [([], True)]


def test_restart_drill_replays_interrupted_batch(spark, awkward_dir, at, monkeypatch):
    calls = []
    original_has_applied = LakeTable.has_applied

    def spy_has_applied(table, batch):
        calls.append((batch.number, original_has_applied(table, batch)))
        return calls[-1][1]

    monkeypatch.setattr(LakeTable, "has_applied", spy_has_applied)
    users = run_restart_drill(
        read_dataset(spark, awkward_dir, "topic_records"), at(), buckets=2
    )
    assert [call for call, _ in groupby(calls)] == [
        (0, False),
        (1, False),
        (1, True),
        (2, False),
    ]
    assert_matches_sql(users.read(), awkward_dir, "stream_resume_after_stop")


def test_running_stream_ingests_new_files(spark, awkward_dir, tmp_path, at):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    lake = open_lake(spark, at())
    schedule = Schedule(at("new/checkpoint"), trigger_seconds=0.2)
    stream = stream_parquet(spark, str(input_dir), "topic_records")
    query = ingest_users(stream, lake, open_rejects(spark, at("rejects")), schedule)
    try:
        for batch_number, batch in enumerate(
            split_into_random_batches(awkward_dir, "topic_records", 2)
        ):
            pq.write_table(batch, tmp_path / "upload")
            (tmp_path / "upload").rename(input_dir / f"{batch_number}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert lake.version.number == 2
    assert_matches_sql(lake.read(), awkward_dir, "stream_users_to_lake")


@pytest.mark.parametrize("view", [raw_view, decoded_view])
def test_previews_run_under_continuous_processing(spark, at, view):
    rate_stream = (
        spark.readStream.format("rate")
        .options(rowsPerSecond=20, numPartitions=1)
        .load()
    )
    record = {
        "record_key": b"key",
        "record_value": make_envelope("a"),
        "topic": USERS.topic(),
        "partition_no": 0,
    }
    literal_columns = {name: lit(value) for name, value in record.items()}
    stream = rate_stream.toDF("record_ts", "record_offset").withColumns(literal_columns)
    query = print_continuously(view(stream), Schedule(at(), trigger_seconds=0.2))
    try:
        deadline = time.monotonic() + 60
        while not Path(at(), "commits", "3").exists():
            assert not query.awaitTermination(1) and time.monotonic() < deadline
    finally:
        query.stop()


def test_preview_shows_invalid_utf8_as_replacement_character(spark):
    preview_df = raw_view(
        make_dataset_df(spark, "topic_records", make_records([b"a\xffb", b"", None]))
    )
    assert collect_tuples(preview_df, "record_offset", "value_text") == [
        (0, "a�b"),
        (1, ""),
        (2, None),
    ]


def test_kafka_column_mapping_round_trips(spark):
    message_df = spark.sql(
        "SELECT X'01' AS key, X'02' AS value, 't' AS topic, 2 AS partition, 9L AS offset, "
        "timestamp_seconds(60) AS timestamp, 1 AS timestampType"
    )
    record_df = from_kafka_columns(message_df)
    assert collect_tuples(
        record_df.selectExpr("record_offset", "string(record_ts)")
    ) == [(9, "1970-01-01 00:01:00")]
    assert collect_tuples(to_kafka_columns(record_df)) == collect_tuples(
        message_df, "key", "value", "topic", "partition"
    )
    options = kafka_options("kafka://one:9092,two:9092", ["a", "b"])
    assert (options["kafka.bootstrap.servers"], options["failOnDataLoss"]) == (
        "one:9092,two:9092",
        "false",
    )


def test_kafka_records_with_same_key_are_ordered_within_one_task(spark, cluster_like):
    records = [
        {**record, "record_key": b"%d" % (n % 7)}
        for n, record in enumerate(make_records([bytes([n]) for n in range(99)]))
    ]
    messages_df = to_kafka_columns(
        make_dataset_df(spark, "topic_records", records[::-1])
    )
    messages = collect_rows(messages_df.withColumn("task", spark_partition_id()))
    for key in {message["key"] for message in messages}:
        tasks, values = zip(
            *(
                (message["task"], message["value"])
                for message in messages
                if message["key"] == key
            )
        )
        assert len(set(tasks)) == 1 and list(values) == sorted(values)
