"""Streaming jobs, each run from the start of its dataset until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, sha2

from lakeweir.functions.json import to_compact_json
from lakeweir.jobs.lake import (
    DAILY_KEY,
    GLOBAL_KEY,
    LAKE_COLUMNS,
    open_lake,
    drop_deletes,
)
from lakeweir.jobs.quarantine import open_rejects
from lakeweir.operators.envelope import CHANGE_ORDER, row_image
from lakeweir.operators.joins import union_all
from lakeweir.plans.inputs import (
    BULK_FLUSH_SIZE,
    EXTRACT_TIME,
    estimate_dataset_buckets,
    read_topics,
)
from lakeweir.retrieval.calls import open_completion_cache
from lakeweir.retrieval.index import DocumentIndex
from lakeweir.retrieval.models import (
    Embedder,
    HashingEmbedder,
    LanguageModel,
    ExtractiveStubModel,
)
from lakeweir.retrieval.pages import text_or_pdf_page_extractor
from lakeweir.session import new_scratch_path
from lakeweir.shop import TABLES, USERS
from lakeweir.sources.datasets import read_dataset, stream_dataset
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
from lakeweir.streaming.preview import decoded_view, raw_view, save_stream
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


class _StreamRun:
    """Context for a streaming run: input stream, scratch folder, checkpoint and a bucket count sized to the dataset."""

    def __init__(self, spark: SparkSession, data_dir: str, dataset: str, label: str):
        self.stream = stream_dataset(spark, data_dir, dataset)
        self.folder = new_scratch_path(spark, label)
        self.schedule = Schedule(f"{self.folder}/checkpoint", until_caught_up=True)
        self.buckets = estimate_dataset_buckets(spark, data_dir, dataset)

    def saved(self, stream_df: DataFrame) -> DataFrame:
        save_stream(stream_df, f"{self.folder}/rows", self.schedule).awaitTermination()
        return stream_df.sparkSession.read.schema(stream_df.schema).parquet(
            f"{self.folder}/rows"
        )


def _ingest_users(
    spark: SparkSession, data_dir: str, key: tuple[str, ...]
) -> DataFrame:
    run = _StreamRun(spark, data_dir, "topic_records", "user-ingestion")
    lake = open_lake(spark, f"{run.folder}/usuarios", key, run.buckets)
    ingest_users(
        run.stream, lake, open_rejects(spark, f"{run.folder}/rejects"), run.schedule
    ).awaitTermination()
    return lake.read().select(*LAKE_COLUMNS)


def stream_users_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the user topic into a lake that keeps the latest state per user and day."""
    return _ingest_users(spark, data_dir, DAILY_KEY)


def stream_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the user topic into a lake with one row per user, and return the non-deleted users."""
    return drop_deletes(_ingest_users(spark, data_dir, GLOBAL_KEY))


def stream_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash and restart the user ingestion, and return each user's latest change and record count."""
    num_buckets = estimate_dataset_buckets(spark, data_dir, "topic_records")
    return run_restart_drill(
        read_topics(spark, data_dir),
        new_scratch_path(spark, "restart-drill"),
        num_buckets,
    ).read()


def stream_replicate_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the four published tables from one stream, and return their non-deleted rows as JSON."""
    run = _StreamRun(spark, data_dir, "topic_records", "mirrors")
    mirrors = open_mirrors(spark, run.folder, run.buckets)
    mirror_tables(
        run.stream, mirrors, open_rejects(spark, f"{run.folder}/rejects"), run.schedule
    ).awaitTermination()
    return union_all(
        drop_deletes(mirrors[table.name].read()).select(
            lit(table.name).alias("table_name"),
            "id",
            *CHANGE_ORDER,
            to_compact_json(row_image(table)).alias("row_json"),
        )
        for table in TABLES
    )


def stream_dedupe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the user changes into an append-only log and return its rows."""
    run = _StreamRun(spark, data_dir, "topic_records", "change-log")
    change_log = open_change_log(spark, f"{run.folder}/log", run.buckets)
    log_user_changes(run.stream, change_log, run.schedule).awaitTermination()
    return change_log.read().drop("capture_date")


def archive_raw_records(
    spark: SparkSession, data_dir: str, flush_size: int = BULK_FLUSH_SIZE
) -> DataFrame:
    """Archive the user topic, and return a checksum of every stored key and value."""
    run = _StreamRun(spark, data_dir, "topic_records", "archive")
    archive = open_archive(spark, f"{run.folder}/archive", flush_size)
    archive_stream(
        run.stream.filter(col("topic") == USERS.topic()), archive, run.schedule
    ).awaitTermination()
    return archive.read().select(
        *archive.layout.key,
        sha2("record_key", 256).alias("key_sha256"),
        sha2("record_value", 256).alias("value_sha256"),
        octet_length("record_value").cast("bigint").alias("value_bytes"),
    )


def preview_raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user topic's keys and values as strings."""
    run = _StreamRun(spark, data_dir, "topic_records", "raw-preview")
    return run.saved(raw_view(run.stream))


def preview_decoded_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record of the user topic, valid or not, flattened to the lake's columns."""
    run = _StreamRun(spark, data_dir, "topic_records", "decoded-preview")
    return run.saved(decoded_view(run.stream))


def stream_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change count and maximum capture lag by hour, topic and operation."""
    run = _StreamRun(spark, data_dir, "topic_records", "change-counts")
    job = ChangeCounts(spark, run.folder, run.buckets)
    job.start(run.stream, run.schedule).awaitTermination()
    return job.totals.read()


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's updates, ending a session after more than 30 minutes of inactivity."""
    run = _StreamRun(spark, data_dir, "topic_records", "edit-sessions")
    job = EditSessions(spark, run.folder, run.buckets)
    job.start(run.stream, run.schedule).awaitTermination()
    return job.sessions.read()


def stream_enrich_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich new purchases from the write-ahead log (WAL) with the buyer's name and email address."""
    run = _StreamRun(spark, data_dir, "wal_changes", "enriched-purchases")
    enriched_table = open_enriched_purchases(spark, f"{run.folder}/purchases")
    enrich_purchases(
        run.stream,
        read_dataset(spark, data_dir, "usuario"),
        enriched_table,
        run.schedule,
    ).awaitTermination()
    return enriched_table.read().drop("commit_date")


def stream_match_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join new purchases from the WAL to their payment attempts in the following 24 hours."""
    run = _StreamRun(spark, data_dir, "wal_changes", "payment-matches")
    matcher = PaymentMatcher(spark, run.folder)
    matcher.start(run.stream, run.schedule).awaitTermination()
    return matcher.result()


def stream_purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and total amount of current purchases by payment method and status."""
    run = _StreamRun(spark, data_dir, "topic_records", "purchase-totals")
    job = PurchaseTotals(spark, run.folder, run.buckets)
    job.start(run.stream, run.schedule).awaitTermination()
    return job.totals.read()


def stream_address_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a view of addresses joined to their users, seeded from the extracts and updated from the WAL."""
    run = _StreamRun(spark, data_dir, "wal_changes", "address-view")
    job = AddressView(spark, run.folder, EXTRACT_TIME, run.buckets)
    job.seed(
        read_dataset(spark, data_dir, "usuario"),
        read_dataset(spark, data_dir, "endereco"),
    )
    job.start(run.stream, run.schedule).awaitTermination()
    return job.view.read()


def stream_refresh_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every file upload, revision and deletion to the document index, and return its chunks."""
    run = _StreamRun(spark, data_dir, "doc_files", "index-refresh")
    index = DocumentIndex(spark, f"{run.folder}/index", buckets=run.buckets)
    refresh_index(run.stream, index, run.schedule).awaitTermination()
    return index.chunks.read()


def stream_answer_questions(
    spark: SparkSession, data_dir: str, model: LanguageModel = ExtractiveStubModel()
) -> DataFrame:
    """Return the outcome, nearest passages and answer for each incoming question."""
    run = _StreamRun(spark, data_dir, "questions", "answer-stream")
    completion_cache = open_completion_cache(spark, f"{run.folder}/completions", model)
    answer_log = open_answer_log(spark, f"{run.folder}/answers", run.buckets)
    passages = read_dataset(spark, data_dir, "passages")
    answer_stream(
        run.stream, passages, completion_cache, answer_log, run.schedule
    ).awaitTermination()
    return answer_log.read()


def stream_answer_from_documents(
    spark: SparkSession,
    data_dir: str,
    embedder: Embedder = HashingEmbedder(),
    model: LanguageModel = ExtractiveStubModel(),
) -> DataFrame:
    """Index the text and PDF files once, and answer each incoming question from them using only the question text."""
    run = _StreamRun(spark, data_dir, "questions", "document-answers")
    num_buckets = estimate_dataset_buckets(spark, data_dir, "doc_files")
    index = DocumentIndex(
        spark,
        f"{run.folder}/index",
        embedder,
        text_or_pdf_page_extractor,
        buckets=num_buckets,
    )
    index.refresh(read_dataset(spark, data_dir, "doc_files"))
    completion_cache = open_completion_cache(spark, f"{run.folder}/completions", model)
    answer_log = open_document_answer_log(spark, f"{run.folder}/answers", run.buckets)
    answer_from_documents(
        run.stream, index, completion_cache, answer_log, run.schedule
    ).awaitTermination()
    return answer_log.read()
