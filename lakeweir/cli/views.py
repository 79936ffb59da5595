"""Commands that incrementally maintain derived tables from the CDC topics or the write-ahead log (WAL)."""

from datetime import datetime

from pyspark.sql import SparkSession

from lakeweir.shop import PURCHASES, TABLES, USERS
from lakeweir.sources.datasets import read_dataset, read_parquet, stream_parquet
from lakeweir.sources.topics import stream_records
from lakeweir.streaming import purchases
from lakeweir.streaming.activity import ChangeCounts, EditSessions
from lakeweir.streaming.address_view import AddressView
from lakeweir.streaming.ingest import log_user_changes, open_change_log
from lakeweir.streaming.runner import Schedule


def log_changes(
    spark: SparkSession,
    source: str,
    location: str,
    schedule: Schedule,
    buckets: int = 1,
) -> None:
    """Append deduplicated user changes from SOURCE to a change log at LOCATION."""
    records = stream_records(spark, source, [USERS.topic()])
    log_user_changes(
        records, open_change_log(spark, location, buckets), schedule
    ).awaitTermination()


def count_changes(
    spark: SparkSession,
    source: str,
    location: str,
    schedule: Schedule,
    buckets: int = 1,
) -> None:
    """Maintain hourly change counts and capture lag metrics in LOCATION/totals."""
    records = stream_records(spark, source, [table.topic() for table in TABLES])
    ChangeCounts(spark, location, buckets).start(records, schedule).awaitTermination()


def track_sessions(
    spark: SparkSession,
    source: str,
    location: str,
    schedule: Schedule,
    buckets: int = 1,
) -> None:
    """Sessionize user edits and maintain the results in LOCATION/sessions."""
    records = stream_records(spark, source, [USERS.topic()])
    EditSessions(spark, location, buckets).start(records, schedule).awaitTermination()


def total_purchases(
    spark: SparkSession,
    source: str,
    location: str,
    schedule: Schedule,
    buckets: int = 1,
) -> None:
    """Maintain purchase counts and sums by payment method and status in LOCATION/totals."""
    records = stream_records(spark, source, [PURCHASES.topic()])
    purchases.PurchaseTotals(spark, location, buckets).start(
        records, schedule
    ).awaitTermination()


def enrich_purchases(
    spark: SparkSession, log: str, users: str, location: str, schedule: Schedule
) -> None:
    """Enrich new purchases in the LOG directory with buyer data from USERS and append them to a table at LOCATION."""
    wal_df = stream_parquet(spark, log, "wal_changes")
    users_df = read_parquet(spark, users, "usuario")
    enriched_table = purchases.open_enriched_purchases(spark, location)
    purchases.enrich_purchases(
        wal_df, users_df, enriched_table, schedule
    ).awaitTermination()


def match_payments(
    spark: SparkSession, log: str, location: str, schedule: Schedule
) -> None:
    """Join new purchases in the LOG directory to their payment attempts and write the results to LOCATION/pairs."""
    wal_df = stream_parquet(spark, log, "wal_changes")
    purchases.PaymentMatcher(spark, location).start(wal_df, schedule).awaitTermination()


def join_addresses(
    spark: SparkSession,
    data_dir: str,
    log: str,
    location: str,
    extract_time: datetime,
    schedule: Schedule,
    buckets: int = 1,
) -> None:
    """Maintain an address-user join in LOCATION/view, seeded from DATA_DIR extracts and updated from the WAL in LOG."""
    view = AddressView(spark, location, extract_time, buckets)
    view.seed(
        read_dataset(spark, data_dir, "usuario"),
        read_dataset(spark, data_dir, "endereco"),
    )
    view.start(stream_parquet(spark, log, "wal_changes"), schedule).awaitTermination()
