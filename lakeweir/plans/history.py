"""History and point-in-time queries for users and purchases."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeweir.plans.inputs import read_topics, read_user_changes, read_user_versions
from lakeweir.reports import changes, users
from lakeweir.session import materialize
from lakeweir.sources.datasets import read_dataset

AS_OF_TIMES = (datetime(2024, 1, 1), datetime(2024, 2, 10), datetime(2024, 3, 1))


def user_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Materialize an SCD Type 2 table with the validity period of each user version."""
    history = users.build_scd2_history(
        read_user_versions(spark, data_dir, distinct=True)
    )
    return materialize(history, "user-history", location)


def users_as_of(
    spark: SparkSession, data_dir: str, moments: Sequence[datetime] = AS_OF_TIMES
) -> DataFrame:
    """Return a snapshot of the users as of each given timestamp."""
    return users.get_users_as_of(read_user_versions(spark, data_dir), moments)


def net_changes_between(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 2, 10),
    end: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Compute the net changes needed to advance a users snapshot from `start` to `end`."""
    return users.compute_net_changes(read_user_versions(spark, data_dir), start, end)


def user_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level audit trail of user updates."""
    return users.find_field_changes(read_user_changes(spark, data_dir))


def daily_user_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at the end of each day, along with those added and deleted."""
    return users.compute_daily_population(read_user_versions(spark, data_dir))


def purchases_with_user_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase to the buyer's details as of the purchase time."""
    versions = read_user_versions(spark, data_dir, distinct=True)
    return users.join_buyers_as_of_purchase(
        read_dataset(spark, data_dir, "compras"), versions
    )


def purchase_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order status transitions with their counts and durations."""
    return changes.summarize_status_transitions(read_topics(spark, data_dir))
