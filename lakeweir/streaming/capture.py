"""The long-running change data capture (CDC) job that tails the database log."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakeweir.jobs.capture import CaptureSettings, capture
from lakeweir.sources.table import LakeTable
from lakeweir.streaming.runner import Schedule, start_foreach_batch


def start_change_capture(
    topics: LakeTable,
    extracts: Mapping[str, DataFrame],
    log: DataFrame,
    settings: CaptureSettings,
    schedule: Schedule,
) -> StreamingQuery:
    """Snapshot the included tables that have no topic yet, then publish rows from the `log` stream as they arrive."""
    capture(topics, extracts, None, settings)
    return start_foreach_batch(
        log,
        lambda batch_df, batch: capture(topics, {}, batch_df, settings, batch),
        schedule,
    )
