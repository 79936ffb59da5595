"""Triggers, checkpoints and micro-batch IDs shared by all streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakeweir.session import temporary_tables
from lakeweir.sources.table import BatchId

BatchHandler = Callable[[DataFrame, BatchId], None]

TRIGGER_SECONDS = 2


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger settings for a stream. The checkpoint directory is created if missing.

    With `until_caught_up` the stream processes all available input and stops; otherwise it polls for new
    input every `trigger_seconds`.
    """

    checkpoint: str
    trigger_seconds: float = TRIGGER_SECONDS
    until_caught_up: bool = False

    @property
    def interval(self) -> str:
        return f"{int(self.trigger_seconds * 1000)} milliseconds"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = stream_df.writeStream.option("checkpointLocation", self.checkpoint)
        if self.until_caught_up:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


def start_foreach_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    schedule: Schedule,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler` with each micro-batch and its `BatchId`.

    The ID includes the query ID stored in the checkpoint, so a batch replayed after a restart keeps the same
    ID, while a stream with a new checkpoint is never mistaken for a replay. Temporary tables are removed at
    the end of each batch, so a long-running stream does not fill the scratch directory.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "The query id is not visible to this batch; PYSPARK_PIN_THREAD must stay enabled"
            )
        with temporary_tables(batch_df.sparkSession):
            handler(batch_df, BatchId(query_id, batch_number))

    return (
        schedule.writer(stream_df)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )
