"""Exact deduplication of a growing directory of documents using stateful streaming.

Texts are duplicates if they are identical after lower-casing A-Z; null is treated as empty. For each digest, a
RocksDB state store with no expiry holds the id of the first document seen and its locator (file path and row index).
The state is a streaming aggregation, so any number of duplicates are partially aggregated before the shuffle.

A document whose digest has already been seen is a *hit*. To detect hash collisions, its text is compared byte for
byte with the text at the stored locator; if they differ, the document is grouped by its own text. This re-reads only
the files that contain a hit or its first-seen document, so source files must not be moved or deleted.

Each micro-batch appends its results to a ledger table in a single commit, and replays are idempotent. Every row is
recorded, including duplicate rows and rows with a null id.
"""

import hashlib
import re
from collections.abc import Callable
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    current_timestamp,
    expr,
    first,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from lakeweir.llm.documents import (
    deduplicate_by_group,
    select_id_and_text,
    text_checksum,
    sliced_text_udf,
)
from lakeweir.llm.scratch import ScratchTable, settings
from lakeweir.operators.joins import skew_aware_join
from lakeweir.session import new_scratch_path
from lakeweir.sources.datasets import stream_files
from lakeweir.sources.layout import Layout
from lakeweir.sources.table import BatchId, LakeTable
from lakeweir.streaming.runner import Schedule, start_foreach_batch

ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Disable preallocation, which reserves megabytes of disk per partition regardless of state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

DOCUMENT_COLUMNS = "doc_id bigint, text string"
LEDGER_COLUMNS = {
    "doc_id": "bigint",
    "text_check": "bigint",
    "digest": "binary",
    "first_id": "bigint",
    "other_text": "binary",
}

# Hits on a digest are salted into buckets of about this size, each compared with its own copy of the first text.
HITS_PER_SHARE = 256


def sha256(text: bytes) -> bytes:
    return hashlib.sha256(text).digest()


class Deduplicator:
    """Deduplicates the Parquet file or directory `source` as a stream, with state and ledger in shared `location`."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        location: str,
        digest: Callable[[bytes], bytes] = sha256,
    ):
        self._spark = spark
        self._source = source
        self._location = location
        self._digest = digest

    def start(
        self, trigger_seconds: float | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start or resume the stream. Without a trigger interval, it stops after processing all available data."""
        documents = stream_files(
            self._spark, self._source, DOCUMENT_COLUMNS, files_per_batch
        )
        hashed_docs = documents.select(
            "doc_id",
            text_checksum(),
            _row_locator(),
            _digest_column(self._digest).alias("digest"),
        )
        arrival = struct(current_timestamp().alias("batch_time"), "doc_id", "locator")
        by_digest = hashed_docs.select("digest", arrival.alias("arrival")).groupBy(
            "digest"
        )
        state = by_digest.agg(F.min("arrival").alias("first"), count("*").alias("seen"))
        # Union the streams so each micro-batch contains its documents and the state entries they updated.
        docs_and_state = hashed_docs.unionByName(state, allowMissingColumns=True)
        schedule = Schedule(
            f"{self._location}/state",
            trigger_seconds or 0,
            until_caught_up=trigger_seconds is None,
        )
        with settings(self._spark, ROCKSDB_STATE_STORE_CONF):
            return start_foreach_batch(
                docs_and_state, self._record, schedule, output_mode="update"
            )

    def catch_up(self, files_per_batch: int | None = None) -> "Deduplicator":
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self

    def ledger(self) -> DataFrame:
        """Return every processed row with its digest's `first_id`, plus `other_text` if it differs from that document."""
        return self._open_ledger().read()

    def groups(self) -> DataFrame:
        """Return each row with its duplicate `group`, `group_size`, `keep_id` (the group's max id) and `kept` flag."""
        rows = self.ledger().withColumn(
            "group", struct("first_id", "digest", "other_text")
        )
        group_stats = rows.groupBy("group").agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        joined = skew_aware_join(
            rows.select("doc_id", "text_check", "group"),
            group_stats,
            ["group"],
            "inner",
            spread_by=["doc_id"],
        )
        return joined.withColumn("kept", col("doc_id").eqNullSafe(col("keep_id")))

    def _open_ledger(self) -> LakeTable:
        return LakeTable(
            self._spark, f"{self._location}/ledger", Layout(LEDGER_COLUMNS)
        )

    def _record(self, rows: DataFrame, batch_id: BatchId) -> None:
        # Fully consume the batch even on replay; otherwise the state store would not advance.
        staged = ScratchTable(rows, "arrivals")
        new_docs = staged.rows.filter("seen IS NULL").drop("first", "seen")
        state_updates = staged.rows.filter("seen IS NOT NULL").select(
            "digest", "first", "seen"
        )
        matched = ScratchTable(
            skew_aware_join(
                new_docs, state_updates, ["digest"], "inner", spread_by=["locator"]
            ),
            "state-hits",
        )
        collisions = ScratchTable(
            self._differing(matched.rows.filter("locator != first.locator")),
            "collisions",
        )
        ledger_rows = matched.rows.join(collisions.rows, "locator", "left").withColumn(
            "first_id", col("first.doc_id")
        )
        self._open_ledger().append(ledger_rows, batch_id)
        for scratch in (staged, matched, collisions):
            scratch.discard()

    def _differing(self, hits: DataFrame) -> DataFrame:
        """Return `locator` and `other_text` for hash collisions: hits whose text differs from the first document's."""
        salted = hits.withColumn(
            "share", pmod(xxhash64("locator"), ceil(col("seen") / HITS_PER_SHARE))
        )
        first_seen = salted.select(
            "digest", "share", "first.locator", lit(False).alias("is_hit")
        ).distinct()
        locators = first_seen.union(
            salted.select("digest", "share", "locator", lit(True))
        )
        files = [
            _uri_to_glob(row.file)
            for row in locators.select("locator.file").distinct().collect()
        ]
        if not files:
            return hits.select("locator", lit(None).cast("binary").alias("other_text"))
        texts = (
            hits.sparkSession.read.schema(DOCUMENT_COLUMNS)
            .parquet(*files)
            .select(_row_locator(), "text")
        )
        fetched = texts.join(locators.hint("shuffle_hash"), "locator")
        fetched = fetched.withColumn(
            "text", sliced_text_udf(_normalise_texts, pa.binary())("text")
        )
        first_text = first("text").over(
            Window.partitionBy("digest", "share").orderBy("is_hit")
        )
        compared = fetched.withColumn("differs", col("text") != first_text)
        return compared.filter("differs").select(
            "locator", col("text").alias("other_text")
        )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest id. Texts are streamed from a scratch copy."""
    spark = documents.sparkSession
    staged = ScratchTable(select_id_and_text(documents), "documents")
    groups = (
        Deduplicator(spark, staged.path, new_scratch_path(spark, "exact-dedup"))
        .catch_up()
        .groups()
    )
    staged.discard()
    return deduplicate_by_group(documents, groups.filter("kept"))


def _row_locator() -> Column:
    return expr(
        "named_struct('file', _metadata.file_path, 'row', _metadata.row_index)"
    ).alias("locator")


def _uri_to_glob(uri: str) -> str:
    """Decode a file URI and escape glob characters, since Spark reports paths as URIs but reads them as globs."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(uri))


def _normalise_texts(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(texts.fill_null("")).cast(pa.binary())


def _digest_column(digest: Callable[[bytes], bytes]) -> Column:
    def compute_digests(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(digest, _normalise_texts(texts).to_numpy(zero_copy_only=False)),
            pa.binary(),
        )

    return sliced_text_udf(compute_digests, pa.binary())("text")
