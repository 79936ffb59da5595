"""Cache model call results to avoid paying again for duplicate texts and reruns.

A call can fail in two ways. An `OSError`, such as a lost connection, a timeout or a busy service, is transient unless
its HTTP status is non-retryable: nothing is cached, and the next run retries the text. Any other error is permanent
and is cached as a `refusal` in place of a result. In both cases the remaining texts are still processed.
"""

import math
import time
from collections.abc import Callable, Iterator, Sequence
from http import HTTPStatus
from urllib.error import HTTPError

import pyarrow as pa
from pyspark.accumulators import AccumulatorParam
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, pmod, sha2, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from lakeweir.operators.joins import skew_aware_join, prefilter_by_keys
from lakeweir.retrieval.models import Embedder, GenerationSettings, LanguageModel
from lakeweir.session import cached
from lakeweir.sources.layout import Layout
from lakeweir.sources.table import LakeTable

# Circuit breaker: once every call has failed for this long, a task assumes the service is down and stops calling.
OUTAGE_SECONDS = 300

# HTTP statuses that mean the service rejected the input itself.
NON_RETRYABLE_STATUSES = (
    HTTPStatus.BAD_REQUEST,
    HTTPStatus.REQUEST_ENTITY_TOO_LARGE,
    HTTPStatus.UNPROCESSABLE_ENTITY,
)

# Commit in batches of about this many texts to limit the work lost if the job fails.
TEXTS_PER_COMMIT = 1_000_000


class ModelCallError(RuntimeError):
    """Some calls failed with transient errors. Other results are cached, so a rerun retries only the missing ones."""


class _FirstMessageAccumulatorParam(AccumulatorParam):
    def zero(self, value: str) -> str:
        return ""

    def addInPlace(self, acc: str, other: str) -> str:
        return acc or other


class ModelCallCache:
    """A table-backed cache of `call` results, keyed by a hash of the service description and the full text.

    `concurrency` is the number of tasks that call the service, by default one per cluster core.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        service: str,
        call: Callable[[list[str]], Sequence],
        result_type: str,
        texts_per_call: int,
        concurrency: int | None = None,
    ):
        columns = {"request": "string", "result": result_type, "refusal": "string"}
        self.table = LakeTable(spark, location, Layout(columns, key=("request",)))
        self._service = service
        self._call = call
        self._texts_per_call = texts_per_call
        self._concurrency = concurrency or spark.sparkContext.defaultParallelism

    def attach(
        self,
        rows: DataFrame,
        text_column: str,
        result_column: str,
        row_key: Sequence[str],
    ) -> DataFrame:
        """Add each text's result or `refusal`, calling the model only on cache misses. `rows` should be persisted."""
        requests = rows.withColumn(
            "request", sha2(concat(lit(f"{self._service}\n"), text_column), 256)
        )
        self._call_for_missing(
            requests.select("request", col(text_column).alias("text"))
        )
        results = self.table.read().withColumnRenamed("result", result_column)
        return skew_aware_join(
            requests, results, ["request"], "left", spread_by=row_key
        ).drop("request")

    def forget_refusals(self) -> None:
        """Evict cached refusals so those texts are retried, for instance after the service has raised a limit."""
        self.table.overwrite(self.table.read().where("refusal IS NULL"))

    def _call_for_missing(self, requests: DataFrame) -> None:
        stored = self.table.read()
        first_error = self.table.spark.sparkContext.accumulator(
            "", _FirstMessageAccumulatorParam()
        )
        batch_caller = _make_batch_caller(
            self._call,
            self._texts_per_call,
            to_arrow_schema(stored.schema),
            first_error.add,
        )
        texts = requests.where(col("text").isNotNull()).distinct()
        cached_keys = prefilter_by_keys(stored.select("request"), requests, ["request"])
        with cached(texts.join(cached_keys, "request", "left_anti")) as cache_misses:
            commit_count = math.ceil(cache_misses.count() / TEXTS_PER_COMMIT)
            for commit_no in range(commit_count):
                batch = cache_misses.where(
                    pmod(xxhash64("request"), lit(commit_count)) == commit_no
                )
                self.table.append(
                    batch.repartition(self._concurrency, "request").mapInArrow(
                        batch_caller, stored.schema
                    )
                )
        if first_error.value:
            raise ModelCallError(
                f"Some texts got no result from {self._service}, for example: {first_error.value}"
            )


def _is_transient_error(error: Exception) -> bool:
    return isinstance(error, OSError) and not (
        isinstance(error, HTTPError) and error.code in NON_RETRYABLE_STATUSES
    )


def _make_batch_caller(
    call: Callable[[list[str]], Sequence],
    texts_per_call: int,
    schema: pa.Schema,
    report_outage: Callable[[str], None],
) -> Callable:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        failing_since = None

        def call_model(group: list[dict]) -> list[dict]:
            """Call the model for a group of texts, bisecting the group on error to isolate the failing texts."""
            nonlocal failing_since
            if (
                failing_since is not None
                and time.monotonic() - failing_since >= OUTAGE_SECONDS
            ):
                return []
            try:
                results = call([entry["text"] for entry in group])
                responses = [
                    {**entry, "result": result}
                    for entry, result in zip(group, results, strict=True)
                ]
            except Exception as error:
                message, is_transient = (
                    f"{type(error).__name__}: {error}",
                    _is_transient_error(error),
                )
            else:
                failing_since = None
                return responses
            failing_since = (
                (failing_since or time.monotonic()) if is_transient else None
            )
            if len(group) > 1:
                responses = call_model(group[: len(group) // 2]) + call_model(
                    group[len(group) // 2 :]
                )
            else:
                responses = [] if is_transient else [{**group[0], "refusal": message}]
            if is_transient and len(responses) < len(group):
                report_outage(message)
            return responses

        for batch in batches:
            entries = batch.to_pylist()
            groups = (
                entries[start : start + texts_per_call]
                for start in range(0, len(entries), texts_per_call)
            )
            yield pa.RecordBatch.from_pylist(
                [entry for group in groups for entry in call_model(group)], schema
            )

    return process_batches


def open_embedding_cache(
    spark: SparkSession,
    location: str,
    embedder: Embedder,
    concurrency: int | None = None,
) -> ModelCallCache:
    """Open an embedding cache that sends up to 64 texts per call."""
    return ModelCallCache(
        spark, location, embedder.name, embedder.embed, "array<float>", 64, concurrency
    )


def open_completion_cache(
    spark: SparkSession,
    location: str,
    model: LanguageModel,
    settings: GenerationSettings = GenerationSettings(),
    concurrency: int | None = None,
) -> ModelCallCache:
    """Open a completion cache. The model name and generation settings are part of the cache key."""

    def complete_batch(prompts: list[str]) -> list[str]:
        return [model.complete(prompt, settings) for prompt in prompts]

    return ModelCallCache(
        spark,
        location,
        f"{model.name} {settings}",
        complete_batch,
        "string",
        1,
        concurrency,
    )
