"""Score documents with a Pitman-Yor model that is too large to broadcast.

Tokens are shuffled to the model's blocks, which each return one partial sum per document. A block is replicated across
tasks if very frequent words skew its load, or if there is far more text to score than the model was fitted on.

Null or empty text is scored as a single end token. Every input row produces one output row, including duplicates and
rows with a null id.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, lit, octet_length, sequence

from lakeweir.llm.arrays import run_start_mask, sizes_to_offsets, offsets_to_segment_ids
from lakeweir.llm.blocks import (
    MESSAGE_COLUMNS,
    Arrays,
    GridPartitioner,
    BlockRouter,
    rebatch_parts,
    pair_hashes,
    token_hashes,
    unpack,
)
from lakeweir.llm.documents import ROW_KEY, select_keyed_documents, text_slices
from lakeweir.llm.pitman_yor import (
    TEXT_BYTES_PER_BATCH,
    TEXT_BYTES_PER_BLOCK,
    PitmanYorModel,
)
from lakeweir.llm.scratch import stored
from lakeweir.operators.joins import union_all

PASSES = 3

# Blocks are replicated so that each replica handles at most this multiple of the average token load.
SKEW_FACTOR = 2

SUM_COLUMNS = {
    "n_tokens": "bigint",
    "n_known": "bigint",
    "log_counts": "double",
    "weight": "double",
}


def score_documents(
    documents: DataFrame, model: PitmanYorModel, passes: int = PASSES
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `score` (log10 probability) and `perplexity` for each document.

    `base_score` is the score under a unigram baseline with add-0.5 smoothing. The blocks are processed in `passes`
    jobs, so shuffle files hold only about 1/`passes` of the model and the tokens at a time.
    """
    if passes < 1:
        raise ValueError("At least one pass is needed")
    keyed_docs = select_keyed_documents(documents)
    size_aggs = count("*").alias("repeats"), F.sum(octet_length("text")).alias("bytes")
    distinct_docs = stored(
        keyed_docs.groupBy("doc_id", *ROW_KEY).agg(*size_aggs), "scored-rows"
    )
    num_shards = max(
        model.grid.pair_blocks,
        (distinct_docs.agg(F.sum("bytes")).first()[0] or 0) // TEXT_BYTES_PER_BLOCK,
    )
    skew_threshold = max(1, SKEW_FACTOR * model.tokens) / num_shards
    blocks = model.weights.withColumn("copies", ceil(col("tokens") / skew_threshold))
    replica_counts = dict(
        blocks.filter("copies > 1").select("block", "copies").collect()
    )
    replicas = blocks.select(
        "block", explode(sequence(lit(0), col("copies") - 1)).alias("copy"), "payload"
    )
    sum_aggs = [F.sum(name).alias(name) for name in SUM_COLUMNS]
    request_router = BlockRouter(
        2 * model.grid.pair_blocks, _encode_request, _decode_request, replica_counts
    )
    response_router = BlockRouter(num_shards)

    partial_scores = []
    for pass_index in range(min(passes, request_router.blocks)):
        build_requests = partial(
            _build_lookup_requests, model.grid, request_router, pass_index, passes
        )
        requests = request_router.relayed(
            keyed_docs.mapInArrow(build_requests, MESSAGE_COLUMNS)
        ).withColumn("is_request", lit(True))
        messages = (
            replicas.filter(col("block") % passes == pass_index)
            .withColumn("is_request", lit(False))
            .union(requests)
        )
        sorted_messages = messages.repartition("block", "copy").sortWithinPartitions(
            "block", "is_request"
        )
        responses = response_router.relayed(
            sorted_messages.mapInArrow(
                partial(_process_lookup_requests, model.grid, response_router),
                MESSAGE_COLUMNS,
            )
        )
        schema = "key_id bigint, key_check int, " + ", ".join(
            map(" ".join, SUM_COLUMNS.items())
        )
        sorted_responses = responses.repartition("block").sortWithinPartitions("block")
        partial_scores.append(
            stored(
                sorted_responses.mapInArrow(
                    partial(_aggregate_responses, response_router), schema
                ),
                "partial-scores",
            )
        )

    totals = distinct_docs.join(
        union_all(partial_scores).groupBy(*ROW_KEY).agg(*sum_aggs), ROW_KEY
    )
    per_row_totals = totals.withColumns(
        {
            name: (col(name) / col("repeats")).cast(dtype)
            for name, dtype in SUM_COLUMNS.items()
        }
    )
    num_tokens = col("n_tokens")
    num_unknown = col("n_tokens") - col("n_known")
    base_score = (
        col("log_counts")
        + num_unknown * math.log10(0.5)
        - num_tokens * math.log10(model.tokens + 0.5 * (model.words + 1))
    )
    score = col("weight") + num_unknown * model.unknown_weight
    return per_row_totals.withColumn(
        "repeat", explode(sequence(lit(1), "repeats"))
    ).select(
        "doc_id",
        "n_tokens",
        "n_known",
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / num_tokens).alias("perplexity"),
    )


def _build_lookup_requests(
    grid: GridPartitioner,
    route: BlockRouter,
    number: int,
    passes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each document's bigram and unigram lookup requests for the blocks in pass `number`."""
    in_pass = np.arange(route.blocks) % passes == number
    for batch in batches:
        for chunk in (
            batch[rows] for rows in text_slices(batch["text"], TEXT_BYTES_PER_BATCH)
        ):
            words, token_offsets = token_hashes(chunk["text"])
            contexts, row_indices = np.roll(words, 1), offsets_to_segment_ids(
                token_offsets
            )
            bigram_lookups = grid.of_pairs(contexts, words), pair_hashes(
                contexts, words
            )
            for block_ids, keys in (bigram_lookups, (grid.of_words(words), words)):
                selected = np.flatnonzero(in_pass[block_ids])
                doc_keys = {
                    name: chunk[name].to_numpy()[row_indices[selected]]
                    for name in ROW_KEY
                }
                yield route.send(
                    {"block": block_ids[selected], "keys": keys[selected], **doc_keys}
                )


def _encode_request(entries: Arrays) -> Arrays:
    """Dictionary-encode the lookup keys and run-length encode the document keys."""
    unique_keys, key_indices = np.unique(entries["keys"], return_inverse=True)
    doc_starts = _document_starts(entries)
    doc_keys = {name: entries[name][doc_starts] for name in ROW_KEY}
    run_lengths = np.diff(doc_starts, append=len(key_indices))
    return {
        "block": entries["block"],
        "keys": unique_keys,
        "key_at": key_indices,
        "sizes": run_lengths,
        **doc_keys,
    }


def _decode_request(request: Arrays) -> Arrays:
    doc_keys = {name: np.repeat(request[name], request["sizes"]) for name in ROW_KEY}
    return {
        "block": request["block"],
        "keys": request["keys"][request["key_at"]],
        **doc_keys,
    }


def _document_starts(entries: Arrays) -> np.ndarray:
    return np.flatnonzero(
        np.logical_or(*(run_start_mask(entries[name]) for name in ROW_KEY))
    )


def _process_lookup_requests(
    grid: GridPartitioner, route: BlockRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute partial sums per request. Each model block sorts just before its requests, so only one is in memory."""

    def generate_responses() -> Iterator[Arrays]:
        block_cache: dict[int, Arrays] = {}
        for batch in batches:
            for block_id, payload, is_request in zip(
                batch["block"].to_pylist(), batch["payload"], batch["is_request"]
            ):
                arrays = unpack(payload.as_py())
                if is_request.as_py():
                    sums = _partial_sums(
                        arrays,
                        block_cache.get(block_id),
                        of_words=block_id >= grid.pair_blocks,
                    )
                    doc_keys = {name: arrays[name] for name in ROW_KEY}
                    yield {
                        "block": doc_keys["key_check"] % route.blocks,
                        **doc_keys,
                        **sums,
                    }
                else:
                    block_cache = {block_id: arrays}

    return map(route.send, rebatch_parts(generate_responses()))


def _partial_sums(request: Arrays, block: Arrays | None, of_words: bool) -> Arrays:
    keys = request["keys"]
    doc_starts = sizes_to_offsets(request["sizes"])[:-1]
    sums = {
        name: np.zeros(len(doc_starts), np.int64 if dtype == "bigint" else np.float64)
        for name, dtype in SUM_COLUMNS.items()
    }
    sums["n_tokens"] += of_words * request["sizes"]
    if block:
        indices = np.searchsorted(block["keys"], keys).clip(max=len(block["keys"]) - 1)
        values = {"weight": block["weights"][indices].astype(np.float64)}
        if of_words:
            values |= {
                "n_known": 1,
                "log_counts": np.log10(block["counts"][indices] + 0.5),
            }
        is_match = block["keys"][indices] == keys
        sums |= {
            name: np.add.reduceat((is_match * value)[request["key_at"]], doc_starts)
            for name, value in values.items()
        }
    return sums


def _aggregate_responses(
    route: BlockRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the responses by document before emitting them as rows."""
    for responses in route.received(batches):
        order = np.argsort(
            responses["key_id"] * np.int64(1 << 32) + responses["key_check"]
        )
        doc_keys = {name: responses[name][order] for name in ROW_KEY}
        doc_starts = _document_starts(doc_keys)
        sums = {
            name: np.add.reduceat(responses[name][order], doc_starts)
            for name in SUM_COLUMNS
        }
        yield pa.record_batch(
            {name: values[doc_starts] for name, values in doc_keys.items()} | sums
        )
