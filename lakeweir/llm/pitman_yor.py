"""A hierarchical Pitman-Yor bigram language model (Teh, 2006), fitted on a full corpus by Gibbs sampling.

In the Chinese restaurant process representation, each context word has a restaurant whose customers are the tokens that
follow it and whose dishes are the distinct words. Each table is a customer in a parent restaurant shared by all
contexts. The parent's base distribution is uniform over the vocabulary plus one unknown word.

Given an auxiliary gamma variable per restaurant and the parent's dish weights, table counts can be sampled
independently for each dish. Each sweep therefore alternates between pair blocks, which sample their table counts, and
word blocks, which aggregate those counts, sample the parent's tables and resample the auxiliary variables. The strength
parameter of the context restaurants is sampled during burn-in. Afterwards, each restaurant's predictive probabilities
are averaged over the samples, backing off to the parent's average. The number of blocks scales with the corpus; nothing
is pruned, and only a few totals are collected to the driver.

Texts are split on ASCII whitespace, lowercased (A-Z only) and terminated with an end token. Tokens are identified by
64-bit hashes. A null or empty text yields only the end token, and duplicate rows are all counted. A model fitted on an
empty corpus contains only the unknown word. Results depend on the texts and the seed, not on row order or partitioning.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from lakeweir.llm.blocks import (
    MESSAGE_COLUMNS,
    Arrays,
    GridPartitioner,
    BlockMessage,
    BlockRouter,
    messages_to_batch,
    group_by_block,
    concat_parts,
    pack_arrays,
    pair_hashes,
    token_hashes,
    unpack,
)
from lakeweir.llm.documents import select_id_and_text, text_slices
from lakeweir.llm.scratch import ScratchTable, stored
from lakeweir.llm.seating import STRENGTHS, sample_tables, strength_log_likelihoods
from lakeweir.operators.joins import union_all

DISCOUNT = 0.75
PARENT_STRENGTH = 1.0
BURN_IN = 3
SAMPLES = 3

TEXT_BYTES_PER_BLOCK = 10 << 20
TEXT_BYTES_PER_BATCH = 6 << 20
PARTS_TO_MERGE = 4

# A message's tag is either the sender's block id or one of these payload types.
COUNTS, SUMS, TOTALS = -1, -2, -3


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted model in backoff form: a text's log10 probability is the sum of its word and pair `weights`.

    `weights` has one row per `block`, with its count of training `tokens` and a `payload` of sorted keys and values.
    """

    weights: DataFrame
    grid: GridPartitioner
    tokens: int
    words: int
    strength: float
    unknown_weight: float


@dataclass(frozen=True)
class _SweepState:
    """Sampler state shared by all blocks. A dish's parent probability is `(weight + base_weight) / total_weight`."""

    grid: GridPartitioner
    seed: int
    discount: float
    burn_in: int
    samples: int
    number: int = 0
    strength: float = 1.0
    parent_appeal: float = 0.0
    base_weight: float = 1.0
    total_weight: float = 1.0

    @property
    def share(self) -> float:
        """The weight of this sweep in the sample averages, or zero during burn-in."""
        return (self.number >= self.burn_in) / self.samples

    @property
    def is_last(self) -> bool:
        return self.number == self.burn_in + self.samples - 1

    def random(self, *stream_ids: int) -> np.random.Generator:
        return np.random.default_rng(
            [self.seed, self.number, len(stream_ids), *stream_ids]
        )


def fit_pitman_yor(
    documents: DataFrame,
    discount: float = DISCOUNT,
    burn_in: int = BURN_IN,
    samples: int = SAMPLES,
    seed: int = 0,
    text_bytes_per_block: int = TEXT_BYTES_PER_BLOCK,
) -> PitmanYorModel:
    """Fit the model by Gibbs sampling. The first sweep assigns one table per dish, which is the Kneser-Ney model."""
    if not 0 < discount < 1 or min(burn_in, samples) < 1:
        raise ValueError(
            "The discount must lie between 0 and 1, and burn-in and sampling each need a sweep"
        )
    texts = select_id_and_text(documents).select("text")
    text_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    sweep = _SweepState(
        GridPartitioner(math.ceil(math.sqrt(text_bytes / text_bytes_per_block))),
        seed,
        discount,
        burn_in,
        samples,
    )
    is_pair_block = col("block") < sweep.grid.pair_blocks

    counts = ScratchTable(_count_pairs(texts, sweep.grid), "pair-counts")
    state: list[ScratchTable] = []
    for iteration in range(burn_in + samples):
        sweep = replace(sweep, number=iteration)
        messages = union_all(table.rows for table in [counts, *state])
        context_state = ScratchTable(
            _in_blocks(
                messages.filter(is_pair_block), partial(_sample_context_tables, sweep)
            ),
            "context-seating",
        )
        previous_sums = [table.rows.filter(col("tag") == SUMS) for table in state[1:]]
        word_messages = union_all([context_state.rows, *previous_sums]).filter(
            ~is_pair_block
        )
        parent_state = ScratchTable(
            _in_blocks(word_messages, partial(_sample_parent_tables, sweep)),
            "parent-seating",
        )
        for table in state:
            table.discard()
        state = [context_state, parent_state]
        totals = _sum_totals(parent_state.rows, sweep.grid.side)
        sweep = _sample_global_state(sweep, totals)

    messages = union_all(table.rows for table in [counts, *state]).filter(
        is_pair_block | (col("tag") == SUMS)
    )
    weights = stored(
        _in_blocks(
            messages, partial(_compute_backoff_weights, sweep)
        ).withColumnRenamed("tag", "tokens"),
        "model",
    )
    for table in [counts, *state]:
        table.discard()
    unknown_weight = math.log10(sweep.base_weight / sweep.total_weight)
    return PitmanYorModel(
        weights,
        sweep.grid,
        int(totals[0]),
        int(totals[1]),
        sweep.strength,
        unknown_weight,
    )


def _count_pairs(texts: DataFrame, grid: GridPartitioner) -> DataFrame:
    router = BlockRouter(
        grid.pair_blocks, _aggregate_pairs, partial(_pairs_to_entries, grid)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"], TEXT_BYTES_PER_BATCH):
                words, _ = token_hashes(batch["text"][rows])
                yield router.send(
                    _build_pair_entries(
                        grid, np.roll(words, 1), words, np.ones(len(words), np.uint8)
                    )
                )

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts = []
        for entries in router.received(batches):
            if len(parts) == PARTS_TO_MERGE:
                parts = [_pairs_to_entries(grid, _aggregate_pairs(concat_parts(parts)))]
            parts.append(entries)
        yield messages_to_batch(
            [
                (
                    key[0].as_py(),
                    COUNTS,
                    pack_arrays(**_aggregate_pairs(concat_parts(parts))),
                )
            ]
        )

    return (
        router.relayed(texts.mapInArrow(count_partition, MESSAGE_COLUMNS))
        .groupBy("block")
        .applyInArrow(merge_counts, MESSAGE_COLUMNS)
    )


def _build_pair_entries(
    grid: GridPartitioner,
    contexts: np.ndarray,
    words: np.ndarray,
    customers: np.ndarray,
) -> Arrays:
    return {
        "block": grid.of_pairs(contexts, words),
        "contexts": contexts,
        "words": words,
        "customers": customers,
    }


def _aggregate_pairs(entries: Arrays) -> Arrays:
    """Sum the counts of each distinct pair, dictionary-encoding its context and word."""
    contexts, context_indices = np.unique(entries["contexts"], return_inverse=True)
    words, word_indices = np.unique(entries["words"], return_inverse=True)
    pairs, pair_indices = np.unique(
        context_indices * len(words) + word_indices, return_inverse=True
    )
    context_indices, word_indices = np.divmod(pairs, len(words))
    dishes = np.bincount(context_indices)
    customers = np.bincount(pair_indices, entries["customers"]).astype(np.int64)
    return {
        "contexts": contexts,
        "dishes": dishes,
        "words": words,
        "word_at": word_indices,
        "customers": customers,
    }


def _pairs_to_entries(grid: GridPartitioner, pairs: Arrays) -> Arrays:
    return _build_pair_entries(grid, *_pair_words(pairs), pairs["customers"])


def _pair_words(pairs: Arrays) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.repeat(pairs["contexts"], pairs["dishes"]),
        pairs["words"][pairs["word_at"]],
    )


def _sum_totals(messages: DataFrame, num_partitions: int) -> np.ndarray:
    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = sum(
                unpack(payload)["totals"] for payload in batch["payload"].to_pylist()
            )
            yield pa.record_batch({"totals": [totals]})

    partial_sums = (
        messages.filter(col("tag") == TOTALS)
        .coalesce(num_partitions)
        .mapInArrow(sum_batches, "totals array<double>")
        .collect()
    )
    return np.sum(
        [np.zeros(4 + len(STRENGTHS)), *(row.totals for row in partial_sums)], axis=0
    )


def _in_blocks(
    messages: DataFrame,
    block_fn: Callable[[int, dict[int, Arrays]], Iterator[BlockMessage]],
) -> DataFrame:
    """Group messages by block and apply `block_fn` to each block's payloads, keyed by tag."""

    def process_block(group: pa.Table) -> pa.Table:
        inbox = dict(
            zip(group["tag"].to_pylist(), map(unpack, group["payload"].to_pylist()))
        )
        return pa.table(
            messages_to_batch(list(block_fn(group["block"][0].as_py(), inbox)))
        )

    return messages.groupBy("block").applyInArrow(process_block, MESSAGE_COLUMNS)


def _sample_context_tables(
    sweep: _SweepState, block: int, inbox: dict[int, Arrays]
) -> Iterator[BlockMessage]:
    """Sample a pair block's table counts and send the per-context and per-dish totals to the word blocks."""
    pairs = inbox[COUNTS]
    customers = pairs["customers"]
    tables = np.ones(len(pairs["customers"]), np.int64)
    if sweep.number:
        tables = sample_tables(
            customers,
            _new_table_weights(sweep, inbox),
            sweep.discount,
            sweep.random(block),
        )
    if sweep.share:
        yield block, SUMS, pack_arrays(
            tables=tables + inbox.get(SUMS, {}).get("tables", 0)
        )

    context_offsets = np.cumsum(pairs["dishes"]) - pairs["dishes"]
    words = np.concatenate([pairs["contexts"], pairs["words"]])
    # Only context entries have customer counts, so pad the dish entries with zeros.
    customer_totals = np.pad(
        np.add.reduceat(customers, context_offsets), (0, len(pairs["words"]))
    )
    table_totals = np.concatenate(
        [
            np.add.reduceat(tables, context_offsets),
            np.bincount(pairs["word_at"], tables).astype(np.int64),
        ]
    )
    for receiver, indices in group_by_block(sweep.grid.of_words(words)):
        yield receiver, block, pack_arrays(
            words=words[indices],
            customers=customer_totals[indices],
            tables=table_totals[indices],
        )


def _new_table_weights(sweep: _SweepState, inbox: dict[int, Arrays]) -> np.ndarray:
    """For each pair, multiply the context's new-table weight by the word's parent probability."""
    pairs = inbox[COUNTS]
    weights = np.empty(len(pairs["contexts"]) + len(pairs["words"]))
    for sender, indices in group_by_block(
        sweep.grid.of_words(np.concatenate([pairs["contexts"], pairs["words"]]))
    ):
        weights[indices] = inbox[sender]["weights"]
    context_weights, dish_weights = np.split(weights, [len(pairs["contexts"])])
    return (
        np.repeat(context_weights, pairs["dishes"])
        * ((dish_weights + sweep.base_weight) / sweep.total_weight)[pairs["word_at"]]
    )


def _sample_parent_tables(
    sweep: _SweepState, block: int, inbox: dict[int, Arrays]
) -> Iterator[BlockMessage]:
    """Sample a word block's parent table counts and reply with sampled weights, or their means on the last sweep."""
    previous_sums = inbox.pop(SUMS, {})
    discount = sweep.discount
    rng = sweep.random(block)
    entries = concat_parts(list(inbox.values()))
    words, word_indices = np.unique(entries["words"], return_inverse=True)
    is_context = entries["customers"] > 0
    customers, tables, parent_customers = (
        np.bincount(word_indices, values).astype(np.int64)
        for values in (
            entries["customers"],
            entries["tables"] * is_context,
            entries["tables"] * ~is_context,
        )
    )
    parent_tables = sample_tables(
        parent_customers, np.full(len(words), sweep.parent_appeal), discount, rng
    )

    context_weights = sweep.strength + discount * tables
    dish_weights = parent_customers - discount * parent_tables
    current = {
        "new_table": context_weights,
        "dish": dish_weights,
        "parent_tables": parent_tables,
    }
    means = {
        name: previous_sums.get(name, 0) + sweep.share * values
        for name, values in current.items()
    }
    if sweep.share:
        yield block, SUMS, pack_arrays(words=words, customers=customers, **means)
    if sweep.is_last:
        context_weights, dish_weights, parent_tables = means.values()
    else:
        context_weights = discount * rng.gamma(context_weights / discount)
        dish_weights = rng.gamma(dish_weights)

    weights = np.where(
        is_context, context_weights[word_indices], dish_weights[word_indices]
    ).astype(np.float32)
    end_offsets = np.cumsum([len(payload["words"]) for payload in inbox.values()])
    for receiver, reply in zip(inbox, np.split(weights, end_offsets)):
        yield receiver, block, pack_arrays(weights=reply)
    totals = [customers.sum(), len(words), parent_tables.sum(), dish_weights.sum()]
    totals = np.append(totals, strength_log_likelihoods(customers, tables, discount))
    # Round to multiples of 1/4096 so the floating-point sum does not depend on summation order.
    yield block, TOTALS, pack_arrays(totals=np.rint(totals * 4096) / 4096)


def _sample_global_state(sweep: _SweepState, totals: np.ndarray) -> _SweepState:
    """Sample the variables shared by all blocks."""
    _, vocab_size, parent_tables, dish_weight, *log_likelihoods = totals
    rng = sweep.random()
    base_prob = 1 / (vocab_size + 1)
    new_table_weight = PARENT_STRENGTH + sweep.discount * parent_tables
    if sweep.number < sweep.burn_in:
        sweep = replace(
            sweep,
            strength=float(
                STRENGTHS[np.argmax(log_likelihoods + rng.gumbel(size=len(STRENGTHS)))]
            ),
        )
    if not sweep.is_last:
        sweep = replace(
            sweep,
            parent_appeal=sweep.discount
            * rng.gamma(new_table_weight / sweep.discount)
            * base_prob,
        )
        new_table_weight = rng.gamma(new_table_weight)
    return replace(
        sweep,
        base_weight=new_table_weight * base_prob,
        total_weight=new_table_weight + dish_weight,
    )


def _compute_backoff_weights(
    sweep: _SweepState, block: int, inbox: dict[int, Arrays]
) -> Iterator[BlockMessage]:
    """Compute log10 weights: parent probability times backoff factor for words, and gain over backoff for pairs."""
    sums = inbox[SUMS]
    if block < sweep.grid.pair_blocks:
        customers = inbox[COUNTS]["customers"]
        keys = pair_hashes(*_pair_words(inbox[COUNTS]))
        gain = 1 + (
            customers - sweep.discount * sums["tables"] / sweep.samples
        ) / _new_table_weights(sweep, inbox)
        order = np.argsort(keys)
        yield block, customers.sum(), pack_arrays(
            keys=keys[order], weights=np.log10(gain[order]).astype(np.float32)
        )
    else:
        customers = sums["customers"]
        parent_probs = (sums["dish"] + sweep.base_weight) / sweep.total_weight
        backoff = sums["new_table"] / (sweep.strength + customers)
        yield block, customers.sum(), pack_arrays(
            keys=sums["words"],
            weights=np.log10(parent_probs * backoff),
            counts=customers,
        )
