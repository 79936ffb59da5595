"""Pack documents into training sequences of several allowed lengths, using variable-size best-fit decreasing.

A document is split only if it exceeds the maximum length, into full-length pieces and a remainder. Pieces are placed
longest first, each in the open sequence with the tightest fit. If none has room, a new sequence is opened with the
capacity that minimises the cost per token at its expected fill. Finally, each sequence is shrunk to the cheapest
capacity that holds its contents (Kang and Park, 2003).

Pieces are hash-partitioned into groups of about `group_pieces`, which are packed independently. Group size does not
grow with the corpus, and the result does not depend on how the input is partitioned.

Null or empty text is encoded as a single end token. Duplicate rows are packed once per occurrence, and rows with a null
id are packed normally. Ties in piece length are broken by id, and ties in cost by the smaller capacity.
"""

import bisect
import itertools
import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from lakeweir.llm.arrays import sizes_to_offsets, offsets_to_segment_ids
from lakeweir.llm.documents import text_checksum, text_slices
from lakeweir.llm.scratch import stored
from lakeweir.llm.tokenizer import (
    TEXT_BYTES_PER_BATCH,
    Encoder,
    Vocabulary,
    prepare_for_encoding,
)
from lakeweir.operators.joins import skew_aware_join

# Sequence cost in tokens: a fixed overhead, a linear term per position, and a quadratic term for attention.
LENGTH_COSTS = {
    length: 64 + length + length**2 / 65_536 for length in (512, 1024, 2048, 4096, 8192)
}

PIECES_PER_GROUP = 20_000

PLACEMENT_COLUMNS = (
    "sequence_id bigint, capacity int, sequence_tokens int, sequence_offset int,"
    " doc_id bigint, doc_offset bigint, n_tokens int"
)


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and `n_tokens` for each document. The count includes the end token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for chunk in (
                batch[rows] for rows in text_slices(batch["text"], TEXT_BYTES_PER_BATCH)
            ):
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "n_tokens": np.diff(encoder.encode(chunk["text"])[1]),
                    }
                )

    return prepare_for_encoding(documents).mapInArrow(
        count_partition, "doc_id bigint, n_tokens bigint"
    )


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    costs: Mapping[int, float] = LENGTH_COSTS,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Count the tokens in each document and compute their placements with `pack_lengths`."""
    return pack_lengths(count_tokens(documents, vocabulary), costs, group_pieces)


def pack_lengths(
    lengths: DataFrame,
    costs: Mapping[int, float] = LENGTH_COSTS,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign the tokens of each `(doc_id, n_tokens)` row to sequences whose allowed lengths are the keys of `costs`.

    Returns one row per piece: `n_tokens` tokens starting at `doc_offset` in `doc_id` are placed at `sequence_offset` in
    `sequence_id`. The sequence has length `capacity` and holds `sequence_tokens` tokens in total. Input rows with a
    zero or null token count produce no pieces.
    """
    totals = lengths.select(
        col("doc_id").cast("bigint"), col("n_tokens").cast("bigint").alias("total")
    )
    return _compute_placements(
        totals.withColumn("text_check", lit(0).cast("bigint")), costs, group_pieces
    ).drop("text_check")


def pack_tokens(
    documents: DataFrame,
    vocabulary: Vocabulary,
    costs: Mapping[int, float] = LENGTH_COSTS,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Return packed sequences: `sequence_id`, `capacity`, `sequence_tokens`, and `input_ids` padded with end tokens.

    `pieces` lists the `sequence_offset`, `doc_id` and `doc_offset` of each piece in order, so a trainer can build its
    attention mask. Each text is encoded once, and no row or group ever holds more than one sequence of tokens.
    """
    tokenized = stored(
        _tokenize_into_pieces(documents, vocabulary, _max_sequence_length(costs)),
        "token-pieces",
    )
    lengths = tokenized.filter("doc_offset = 0").select("doc_id", "text_check", "total")
    join_key = struct("doc_id", "text_check", "doc_offset").alias("piece")
    placements = stored(
        _compute_placements(lengths, costs, group_pieces).select("*", join_key),
        "placements",
    )
    tokens = tokenized.select(join_key, "ids").dropDuplicates(["piece"])
    placed_tokens = skew_aware_join(
        placements, tokens, ["piece"], "inner", spread_by=["sequence_id"]
    )

    piece_struct = struct(
        struct("sequence_offset", "doc_id", "doc_offset").alias("place"), "ids"
    )
    sequence_columns = ["sequence_id", "capacity", "sequence_tokens"]
    sequences = placed_tokens.groupBy(*sequence_columns).agg(
        sort_array(collect_list(piece_struct)).alias("members")
    )
    padding = array_repeat(
        lit(vocabulary.end_id), col("capacity") - col("sequence_tokens")
    )
    input_ids = concat(flatten("members.ids"), padding).alias("input_ids")
    return sequences.select(
        *sequence_columns, input_ids, col("members.place").alias("pieces")
    )


def _max_sequence_length(costs: Mapping[int, float]) -> int:
    if not costs or min(costs) < 1:
        raise ValueError("At least one length is needed, and all must be positive")
    return max(costs)


def _tokenize_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, max_length: int
) -> DataFrame:
    """Split each document's token `ids` into pieces of at most `max_length`, each with the document's token `total`."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for chunk in (
                batch[rows] for rows in text_slices(batch["text"], TEXT_BYTES_PER_BATCH)
            ):
                token_ids, token_offsets = encoder.encode(chunk["text"])
                piece_offsets = sizes_to_offsets(
                    -(-np.diff(token_offsets) // max_length)
                )
                row_indices = offsets_to_segment_ids(piece_offsets)
                doc_offset = (
                    np.arange(len(row_indices)) - piece_offsets[row_indices]
                ) * max_length
                split_offsets = np.append(
                    token_offsets[row_indices] + doc_offset, len(token_ids)
                ).astype(np.int32)
                columns = {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "text_check": chunk["text_check"].take(row_indices),
                    "total": np.diff(token_offsets)[row_indices],
                    "doc_offset": doc_offset,
                    "ids": pa.ListArray.from_arrays(
                        split_offsets, token_ids.astype(np.int32)
                    ),
                }
                yield pa.record_batch(columns)

    texts = prepare_for_encoding(documents).withColumn("text_check", text_checksum())
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id bigint, text_check bigint, total bigint, doc_offset bigint, ids array<int>",
    )


def _compute_placements(
    lengths: DataFrame, costs: Mapping[int, float], group_pieces: int
) -> DataFrame:
    """Pack `(doc_id, text_check, total)` rows, returning `PLACEMENT_COLUMNS` and `text_check` for each piece."""
    max_length = _max_sequence_length(costs)
    by_document = lengths.filter("total > 0").groupBy("doc_id", "text_check", "total")
    doc_counts = stored(by_document.agg(F.count("*").alias("copies")), "lengths")
    num_pieces = (
        doc_counts.agg(F.sum(col("copies") * ceil(col("total") / max_length))).first()[
            0
        ]
        or 1
    )
    num_groups = math.ceil(num_pieces / group_pieces)

    pieces = doc_counts.withColumn("copy", explode(sequence(lit(1), "copies")))
    pieces = pieces.withColumn(
        "doc_offset", explode(sequence(lit(0), col("total") - 1, lit(max_length)))
    )
    pieces = pieces.select(
        pmod(xxhash64("doc_id", "total", "copy", "doc_offset"), lit(num_groups)).alias(
            "group"
        ),
        "doc_id",
        "text_check",
        "doc_offset",
        least(col("total") - col("doc_offset"), lit(max_length))
        .cast("int")
        .alias("n_tokens"),
    )

    def pack_group(group: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending") for name in ("doc_id", "doc_offset", "text_check")
        ]
        group = group.sort_by([("n_tokens", "descending"), *tie_breakers])
        sequence_ids, offsets, token_counts = _best_fit_decreasing(
            group["n_tokens"].to_numpy().tolist(), costs
        )
        capacities = [
            min((costs[size], size) for size in costs if size >= count)[1]
            for count in token_counts
        ]
        placement = {
            "sequence_id": (group["group"].to_numpy() << 32) + sequence_ids,
            "capacity": np.array(capacities, np.int32)[sequence_ids],
            "sequence_tokens": np.array(token_counts, np.int32)[sequence_ids],
            "sequence_offset": np.array(offsets, np.int32),
        }
        return pa.table(
            placement
            | {
                name: group[name]
                for name in ("doc_id", "doc_offset", "n_tokens", "text_check")
            }
        )

    return pieces.groupBy("group").applyInArrow(
        pack_group, f"{PLACEMENT_COLUMNS}, text_check bigint"
    )


def _best_fit_decreasing(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Return each piece's sequence id and offset, and each sequence's token count. `lengths` must be descending."""
    sequence_ids, offsets, token_counts = [], [], []
    open_sequences: list[tuple[int, int]] = []
    ascending_lengths = lengths[::-1]
    prefix_sums = [0, *itertools.accumulate(ascending_lengths)]
    remaining_tokens, total_free_space = prefix_sums[-1], 0

    def estimate_fill(size: int, length: int) -> int:
        """Estimate a new sequence's token count: pieces of `length`, plus shorter ones that overflow the open ones."""
        remainder = size % length
        overflow = max(
            0,
            prefix_sums[bisect.bisect_right(ascending_lengths, remainder)]
            - total_free_space,
        )
        return min(remaining_tokens, size - remainder + min(remainder, overflow))

    for length in lengths:
        best_fit_index = bisect.bisect_left(open_sequences, (length, 0))
        if best_fit_index < len(open_sequences):
            free_space, sequence_id = open_sequences.pop(best_fit_index)
        else:
            _, free_space = min(
                (costs[size] / estimate_fill(size, length), size)
                for size in costs
                if size >= length
            )
            sequence_id, total_free_space = (
                len(token_counts),
                total_free_space + free_space,
            )
            token_counts.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(token_counts[sequence_id])
        token_counts[sequence_id] += length
        remaining_tokens, total_free_space = (
            remaining_tokens - length,
            total_free_space - length,
        )
        if free_space > length:
            bisect.insort(open_sequences, (free_space - length, sequence_id))
    return sequence_ids, offsets, token_counts
