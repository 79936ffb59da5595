"""Hash-partition words and word pairs into blocks, and shuffle them as compressed arrays instead of individual rows."""

import marshal
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakeweir.llm.arrays import (
    NOT_SPACE,
    WordSpans,
    run_start_mask,
    find_words,
    flatten_to_bytes,
    sizes_to_offsets,
    splitmix64_finalize,
)
from lakeweir.llm.documents import text_slices
from lakeweir.operators.sizing import get_shuffle_partitions

# End-of-text marker. When used as a context, it marks the start of a text.
END_TOKEN_HASH = xxhash.xxh64_intdigest(b"")

# Longer words are hashed one at a time.
SHORT_WORD_BYTES = 32
HASH_BATCH_BYTES = 1 << 18

# Each task routes about ENTRIES_PER_BATCH entries at a time to at most FAN_OUT destinations, to keep messages large.
ENTRIES_PER_BATCH = 500_000
FAN_OUT = 512

# A message carries packed arrays to a block. The meaning of `tag` depends on the exchange.
MESSAGE_SCHEMA = pa.schema(
    [("block", pa.int64()), ("tag", pa.int64()), ("payload", pa.binary())]
)
MESSAGE_COLUMNS = "block bigint, tag bigint, payload binary"

Arrays = dict[str, np.ndarray]
BlockMessage = tuple[int, int, bytes]


@dataclass(frozen=True)
class GridPartitioner:
    """Partitions pairs over a square grid of blocks: the context hash selects the row and the word hash the column.

    This spreads a frequent word's pairs across `side` blocks. Single words use a second grid, numbered after the
    first, in which each block exchanges data with only one row and one column of the pair grid.
    """

    side: int

    @property
    def pair_blocks(self) -> int:
        return self.side**2

    def of_pairs(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        return self._line(contexts) * self.side + self._line(words)

    def of_words(self, words: np.ndarray) -> np.ndarray:
        return self.pair_blocks + self.of_pairs(words, words >> np.uint64(32))

    def _line(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes.view(np.int64) & 0xFFFFFFFF) * self.side >> 32


@dataclass(frozen=True)
class BlockRouter:
    """Routes entries, given as equal-length arrays, to one of `blocks` blocks according to their `block` value.

    If there are so many blocks that per-block messages would be too small, entries are first shuffled to a range of
    blocks and then routed again. `compact` and `expand` encode and decode a message's entries for the shuffle.
    Messages for a block listed in `copies` are tagged with the index of one of its copies.
    """

    blocks: int
    compact: Callable[[Arrays], Arrays] = dict
    expand: Callable[[Arrays], Arrays] = dict
    copies: Mapping[int, int] = field(default_factory=dict)
    fan_out: int = field(default_factory=lambda: FAN_OUT)

    @property
    def _range_sizes(self) -> list[int]:
        hops = max(1, math.ceil(math.log(self.blocks, self.fan_out)))
        return [
            math.ceil(self.blocks ** (1 / hops)) ** remaining_hops
            for remaining_hops in reversed(range(hops))
        ]

    def send(self, entries: Arrays, hop: int = 0) -> pa.RecordBatch:
        range_size = self._range_sizes[hop]
        # Tag by the sender's partition id: unlike message content, it is stable when a lost partition is recomputed.
        messages = []
        partition_id = TaskContext.get().partitionId()
        for dest, indices in group_by_block(entries["block"] // range_size):
            payload = pack_arrays(
                **self.compact(
                    {name: values[indices] for name, values in entries.items()}
                )
            )
            messages.append(
                (
                    dest,
                    (
                        partition_id % self.copies.get(dest, 1)
                        if range_size == 1
                        else partition_id
                    ),
                    payload,
                )
            )
        return messages_to_batch(messages)

    def relayed(self, messages: DataFrame) -> DataFrame:
        """Shuffle the output of `send` through the remaining hops until each message targets a single block."""
        for hop, range_size in enumerate(self._range_sizes[:-1], 1):
            tasks_per_range = math.ceil(
                4
                * get_shuffle_partitions(messages.sparkSession)
                * range_size
                / self.blocks
            )
            shuffled_df = messages.repartition(
                "block", col("tag") % tasks_per_range
            ).sortWithinPartitions("block")
            messages = shuffled_df.mapInArrow(
                partial(self._relay, hop), MESSAGE_COLUMNS
            )
        return messages

    def received(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        return rebatch_parts(
            self.expand(unpack(payload.as_py()))
            for batch in batches
            for payload in batch["payload"]
        )

    def _relay(
        self, hop: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return (self.send(entries, hop) for entries in self.received(batches))


def messages_to_batch(messages: list[BlockMessage]) -> pa.RecordBatch:
    return pa.record_batch(
        [[message[i] for message in messages] for i in range(len(MESSAGE_SCHEMA))],
        MESSAGE_SCHEMA,
    )


def concat_parts(parts: list[Arrays]) -> Arrays:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def rebatch_parts(parts: Iterable[Arrays]) -> Iterator[Arrays]:
    """Concatenate consecutive parts into batches of at least `ENTRIES_PER_BATCH` entries. The last may be smaller."""
    buffer, num_entries = [], 0
    for part in parts:
        buffer.append(part)
        num_entries += len(part["block"])
        if num_entries >= ENTRIES_PER_BATCH:
            yield concat_parts(buffer)
            buffer, num_entries = [], 0
    if buffer:
        yield concat_parts(buffer)


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of the lower-cased words, with `END_TOKEN_HASH` after each text, and the text offsets."""
    tokens, token_counts = [], []
    for row_slice in text_slices(texts, HASH_BATCH_BYTES):
        data, offsets = flatten_to_bytes(pc.ascii_lower(texts[row_slice]))
        words = find_words(NOT_SPACE(data), offsets)
        tokens.append(
            np.insert(
                _word_hashes(data.tobytes(), words), words.bounds[1:], END_TOKEN_HASH
            )
        )
        token_counts.append(np.diff(words.bounds) + 1)
    return np.concatenate(tokens), sizes_to_offsets(np.concatenate(token_counts))


def _word_hashes(text: bytes, words: WordSpans) -> np.ndarray:
    """Hash each word by seeding with its length and then mixing in its bytes eight at a time."""
    uint64_view = np.ndarray(len(text), "<u8", text + bytes(8), strides=1)
    sizes = words.ends - words.starts
    hashes = splitmix64_finalize(sizes.view(np.uint64))
    pending = slice(None)
    for offset in range(0, SHORT_WORD_BYTES, 8):
        excess_bits = (8 * np.maximum(offset + 8 - sizes[pending], 0)).view(np.uint64)
        hashes[pending] = splitmix64_finalize(
            hashes[pending] ^ uint64_view[words.starts[pending] + offset] << excess_bits
        )
        pending = np.flatnonzero(sizes > offset + 8)
    for word_index in pending:
        hashes[word_index] = xxhash.xxh64_intdigest(
            text[words.starts[word_index] : words.ends[word_index]]
        )
    return hashes


def pair_hashes(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return contexts * np.uint64(0x9E3779B97F4A7C15) + words


def group_by_block(blocks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct block id in ascending order, with the indices at which it occurs."""
    order = np.argsort(
        blocks.astype(np.min_scalar_type(blocks.max(initial=0))), kind="stable"
    )
    for indices in np.split(order, np.flatnonzero(run_start_mask(blocks[order])))[1:]:
        yield int(blocks[indices[0]]), indices


def pack_arrays(**arrays: np.ndarray) -> bytes:
    """Serialise arrays as zstd-compressed byte planes, so that small or sorted numbers compress well."""
    packed = {}
    for name, values in arrays.items():
        if values.dtype.kind == "i" and values.min(initial=0) >= 0:
            stored_values = values.astype(np.min_scalar_type(values.max(initial=0)))
        else:
            stored_values = np.ascontiguousarray(values)
        planes = (
            stored_values.view(np.uint8).reshape(-1, stored_values.itemsize).T.tobytes()
        )
        packed[name] = (
            values.dtype.str,
            stored_values.dtype.str,
            len(planes),
            pa.compress(planes, "zstd", asbytes=True),
        )
    return marshal.dumps(packed)


def unpack(payload: bytes) -> Arrays:
    arrays = {}
    for name, (dtype, stored_dtype, size, compressed) in marshal.loads(payload).items():
        planes = np.frombuffer(
            pa.decompress(compressed, size, "zstd"), np.uint8
        ).reshape(np.dtype(stored_dtype).itemsize, -1)
        arrays[name] = (
            np.stack(planes, axis=1)
            .view(stored_dtype)
            .ravel()
            .astype(dtype, copy=False)
        )
    return arrays
