"""Write token ids in training order as fixed-stride binary shards.

Documents are sorted by id, terminated with an end token and concatenated into one stream, which is split into
fixed-length sequences; the last is padded with end tokens. A keyed Feistel permutation assigns each sequence a global
*slot*, and each shard stores a contiguous range of slots. A trainer reads the shards sequentially and can resume at
any step by computing its offset. The same documents and key produce identical bytes regardless of input partitioning.

    plan.json               the layout, and checksums of the documents and the vocabulary; written first
    manifest.json           the layout; written last, so its presence marks a complete output
    shard-00000000.bin      little-endian token ids, `sequence_length` per slot
    documents/              Parquet: each document's offset and length in the stream
    sequences/              Parquet: each slot's sequence, shard, byte offset and checksum

Null or empty text encodes to a single end token. Duplicate rows are all written. Null ids sort first, and rows that
share an id are ordered by a hash of their text. Empty input produces a manifest with no shards.
"""

import hashlib
import itertools
import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, expr, from_json, lit, xxhash64

from lakeweir.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    sizes_to_offsets,
    offsets_to_segment_ids,
)
from lakeweir.llm.documents import text_checksum, text_slices
from lakeweir.llm.feistel import FeistelPermutation
from lakeweir.llm.scratch import SHUFFLE_CLEANUP_CONF, ScratchTable, settings
from lakeweir.llm.tokenizer import (
    TEXT_BYTES_PER_BATCH,
    Encoder,
    Vocabulary,
    prepare_for_encoding,
)
from lakeweir.operators.sizing import get_shuffle_partitions
from lakeweir.sources.storage import Folder, resolve_arrow_file_system

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_SHARD = 8192
PASSES = 3

PLAN, MANIFEST = "plan.json", "manifest.json"
SEQUENCE_COLUMNS = "slot bigint, sequence_no bigint, shard bigint, byte_offset bigint, n_tokens bigint, sha256 string"


@dataclass(frozen=True)
class Layout:
    key: str
    dtype: str
    end_id: int
    tokens: int
    sequence_length: int
    sequences_per_shard: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.sequences, self.key)

    def slots_of(self, shard: int) -> range:
        return range(
            shard * self.sequences_per_shard,
            min((shard + 1) * self.sequences_per_shard, self.sequences),
        )


def write_token_shards(
    documents: DataFrame,
    location: str,
    vocabulary: Vocabulary,
    key: str,
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_shard: int = SEQUENCES_PER_SHARD,
    passes: int = PASSES,
) -> DataFrame:
    """Write token shards to a shared folder that has no manifest yet, and return the `sequences` table.

    Each task holds one shard in memory. Shards are written in `passes` jobs, so shuffle files hold only one pass's
    tokens at a time. After a failure, the same call resumes from the last completed pass. Partial output from
    different documents or settings raises `FileExistsError`.
    """
    if min(sequence_length, sequences_per_shard, passes) < 1:
        raise ValueError(
            "The sequence length, the shard size and the passes must be positive"
        )
    spark = documents.sparkSession
    folder = Folder(spark, location)
    if (
        folder.exists(MANIFEST)
        or folder.exists("documents")
        and not folder.exists(PLAN)
    ):
        raise FileExistsError(f"{folder.location} already holds token shards")
    token_table = _tokenize_in_order(documents, vocabulary)
    # A prefix sum of the token counts per range partition converts partition-local offsets to global offsets.
    token_counts = dict(
        token_table.rows.groupBy("part").agg(F.sum("n_tokens")).collect()
    )
    partition_offsets = [
        0,
        *itertools.accumulate(
            token_counts.get(partition, 0)
            for partition in range(max(token_counts, default=0) + 1)
        ),
    ]
    base_offset = from_json(lit(json.dumps(partition_offsets)), "array<bigint>")[
        col("part")
    ]
    with_global_offsets = token_table.rows.withColumn(
        "token_offset", base_offset + col("token_offset")
    )

    layout = Layout(
        key,
        vocabulary.dtype.str,
        vocabulary.end_id,
        partition_offsets[-1],
        sequence_length,
        sequences_per_shard,
    )
    try:
        _record_or_validate_plan(folder, with_global_offsets, layout, vocabulary)
        _write_missing_shards(folder, with_global_offsets, layout, passes)
    finally:
        token_table.discard()
    folder.publish_text(MANIFEST, json.dumps(asdict(layout), indent=2))
    return spark.read.schema(SEQUENCE_COLUMNS).parquet(f"{folder.location}/sequences")


def read_layout(location: str) -> Layout:
    fs, path = resolve_arrow_file_system(location)
    with fs.open_input_stream(f"{path}/{MANIFEST}") as manifest:
        return Layout(**json.loads(manifest.read()))


def read_sequences(location: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at `first_slot`. Intended for trainers; needs no Spark session."""
    (fs, path), layout = resolve_arrow_file_system(location), read_layout(location)
    for shard in range(first_slot // layout.sequences_per_shard, layout.shards):
        slots = layout.slots_of(shard)
        with fs.open_input_file(f"{path}/{shard_name(shard)}") as file:
            for slot in range(max(first_slot, slots.start), slots.stop):
                yield np.frombuffer(
                    file.read_at(layout.stride, (slot - slots.start) * layout.stride),
                    layout.dtype,
                )


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _record_or_validate_plan(
    folder: Folder, placed: DataFrame, layout: Layout, vocabulary: Vocabulary
) -> None:
    """Write the plan file, or validate that the plan from a previous run matches this one."""
    documents_checksum = placed.agg(
        bit_xor(xxhash64("doc_id", "text_check", "token_offset"))
    ).first()[0]
    plan = asdict(layout) | {
        "documents": documents_checksum,
        "vocabulary": hashlib.sha256(vocabulary.rank_file).hexdigest(),
    }
    if not folder.exists(PLAN):
        folder.publish_text(PLAN, json.dumps(plan, indent=2))
    elif json.loads(folder.read_text(PLAN)) != plan:
        raise FileExistsError(
            f"{folder.location} holds unfinished shards of other documents or settings"
        )


def _write_missing_shards(
    folder: Folder, placed: DataFrame, layout: Layout, passes: int
) -> None:
    """Write the remaining shards. A sequence is indexed only after its shard is written, so the index tables track progress."""
    spark = placed.sparkSession

    def read_existing_keys(table_name: str, key: str) -> DataFrame:
        folder.create(table_name)
        return spark.read.schema(f"{key} bigint").parquet(
            f"{folder.location}/{table_name}"
        )

    def append_new_rows(
        df: DataFrame, table_name: str, existing_keys: DataFrame
    ) -> None:
        new_rows = (
            df
            if existing_keys.isEmpty()
            else df.join(existing_keys, existing_keys.columns, "left_anti").select(
                df.columns
            )
        )
        with settings(spark, SHUFFLE_CLEANUP_CONF):
            new_rows.write.parquet(f"{folder.location}/{table_name}", mode="append")

    append_new_rows(
        placed.select("doc_id", "token_offset", "n_tokens"),
        "documents",
        read_existing_keys("documents", "token_offset"),
    )
    missing_slots = (
        spark.range(layout.sequences)
        .toDF("slot")
        .join(read_existing_keys("sequences", "slot"), "slot", "left_anti")
    )
    if (first_slot := missing_slots.agg(F.min("slot")).first()[0]) is None:
        return
    shards_per_pass = math.ceil(layout.shards / passes)
    for first_shard in range(
        first_slot // layout.sequences_per_shard, layout.shards, shards_per_pass
    ):
        sequence_metadata = _write_shards(
            placed,
            layout,
            range(first_shard, min(first_shard + shards_per_pass, layout.shards)),
            folder.location,
        )
        append_new_rows(
            sequence_metadata,
            "sequences",
            read_existing_keys("sequences", "slot").filter(
                col("slot") >= layout.slots_of(first_shard).start
            ),
        )


def _tokenize_in_order(documents: DataFrame, vocabulary: Vocabulary) -> ScratchTable:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, base_offset = Encoder(vocabulary), 0
        for batch in batches:
            for chunk in (
                batch[rows] for rows in text_slices(batch["text"], TEXT_BYTES_PER_BATCH)
            ):
                token_ids, offsets = encoder.encode(chunk["text"])
                columns = {
                    "part": np.full(
                        len(chunk), TaskContext.get().partitionId(), np.int32
                    ),
                    "doc_id": chunk["doc_id"],
                    "text_check": chunk["text_check"],
                    "token_offset": base_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(token_ids, offsets).cast(pa.binary()),
                }
                yield pa.record_batch(columns)
                base_offset += len(token_ids)

    prepared_docs = prepare_for_encoding(documents).withColumn(
        "text_check", text_checksum()
    )
    sorted_docs = prepared_docs.repartitionByRange(
        get_shuffle_partitions(prepared_docs.sparkSession), "doc_id", "text_check"
    )
    sorted_docs = sorted_docs.sortWithinPartitions("doc_id", "text_check")
    schema = "part int, doc_id bigint, text_check bigint, token_offset bigint, n_tokens bigint, ids binary"
    return ScratchTable(sorted_docs.mapInArrow(tokenize, schema), "token-ids")


def _write_shards(
    placed: DataFrame, layout: Layout, shards: range, location: str
) -> DataFrame:
    """Write one shard per partition. Slots are dense, so the exact range boundaries are known without sampling."""

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fragments = _split_into_fragments(batch, layout)
            shard_ids = fragments["slot"].to_numpy() // layout.sequences_per_shard
            yield fragments.filter(
                (shard_ids >= shards.start) & (shard_ids < shards.stop)
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _write_shard(
            batches, layout, shards[TaskContext.get().partitionId()], location
        )

    fragments = placed.select("token_offset", "ids").mapInArrow(
        split_documents, "slot bigint, position bigint, ids binary"
    )
    partition_id = expr(f"slot div {layout.sequences_per_shard}") - shards.start
    return fragments.repartitionById(len(shards), partition_id.cast("int")).mapInArrow(
        write_partition, SEQUENCE_COLUMNS
    )


def _split_into_fragments(documents: pa.RecordBatch, layout: Layout) -> pa.RecordBatch:
    """Split documents at sequence boundaries, and assign each fragment its slot and position within the sequence."""
    data, offsets = flatten_to_bytes(documents["ids"])
    token_ids = data.view(layout.dtype)
    offsets = offsets // token_ids.itemsize
    doc_starts = documents["token_offset"].to_numpy()
    seq_len = layout.sequence_length
    fragment_offsets = sizes_to_offsets(
        (doc_starts + np.diff(offsets) - 1) // seq_len - doc_starts // seq_len + 1
    )
    doc_indices = offsets_to_segment_ids(fragment_offsets)
    sequence_ids = (
        doc_starts[doc_indices] // seq_len
        + np.arange(fragment_offsets[-1])
        - fragment_offsets[doc_indices]
    )
    fragment_starts = np.maximum(sequence_ids * seq_len, doc_starts[doc_indices])
    fragments = to_binary_array(
        token_ids,
        np.append(
            offsets[doc_indices] + fragment_starts - doc_starts[doc_indices],
            len(token_ids),
        ),
    ).cast(pa.binary())
    return pa.record_batch(
        {
            "slot": layout.order.forward(sequence_ids),
            "position": fragment_starts % seq_len,
            "ids": fragments,
        }
    )


def _write_shard(
    fragments: Iterator[pa.RecordBatch], layout: Layout, shard: int, location: str
) -> pa.RecordBatch:
    slots = layout.slots_of(shard)
    sequences = np.full(
        (len(slots), layout.sequence_length), layout.end_id, layout.dtype
    )
    token_counts = np.zeros(len(slots), np.int64)
    for batch in fragments:
        for slot, position, fragment in zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
        ):
            token_ids = np.frombuffer(fragment, layout.dtype)
            sequences[slot - slots.start, position : position + len(token_ids)] = (
                token_ids
            )
            token_counts[slot - slots.start] += len(token_ids)

    # Retries are idempotent: each task attempt writes identical bytes to its own temp file, so rename order is irrelevant.
    fs, path = resolve_arrow_file_system(location)
    temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as file:
        file.write(sequences.view(np.uint8).ravel())
    fs.move(temp_path, f"{path}/{shard_name(shard)}")
    columns = {
        "slot": np.array(slots),
        "sequence_no": layout.order.inverse(np.array(slots)),
        "shard": np.full(len(slots), shard),
        "byte_offset": np.arange(len(slots)) * layout.stride,
        "n_tokens": token_counts,
        "sha256": [hashlib.sha256(sequence).hexdigest() for sequence in sequences],
    }
    return pa.record_batch(columns)
