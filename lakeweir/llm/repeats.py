"""Exact substring deduplication: remove every occurrence of any long substring that is repeated in the corpus.

A global suffix array would be many times the size of the corpus, so it is built per bucket, and only where needed:

1. Each *window* of `min_length` bytes is bucketed by its *minimizer*, the q-gram with the lowest hash. Equal windows
   share a minimizer. Consecutive windows usually do too, and are grouped into one *segment*.
2. Buckets with a single occurrence are dropped. This rules out most of a corpus without shuffling its text.
3. Identical segments are counted; if a segment has duplicates, all its windows are repeats.
4. Distinct segments are partitioned by bucket, and each task sorts their suffixes by bucket-pointer refinement. Equal
   windows are then adjacent and are compared byte by byte. Hashes are only used to group candidates.
5. Oversized buckets are split again using a longer q-gram, up to the full window length.

Texts are treated as UTF-8 bytes, and nulls as empty. Matches never cross document boundaries, may overlap, and are
computed on the original input. Each row is a separate occurrence, so the entire text of a duplicate row is a repeat.
Rows with a null id are handled the same way.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from lakeweir.llm.arrays import (
    run_start_mask,
    find_words,
    flatten_to_bytes,
    merge_spans,
    offsets_to_segment_ids,
)
from lakeweir.llm.documents import (
    ROW_KEY,
    select_keyed_documents,
    sliced_text_udf,
    text_slices,
)
from lakeweir.llm.scratch import ScratchTable, stored
from lakeweir.llm.suffix_sort import repeated_start_mask
from lakeweir.operators.joins import skew_aware_join, union_all

MIN_LENGTH = 200
BUCKET_BYTES = 1 << 19

# Long texts are scanned in overlapping chunks of this many windows, which also limits the segment size.
WINDOWS_PER_PIECE = 1 << 15
SCAN_BYTES = 1 << 16
SORT_BYTES = 1 << 17

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

POSITION_KEY = [*ROW_KEY, "start"]
POSITION_COLUMNS = "key_id bigint, key_check int, start int"
REMOVAL_TYPE = pa.struct(
    [
        ("n_bytes", pa.int64()),
        ("n_removed", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("kept", pa.binary()),
    ]
)


def remove_repeats(
    documents: DataFrame, min_length: int = MIN_LENGTH, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove repeated substrings and return `doc_id`, `n_bytes`, `n_removed`, the removed `spans` and the `kept` bytes.

    Spans are maximal, zero-based and half-open. `kept` is binary because a span may end inside a multibyte character.
    """
    if min_length < 1:
        raise ValueError("A repeat needs at least one byte")
    texts = select_keyed_documents(documents).withColumn(
        "text", col("text").cast("binary")
    )
    spans = _find_repeated_spans(
        _find_candidate_segments(texts, min_length), min_length, bucket_bytes
    )
    removal = sliced_text_udf(_cut, REMOVAL_TYPE)("text", "spans").alias("removal")
    return (
        texts.join(spans.hint("shuffle_hash"), ROW_KEY, "left")
        .select("doc_id", removal)
        .select("doc_id", "removal.*")
    )


def _q_gram_lengths(min_length: int) -> list[int]:
    return sorted({max(1, min_length * tenths // 10) for tenths in (4, 7, 9, 10)})


def _find_candidate_segments(texts: DataFrame, min_length: int) -> ScratchTable:
    """Return the position, bucket and `text` of segments whose minimizer was selected more than once."""
    full_texts = texts.select(*ROW_KEY, lit(0).alias("start"), "text")
    all_segments = ScratchTable(
        _split_into_segments(
            full_texts, _q_gram_lengths(min_length)[0], min_length, with_text=False
        ),
        "segments",
    )
    bucket_counts = all_segments.rows.groupBy("bucket").agg(
        F.sum("picks").alias("picks")
    )
    shared_buckets = ScratchTable(
        bucket_counts.filter("picks > 1").select("bucket"), "shared-buckets"
    )
    candidates = skew_aware_join(
        all_segments.rows,
        shared_buckets.rows,
        ["bucket"],
        "left_semi",
        spread_by=POSITION_KEY,
    )
    candidates_by_doc = candidates.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "size", "bucket")).alias("segments")
    )
    candidates_by_doc = ScratchTable(
        candidates_by_doc.withColumn("segments", sort_array("segments")),
        "shared-segments",
    )
    all_segments.discard()
    shared_buckets.discard()

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch[rows] for rows in text_slices(batch["text"])):
                rows = pc.list_parent_indices(part["segments"]).to_numpy()
                start, size, bucket = part["segments"].flatten().flatten()
                data, offsets = flatten_to_bytes(part["text"])
                text = _extract_byte_ranges(
                    data, offsets[rows] + start.to_numpy(), size.to_numpy()
                )
                yield _with_columns(
                    part.select(ROW_KEY).take(rows),
                    start=start,
                    bucket=bucket,
                    text=text,
                )

    joined = texts.join(candidates_by_doc.rows.hint("shuffle_hash"), ROW_KEY).drop(
        "doc_id"
    )
    segments = ScratchTable(
        joined.mapInArrow(
            extract_segments, f"{POSITION_COLUMNS}, bucket bigint, text binary"
        ),
        "excerpts",
    )
    candidates_by_doc.discard()
    return segments


def _find_repeated_spans(
    segments: ScratchTable, min_length: int, bucket_bytes: int
) -> DataFrame:
    """Return the `spans` covering all repeated substrings, for each row that has any."""
    span_dfs, scratch_tables = [], []
    for next_q in [*_q_gram_lengths(min_length)[1:], None]:
        agg_exprs = [
            count("*").alias("copies"),
            *(F.min(name).alias(name) for name in POSITION_KEY),
        ]
        distinct = ScratchTable(
            segments.rows.groupBy("bucket", "text").agg(*agg_exprs), "distinct-segments"
        )
        singletons = distinct.rows.filter("copies = 1").select(*POSITION_KEY)
        span_dfs.append(
            segments.rows.select(*POSITION_KEY, _end_offset()).join(
                singletons, POSITION_KEY, "left_anti"
            )
        )

        bucket_sizes = distinct.rows.groupBy("bucket").agg(
            F.sum(octet_length("text")).alias("bytes")
        )
        oversized_buckets = bucket_sizes.filter(
            (col("bytes") > bucket_bytes) & lit(next_q is not None)
        ).select("bucket")
        oversized_buckets = ScratchTable(oversized_buckets, "crowded-buckets")
        sortable = skew_aware_join(
            distinct.rows,
            oversized_buckets.rows,
            ["bucket"],
            "left_anti",
            spread_by=POSITION_KEY,
        )
        repeated_windows = ScratchTable(
            _find_repeats_in_buckets(sortable, min_length), "repeated-windows"
        )
        span_dfs.append(repeated_windows.rows)
        scratch_tables += [segments, distinct, oversized_buckets, repeated_windows]
        if oversized_buckets.rows.isEmpty():
            break
        remaining = skew_aware_join(
            distinct.rows,
            oversized_buckets.rows,
            ["bucket"],
            "left_semi",
            spread_by=POSITION_KEY,
        )
        # Duplicate segments are already recorded. Keep them with a null start so other segments can still match them.
        remaining = remaining.select(
            *ROW_KEY, when(col("copies") == 1, col("start")).alias("start"), "text"
        )
        segments = ScratchTable(
            _split_into_segments(remaining, next_q, min_length, with_text=True),
            "excerpts",
        )

    valid_spans = union_all(span_dfs).filter(col("start").isNotNull())
    spans = stored(
        valid_spans.groupBy(*ROW_KEY).agg(
            collect_set(struct("start", "end")).alias("spans")
        ),
        "repeats",
    )
    for table in scratch_tables:
        table.discard()
    return spans


def _end_offset() -> Column:
    return (col("start") + octet_length("text")).alias("end")


def _split_into_segments(
    texts: DataFrame, q: int, min_length: int, with_text: bool
) -> DataFrame:
    """Segment texts with `start` offsets. `picks` is 2 if a segment's minimizer is selected at multiple positions."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (
                batch[rows] for rows in text_slices(batch["text"], SCAN_BYTES)
            ):
                data, offsets = flatten_to_bytes(part["text"])
                segment_starts, sizes, buckets, minimizer_counts = _find_segments(
                    data, offsets, q, min_length
                )
                rows = np.searchsorted(offsets, segment_starts, "right") - 1
                start = pc.add(
                    part["start"].take(rows),
                    pa.array(segment_starts - offsets[rows], pa.int32()),
                )
                extra_cols = (
                    {"text": _extract_byte_ranges(data, segment_starts, sizes)}
                    if with_text
                    else {"size": sizes, "picks": minimizer_counts}
                )
                yield _with_columns(
                    part.select(ROW_KEY).take(rows),
                    start=start,
                    bucket=buckets,
                    **extra_cols,
                )

    last_start = octet_length("text") - min_length
    chunk_offsets = sequence(lit(0), last_start, lit(WINDOWS_PER_PIECE))
    chunks = texts.filter(last_start >= 0).withColumn("skip", explode(chunk_offsets))
    text = substring("text", col("skip") + 1, WINDOWS_PER_PIECE + min_length - 1)
    chunks = chunks.select(
        *ROW_KEY, (col("start") + col("skip")).alias("start"), text.alias("text")
    )
    extra_schema = "text binary" if with_text else "size int, picks int"
    return chunks.mapInArrow(
        segment_batches, f"{POSITION_COLUMNS}, bucket bigint, {extra_schema}"
    )


def _find_segments(
    data: np.ndarray, offsets: np.ndarray, q: int, min_length: int
) -> tuple[np.ndarray, ...]:
    hashes = _rolling_reduce(data.astype(np.uint64), q, _combine_hashes)
    # Pack the position into the low bits so the minimum also gives the argmin, with ties going to the leftmost.
    position_mask = np.uint64(0xFFFFFFFF)
    packed_hashes = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _rolling_reduce(packed_hashes, min_length - q + 1, np.minimum)

    starts = np.flatnonzero(_window_start_mask(offsets, min_length))
    minimizers = (minimizers[starts] & position_mask).astype(np.int64)
    buckets = hashes[minimizers]
    first_windows = np.flatnonzero(
        run_start_mask(buckets) | np.isin(starts, offsets, kind="table")
    )
    last_windows = np.append(first_windows[1:], len(starts)) - 1
    sizes = last_windows - first_windows + min_length
    minimizer_counts = 1 + (minimizers[first_windows] != minimizers[last_windows])
    return (
        starts[first_windows],
        sizes.astype(np.int32),
        buckets[first_windows].view(np.int64),
        minimizer_counts.astype(np.int32),
    )


def _rolling_reduce(values: np.ndarray, length: int, combine) -> np.ndarray:
    """Reduce each sliding window of `length` elements by repeatedly combining two shorter windows that may overlap."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    mixed *= HASH_MULTIPLIER
    return mixed


def _window_start_mask(offsets: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the positions where a full window starts. Every text must have at least `min_length` bytes."""
    window_counts = np.diff(offsets) - min_length + 1
    run_lengths = np.column_stack(
        [window_counts, np.diff(offsets) - window_counts]
    ).ravel()
    return np.repeat(np.tile([True, False], len(window_counts)), run_lengths)


def _find_repeats_in_buckets(segments: DataFrame, min_length: int) -> DataFrame:
    """Return the spans of repeated windows in segments that have no exact duplicate."""

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _rebatch_by_bucket(batches):
            data, offsets = flatten_to_bytes(part["text"])
            runs = find_words(
                repeated_start_mask(
                    data, _window_start_mask(offsets, min_length), min_length
                ),
                offsets,
            )
            rows = offsets_to_segment_ids(runs.bounds)
            shift = pc.subtract(
                part["start"].take(rows), pa.array(offsets[rows], pa.int32())
            )
            bounds = runs.starts, runs.ends + min_length - 1
            start, end = (
                pc.add(shift, pa.array(bound, pa.int32())) for bound in bounds
            )
            spans = _with_columns(part.select(ROW_KEY).take(rows), start=start, end=end)
            yield spans.filter(pc.equal(part["copies"].take(rows), 1))

    return (
        segments.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_spans, f"{POSITION_COLUMNS}, end int")
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by bucket into small batches without splitting any bucket."""
    pending = []
    for batch in batches:
        for part in (batch[rows] for rows in text_slices(batch["text"], SORT_BYTES)):
            buckets = part["bucket"].to_numpy()
            if last_bucket_start := int(np.searchsorted(buckets, buckets[-1])):
                yield pa.concat_batches([*pending, part[:last_bucket_start]])
                pending = []
            pending.append(part[last_bucket_start:])
    if pending:
        yield pa.concat_batches(pending)


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    text = data.tobytes()
    return pa.array(
        [
            text[start:end]
            for start, end in zip(starts.tolist(), (starts + sizes).tolist())
        ],
        pa.binary(),
    )


def _with_columns(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | columns)


def _cut(texts: pa.Array, found: pa.Array) -> pa.Array:
    results = []
    for text, spans in zip(texts.to_numpy(zero_copy_only=False), found):
        bounds = (
            [field.to_numpy().tolist() for field in spans.values.flatten()]
            if spans.is_valid
            else []
        )
        removed_spans = merge_spans(zip(*bounds))
        retained_spans = zip(
            [0, *(end for _, end in removed_spans)],
            [*(start for start, _ in removed_spans), len(text)],
        )
        deduped_text = b"".join(text[start:end] for start, end in retained_spans)
        results.append(
            (len(text), len(text) - len(deduped_text), removed_spans, deduped_text)
        )
    return pa.array(results, REMOVAL_TYPE)
