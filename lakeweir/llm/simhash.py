"""Near-duplicate detection with SimHash, using deletion-variant signatures to find similar fingerprints.

If two fingerprints within Hamming distance `max_distance` are split into `max_distance // 2 + 1` segments, at least
one segment differs by at most one bit. Each segment is indexed once per bit, with that bit replaced by a wildcard, so
an equi-join on these signatures finds every near-duplicate pair. Candidates are then verified on all 64 bits.

Only distinct fingerprints are indexed. Those sharing a segment are grouped into tiles of bounded size, the join
operates on tiles, and verification returns a spanning forest, so duplicate groups never expand into all pairwise edges.

Null or blank text has fingerprint zero and is matched like any other text. Every input row gets a result, including
duplicate rows. Null ids are ignored when choosing the component id, which is null only if all member ids are null.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    getbit,
    inline,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from lakeweir.llm.arrays import (
    NOT_SPACE,
    find_words,
    flatten_to_bytes,
    sizes_to_offsets,
    offsets_to_segment_ids,
    row_slices,
)
from lakeweir.llm.documents import (
    deduplicate_by_group,
    select_id_and_text,
    text_checksum,
    sliced_text_udf,
)
from lakeweir.llm.scratch import text_scan_conf, settings, small_broadcast_conf, stored
from lakeweir.operators.components import connected_components
from lakeweir.operators.joins import skew_aware_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
FINGERPRINT_BITS = 64

TILE_SIZE = 512
COMPARISONS_PER_BATCH = 1 << 20

BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id` (the smallest id in its component)."""
    return _group_near_duplicates(documents, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id."""
    representatives = _group_near_duplicates(
        documents, shingle_words, max_distance
    ).filter(col("doc_id").eqNullSafe(col("component_id")))
    return deduplicate_by_group(
        documents, representatives.withColumnRenamed("component", "group")
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash fingerprint: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and lowercased (A-Z only). A non-blank text with fewer than `shingle_words`
    words is treated as a single shingle.
    """
    return sliced_text_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), pa.int64()
    )(text)


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges `(a, b)` between distinct `fingerprint` values.

    The edges yield the same connected components as the full set of pairs within Hamming distance `max_distance`.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits")
    # Force a sort-merge join: Spark estimates size from the compressed files, ignoring the per-wildcard explode,
    # and would otherwise broadcast the tiles.
    tiles = _build_candidate_tiles(fingerprints, max_distance // 2 + 1, tile_size).hint(
        "merge"
    )
    variants = tiles.withColumn(
        "wildcard", explode(sequence("low_bit", "high_bit"))
    ).select(
        "wildcard",
        expr("segment & ~shiftleft(1L, wildcard)").alias("signature"),
        getbit("segment", "wildcard").alias("hidden"),
        "members",
    )
    zero_variants, one_variants = (
        variants.filter(col("hidden") == bit) for bit in (0, 1)
    )
    one_bit_matches = zero_variants.alias("a").join(
        one_variants.alias("b"), ["signature", "wildcard"]
    )
    # Identical segments match on every variant, so join on the segment itself to produce each pair once.
    exact_matches = tiles.alias("a").join(tiles.alias("b"), ["low_bit", "segment"])
    exact_matches = exact_matches.filter(
        "a.tile < b.tile OR a.tile = b.tile AND size(a.members) > 1"
    )
    candidates = (
        one_bit_matches.select("a.members", "b.members")
        .union(exact_matches.select("a.members", "b.members"))
        .toDF("a", "b")
    )
    # Filter out false positives among small tile pairs before the shuffle, then repartition to spread the pairs
    # from skewed segments across all tasks.
    has_near_duplicate = (
        f"exists(a, x -> exists(b, y -> bit_count(x ^ y) BETWEEN 1 AND {max_distance}))"
    )
    candidates = candidates.filter(
        f"size(a) * size(b) > {tile_size} OR {has_near_duplicate}"
    ).repartition(xxhash64("a", "b"))
    return candidates.mapInArrow(
        lambda batches: _verify_candidates(batches, max_distance), "a bigint, b bigint"
    )


def _group_near_duplicates(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    spark = documents.sparkSession
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    with settings(spark, text_scan_conf(spark)):
        rows = stored(
            select_id_and_text(documents).select(
                "doc_id", text_checksum(), fingerprint_col
            ),
            "fingerprints",
        )
    # Materialize the result too; if left lazy, its joins would be planned under the caller's broadcast threshold.
    with settings(spark, small_broadcast_conf(spark)):
        return stored(_with_components(rows, max_distance), "near-duplicate-groups")


def _with_components(rows: DataFrame, max_distance: int) -> DataFrame:
    distinct_fingerprints = stored(
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct-fingerprints",
    )
    edges = stored(
        find_near_duplicate_edges(distinct_fingerprints, max_distance),
        "fingerprint-links",
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    assignments = distinct_fingerprints.join(
        components, "fingerprint", "left"
    ).withColumn("component", coalesce("component", "fingerprint"))
    assignments = stored(assignments, "fingerprint-components")
    component_ids = assignments.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labels = skew_aware_join(
        assignments.drop("first_id"),
        component_ids,
        ["component"],
        "inner",
        spread_by=["fingerprint"],
    )
    return skew_aware_join(rows, labels, ["fingerprint"], "inner", spread_by=["doc_id"])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    data, offsets = flatten_to_bytes(pc.ascii_lower(texts))
    in_word = NOT_SPACE(data)
    words = find_words(in_word, offsets)
    # Normalize to one space after each word so that every shingle is a slice of the same buffer.
    word_offsets = sizes_to_offsets(words.ends - words.starts + 1)
    normalized = np.insert(
        data[in_word], np.cumsum(words.ends - words.starts), ord(" ")
    ).tobytes()

    word_counts = np.diff(words.bounds)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    shingle_offsets = sizes_to_offsets(shingle_counts)
    text_ids = offsets_to_segment_ids(shingle_offsets)
    start_word = (
        np.arange(shingle_offsets[-1]) + (words.bounds - shingle_offsets)[text_ids]
    )
    end_word = np.minimum(start_word + shingle_words, words.bounds[text_ids + 1])
    digest = xxhash.xxh64_intdigest
    spans = zip(
        word_offsets[start_word].tolist(), (word_offsets[end_word] - 1).tolist()
    )
    hashes = np.fromiter(
        (digest(normalized[start:end], HASH_SEED) for start, end in spans),
        "<u8",
        len(start_word),
    )

    bit_counts = [
        np.bincount(text_ids * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _build_candidate_tiles(
    fingerprints: DataFrame, num_segments: int, tile_size: int
) -> DataFrame:
    """Group fingerprints by segment and hash-partition each group into tiles of up to roughly `tile_size` members."""

    def extract_segment(low: int, high: int) -> Column:
        mask = shiftleft(
            shiftrightunsigned(lit(-1).cast("bigint"), FINGERPRINT_BITS - (high - low)),
            low,
        )
        value = col("fingerprint").bitwiseAND(mask)
        return struct(
            lit(low).alias("low_bit"),
            lit(high - 1).alias("high_bit"),
            value.alias("segment"),
        )

    boundaries = [FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)]
    members = fingerprints.select(
        "fingerprint",
        inline(
            array(*itertools.starmap(extract_segment, itertools.pairwise(boundaries)))
        ),
    )
    segment_key = ["low_bit", "high_bit", "segment"]
    skewed_segments = (
        members.groupBy(*segment_key)
        .agg(ceil(count("*") / tile_size).alias("tiles"))
        .filter("tiles > 1")
    )
    with_tile_counts = skew_aware_join(
        members,
        stored(skewed_segments, "crowded-segments"),
        segment_key,
        "left",
        spread_by=["fingerprint"],
    )
    tile = pmod(xxhash64("fingerprint"), coalesce("tiles", lit(1))).alias("tile")
    return stored(
        with_tile_counts.groupBy(*segment_key, tile).agg(
            collect_list("fingerprint").alias("members")
        ),
        "segment-tiles",
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a_sizes, b_sizes = (
            pc.list_value_length(column).to_numpy().astype(np.int64)
            for column in batch.columns
        )
        for rows in row_slices(a_sizes * b_sizes, COMPARISONS_PER_BATCH):
            pair_offsets = sizes_to_offsets(a_sizes[rows] * b_sizes[rows])
            pair_ids = offsets_to_segment_ids(pair_offsets)
            a_indices, b_indices = np.divmod(
                np.arange(pair_offsets[-1]) - pair_offsets[pair_ids],
                b_sizes[rows][pair_ids],
            )
            a = (
                batch["a"][rows]
                .flatten()
                .to_numpy()[sizes_to_offsets(a_sizes[rows])[pair_ids] + a_indices]
            )
            b = (
                batch["b"][rows]
                .flatten()
                .to_numpy()[sizes_to_offsets(b_sizes[rows])[pair_ids] + b_indices]
            )
            within_distance = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            yield _spanning_forest(a[within_distance], b[within_distance])


def _spanning_forest(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.stack([a, b]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})
