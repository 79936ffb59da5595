"""Tests for SimHash near-duplicate grouping, checked against a brute-force pairwise comparison."""

import itertools
import multiprocessing
import random
from concurrent.futures import ProcessPoolExecutor

import pytest
import xxhash

from lakeweir.llm import queries
from lakeweir.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from lakeweir.session import build_session
from tests.llm.corpus import (
    split_ascii_words,
    assert_filtered_rows,
    make_edge_case_documents,
    make_documents_df,
    generate_text,
)
from tests.support import get_executed_plan, read_rows, session_settings, collect_tuples


def reference_fingerprint(text):
    words = split_ascii_words(text)
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        format(xxhash.xxh64_intdigest(shingle, 42), "064b") for shingle in shingles
    ]
    return sum(
        1 << 63 - position
        for position, column in enumerate(zip(*hash_bits))
        if 2 * column.count("1") > len(hash_bits)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in itertools.combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_duplicate_groups(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other_fingerprint in doc_fingerprints
                    if other_fingerprint in components[fingerprint]
                    and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_edges_produce_same_connected_components_as_brute_force(
    spark, cluster_like, distance
):
    rng, fingerprints = random.Random(distance), {0, 1 << 63, 2**64 - 1}
    for _ in range(60):
        fingerprint = rng.getrandbits(64)
        for _ in range(8):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            fingerprints.add(fingerprint)
    skewed_fingerprints = {rng.getrandbits(20) for _ in range(300)}
    fingerprints = [
        fingerprint - 2**64 * (fingerprint >> 63)
        for fingerprint in fingerprints | skewed_fingerprints
    ]
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    edges = collect_tuples(
        find_near_duplicate_edges(fingerprints_df, distance, tile_size=40)
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_dense_fingerprint_cluster_does_not_emit_all_pairs(spark):
    fingerprints = [
        sum(1 << bit for bit in bits)
        for size in (1, 2)
        for bits in itertools.combinations(range(32), size)
    ]
    edges_df = find_near_duplicate_edges(
        spark.createDataFrame(
            [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
        )
    )
    assert edges_df.count() < len(find_near_duplicate_pairs(fingerprints, 3)) / 5


def test_edge_case_rows_are_grouped_and_deduplicated(spark, cluster_like):
    rows = [
        *make_edge_case_documents(),
        *((20 + i, generate_text(2000, 8) + f" edit {i}") for i in range(12)),
    ]
    expected = reference_duplicate_groups(rows)
    groups = collect_tuples(near_duplicate_groups(make_documents_df(spark, rows)))
    assert sorted(
        (
            (doc_id, fingerprint % 2**64, component_id)
            for doc_id, fingerprint, component_id in groups
        ),
        key=repr,
    ) == sorted(expected, key=repr)
    deduplicated_rows = {
        row
        for row, (doc_id, _, component_id) in zip(rows, expected)
        if doc_id == component_id
    }
    assert_filtered_rows(
        drop_near_duplicates(make_documents_df(spark, rows)), deduplicated_rows
    )
    assert sum(doc_id in range(20, 32) for doc_id, _ in deduplicated_rows) == 1


def test_corpus_grouping_matches_brute_force(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    expected = sorted(
        (
            (doc_id, f"{fingerprint:016x}", component_id)
            for doc_id, fingerprint, component_id in reference_duplicate_groups(rows)
        ),
        key=repr,
    )
    assert collect_tuples(queries.near_duplicates(spark, data_dir)) == expected


@pytest.mark.parametrize("planned, adaptive", [("10m", "-1"), ("-1", "10m")])
def test_signatures_are_not_broadcast_even_below_auto_broadcast_threshold(
    spark, planned, adaptive
):
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": planned,
        "spark.sql.adaptive.autoBroadcastJoinThreshold": adaptive,
    }
    with session_settings(spark, thresholds):
        plan = get_executed_plan(
            find_near_duplicate_edges(spark.range(200).toDF("fingerprint"))
        )
    assert "Join" in plan and "Broadcast" not in plan


def group_on_a_small_driver(folder, count, length):
    spark_conf = {
        "spark.driver.memory": "512m",
        "spark.driver.maxResultSize": "300k",
        "spark.checkpoint.dir": folder,
    }
    with build_session(local_cores=2, settings=spark_conf) as spark:
        # Generate synthetic single-word texts, each shared by two consecutive documents.
        text_expr = f"concat(id DIV 2, repeat('x', {length})) AS text"
        spark.range(count, numPartitions=1).selectExpr(
            "id AS doc_id", text_expr
        ).write.parquet(f"{folder}/documents")
        groups_df = near_duplicate_groups(spark.read.parquet(f"{folder}/documents"))
        return tuple(
            groups_df.selectExpr(
                "count(*)", "count_if(component_id = doc_id - doc_id % 2)"
            ).first()
        )


@pytest.mark.parametrize(
    "count, length", [(4000, 80_000), (80_000, 1)], ids=["long texts", "many texts"]
)
def test_groups_corpus_exceeding_driver_limits(tmp_path, count, length):
    # Driver limits are fixed at JVM startup, so the session needs its own process.
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        assert pool.submit(
            group_on_a_small_driver, str(tmp_path), count, length
        ).result() == (count, count)


def test_grouping_leaves_session_config_unchanged(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64m"}):
        original_conf = spark.conf.getAll
        near_duplicate_groups(make_documents_df(spark, [(1, generate_text(20, 1))]))
        assert spark.conf.getAll == original_conf
