"""Tests for vector index search, clustering and compression, validated against NumPy."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeweir.functions.vectors import from_matrix
from lakeweir.plans import retrieval
from lakeweir.retrieval import search
from lakeweir.retrieval.cells import CellIndex
from lakeweir.retrieval.passages import searchable
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_matches_sql,
    read_rows,
    collect_rows,
    session_settings,
    collect_tuples,
    write_datasets,
)


def read_valid_vectors(folder, entity):
    rows = sorted(read_rows(folder, f"{entity}s"), key=lambda row: row[f"{entity}_id"])
    vectors = {
        row[f"{entity}_id"]: np.array(row["embedding"] or [], dtype=float)
        for row in rows
    }
    return {
        key: vector
        for key, vector in vectors.items()
        if len(vector) == 64 and np.isfinite(vector).all()
    }


def pairwise_distances(left, right):
    return np.array([np.linalg.norm(right - vector, axis=1) for vector in left])


def compute_centroids(vectors, cell_ids):
    return {
        cell_id: vectors[cell_ids == cell_id].mean(axis=0) for cell_id in set(cell_ids)
    }


def compute_precision_at_k(hits, questions, passages):
    passage_matrix = np.array(list(passages.values()))
    kth_distances = dict(
        zip(
            questions,
            np.sort(pairwise_distances(questions.values(), passage_matrix).round(6))[
                :, 3
            ],
        )
    )
    assert (
        len({(question_id, passage_id) for question_id, _, passage_id, _ in hits})
        == len(hits)
        == 4 * len(questions)
    )
    for question_id, _, passage_id, distance in hits:
        assert distance == np.linalg.norm(
            questions[question_id] - passages[passage_id]
        ).round(6)
    return np.mean(
        [distance <= kth_distances[question_id] for question_id, _, _, distance in hits]
    )


@pytest.mark.parametrize(
    "query",
    [
        "retrieve_nearest_passages",
        "retrieve_within_document",
        "retrieve_by_term_weights",
    ],
)
def test_search_uses_blocks_when_questions_exceed_broadcast_threshold(
    spark, awkward_dir, monkeypatch, query
):
    monkeypatch.setattr(search, "BROADCAST_FEATURES", 0)
    monkeypatch.setattr(search, "QUESTIONS_PER_BLOCK", 90)
    monkeypatch.setattr(search, "ITEMS_PER_BLOCK", 20)
    assert_matches_sql(
        getattr(retrieval, query)(spark, awkward_dir), awkward_dir, query
    )


@pytest.mark.parametrize(
    "query", ["retrieve_nearest_passages", "retrieve_by_term_weights"]
)
def test_search_is_exact_over_thousands_of_passages(spark, large_dir, query):
    assert_matches_sql(getattr(retrieval, query)(spark, large_dir), large_dir, query)


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_approximate_search_reaches_90_percent_precision(
    spark, request, tmp_path, folder
):
    folder = request.getfixturevalue(folder)
    hits = collect_tuples(
        retrieval.approx_retrieve_passages(spark, folder, store=str(tmp_path))
    )
    assert (
        compute_precision_at_k(
            hits,
            read_valid_vectors(folder, "question"),
            read_valid_vectors(folder, "passage"),
        )
        >= 0.9
    )

    initial_version = CellIndex(spark, str(tmp_path)).entries.version
    assert (
        collect_tuples(
            retrieval.approx_retrieve_passages(spark, folder, store=str(tmp_path))
        )
        == hits
    )
    assert CellIndex(spark, str(tmp_path)).entries.version == initial_version


def test_reused_index_tracks_passage_changes_and_prunes_most_candidates(
    spark, large_dir, tmp_path
):
    questions, passages = (
        pq.read_table(f"{large_dir}/{name}.parquet")
        for name in ("questions", "passages")
    )
    index_path = str(tmp_path / "index")
    for i, passage_subset in enumerate(
        (passages[:40], passages[:3000], passages[500:])
    ):
        folder = write_datasets(
            tmp_path / str(i), questions=questions, passages=passage_subset
        )
        hits_df = retrieval.approx_retrieve_passages(spark, folder, store=index_path)
    question_vectors = read_valid_vectors(folder, "question")
    passage_vectors = read_valid_vectors(folder, "passage")
    assert (
        compute_precision_at_k(
            collect_tuples(hits_df), question_vectors, passage_vectors
        )
        >= 0.9
    )

    index = CellIndex(spark, index_path)
    candidates_df = index.probes(searchable(spark.createDataFrame(questions))).join(
        index.entries.read(), "cell_no"
    )
    assert index.cells.version.number == 2 and candidates_df.count() < 0.12 * len(
        question_vectors
    ) * len(passage_vectors)


def test_probe_tuning_maintains_precision_on_unclustered_vectors(spark, tmp_path):
    noise = (
        np.random.default_rng(1)
        .normal(size=(5100, 64))
        .astype(np.float32)
        .astype(float)
    )
    questions, passages = noise[:100], noise[100:]
    index = CellIndex(spark, str(tmp_path))
    index.build(
        spark.createDataFrame(
            pa.table({"passage_id": range(5000), "embedding": from_matrix(passages)})
        )
    )
    questions_table = pa.table(
        {"question_id": range(100), "embedding": from_matrix(questions)}
    )
    index.tune(spark.createDataFrame(questions_table))
    hits_df = index.search(spark.createDataFrame(questions_table))
    assert (
        compute_precision_at_k(
            collect_tuples(hits_df),
            dict(enumerate(questions)),
            dict(enumerate(passages)),
        )
        >= 0.9
    )


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_cell_training_converges_deterministically_with_low_inertia(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    passages = read_valid_vectors(folder, "passage")
    vectors = np.array(list(passages.values()))
    passage_ids, cell_ids, distances = map(
        np.array,
        zip(*sorted(collect_tuples(retrieval.train_index_cells(spark, folder)))),
    )
    centroids = compute_centroids(vectors, cell_ids)

    assert list(passage_ids) == list(passages) and set(cell_ids) <= set(range(32))
    assert np.allclose(
        distances,
        np.linalg.norm(vectors - [centroids[cell_id] for cell_id in cell_ids], axis=1),
        rtol=0,
        atol=1e-9,
    )
    assert (
        np.mean(
            pairwise_distances(vectors, np.array(list(centroids.values()))).min(axis=1)
            >= distances - 1e-9
        )
        >= 0.95
    )
    seed_centroids = np.array(list(dict.fromkeys(map(tuple, vectors)))[:32])
    baseline_cell_ids = pairwise_distances(vectors, seed_centroids).argmin(axis=1)
    baseline_centroids = compute_centroids(vectors, baseline_cell_ids)
    assert (distances**2).sum() <= (
        (vectors - [baseline_centroids[cell_id] for cell_id in baseline_cell_ids]) ** 2
    ).sum() + 1e-9
    with session_settings(spark, CLUSTER_LIKE_CONF):
        retrained_df = retrieval.train_index_cells(spark, folder)
        assert sorted(collect_tuples(retrained_df, "passage_id", "cell_no")) == list(
            zip(passage_ids, cell_ids)
        )


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_16_byte_quantization_retains_80_percent_of_variance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    passages = read_valid_vectors(folder, "passage")
    vectors = np.array(list(passages.values()))
    rows = collect_rows(
        retrieval.compress_index_vectors(spark, folder).orderBy("passage_id")
    )

    assert [row["passage_id"] for row in rows] == list(passages) and {
        len(row["code"]) for row in rows
    } == {16}
    assert len(
        {(tuple(vector), row["code"]) for vector, row in zip(vectors, rows)}
    ) == len(set(map(tuple, vectors)))
    reconstruction_error = ((vectors - [row["decoded"] for row in rows]) ** 2).sum()
    assert reconstruction_error <= 0.2 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    with session_settings(spark, CLUSTER_LIKE_CONF):
        assert (
            collect_rows(
                retrieval.compress_index_vectors(spark, folder).orderBy("passage_id")
            )
            == rows
        )


def test_high_dimensional_search_is_exact_with_peak_memory_within_batch_size(spark):
    rng = np.random.default_rng(3)
    unique_vectors = rng.random((2000, 256), np.float32)
    # Each vector appears four times in shuffled order, so ties must be broken across tiles.
    item_ids = rng.permutation(8000)
    item_vectors = unique_vectors[item_ids % 2000]
    question_vectors = rng.random((20, 256), np.float32)
    max_bytes = item_vectors.nbytes

    def score_with_memory_check(*args):
        tracemalloc.start()
        pairs = search.euclidean_scorer(*args)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        if peak_bytes > max_bytes:
            raise MemoryError(f"Scoring took {peak_bytes} bytes")
        return pairs

    items_df = spark.createDataFrame(
        pa.table({"item": item_ids, "embedding": from_matrix(item_vectors)})
    ).coalesce(1)
    questions_df = spark.createDataFrame(
        pa.table({"question": range(20), "embedding": from_matrix(question_vectors)})
    )
    hits_df = search.TopKSearch(
        "question", ["item"], 6, scorer=score_with_memory_check
    ).run(questions_df, items_df)
    nearest_ids = np.argsort(
        np.tile(
            pairwise_distances(question_vectors, unique_vectors.astype(float)).round(6),
            4,
        ),
        kind="stable",
    )[:, :6]
    expected = [
        (question_id, rank + 1, item_id)
        for (question_id, rank), item_id in np.ndenumerate(nearest_ids)
    ]
    assert sorted(collect_tuples(hits_df, "question", "hit_rank", "item")) == expected
