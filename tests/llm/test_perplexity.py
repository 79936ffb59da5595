"""Tests for the Pitman-Yor model, checking the sampler against enumeration and probabilities against their definition."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from lakeweir.llm import queries
from lakeweir.llm.perplexity import score_documents
from lakeweir.llm.pitman_yor import fit_pitman_yor
from lakeweir.llm.seating import (
    STRENGTHS,
    log_stirling_numbers,
    sample_tables,
    strength_log_likelihoods,
)
from tests.llm.corpus import (
    split_ascii_words,
    make_edge_case_documents,
    make_documents_df,
)
from tests.support import read_rows, collect_rows, collect_tuples


def enumerate_seatings(num_customers):
    """Yield the table sizes for every seating of distinguishable customers in a Chinese restaurant process."""
    if not num_customers:
        yield []
        return
    for sizes in enumerate_seatings(num_customers - 1):
        yield [*sizes, 1]
        for table in range(len(sizes)):
            yield [size + (index == table) for index, size in enumerate(sizes)]


def assert_counts_and_base_scores(scored_rows, rows, training_texts):
    counts = Counter(
        token for text in training_texts for token in [*split_ascii_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_ascii_words(text), None]]
        expected.append(
            (
                str(doc_id),
                len(token_counts),
                np.count_nonzero(token_counts),
                np.log10(np.add(token_counts, 0.5) / smoothed_total).sum(),
            )
        )
    actual = [
        (str(row["doc_id"]), row["n_tokens"], row["n_known"], row["base_score"])
        for row in scored_rows
    ]
    assert sorted(actual) == [
        (*fields, pytest.approx(base_score)) for *fields, base_score in sorted(expected)
    ]


def test_sampled_table_counts_match_enumerated_distribution():
    weights = np.zeros(7)
    for sizes in enumerate_seatings(6):
        weights[len(sizes)] += math.prod(
            0.8 * math.gamma(size - 0.6) / math.gamma(0.4) for size in sizes
        )
    table_counts = sample_tables(
        np.full(200_000, 6), np.full(200_000, 0.8), 0.6, np.random.default_rng(0)
    )
    assert np.allclose(
        np.bincount(table_counts) / len(table_counts),
        weights / weights.sum(),
        atol=0.005,
    )


@pytest.mark.parametrize("appeal", [0.01, 20, 500, 1e5])
def test_normal_approximation_is_close_to_exact_distribution(appeal):
    log_weights = log_stirling_numbers(600, 0.75)[600] + np.arange(601) * np.log(appeal)
    pmf = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = pmf @ np.arange(601)
    table_counts = sample_tables(
        np.full(20_000, 600), np.full(20_000, appeal), 0.75, np.random.default_rng(0)
    )
    assert table_counts.mean() == pytest.approx(mean, rel=0.05, abs=1)
    assert table_counts.std() == pytest.approx(
        math.sqrt(pmf @ (np.arange(601) - mean) ** 2), rel=0.15, abs=0.3
    )


def test_recovers_strength_parameter_from_simulated_data():
    rng = np.random.default_rng(0)
    table_counts = np.ones(300, int)
    for num_customers in range(1, 400):
        table_counts += rng.random(300) < (30 + 0.5 * table_counts) / (
            30 + num_customers
        )
    assert (
        22
        < STRENGTHS[
            strength_log_likelihoods(np.full(300, 400), table_counts, 0.5).argmax()
        ]
        < 42
    )


def test_conditional_probabilities_sum_to_one_and_reflect_word_order(
    spark, cluster_like, monkeypatch
):
    monkeypatch.setattr("lakeweir.llm.blocks.FAN_OUT", 5)
    rng, words = random.Random(0), list("abcdef")

    def generate_random_walk_text():
        steps = np.cumsum(rng.choices([1, 1, 1, 1, 1, 2], k=rng.randrange(30)))
        return " ".join(words[step % 6] for step in steps)

    training_rows = [(doc_id, generate_random_walk_text()) for doc_id in range(300)]
    model = fit_pitman_yor(
        make_documents_df(spark, training_rows),
        burn_in=2,
        samples=2,
        text_bytes_per_block=1500,
    )
    words.append("unknown")
    texts = ["", *words, *(f"{first} {second}" for first in words for second in words)]
    scores = dict(
        collect_tuples(
            score_documents(make_documents_df(spark, list(enumerate(texts))), model),
            "doc_id",
            "score",
        )
    )
    text_probs = 10 ** np.array([scores[doc_id] for doc_id in range(len(texts))])
    empty_prob = text_probs[0]
    one_word_probs = text_probs[1:8]
    two_word_probs = text_probs[8:].reshape(7, 7)

    # If each next-token distribution sums to one, the one- and two-word texts determine the first-word probabilities.
    first_word_probs = np.linalg.solve(
        np.eye(7) - two_word_probs / one_word_probs, one_word_probs
    )
    assert empty_prob + first_word_probs.sum() == pytest.approx(1, abs=1e-4)
    transition_probs = (
        two_word_probs / one_word_probs * first_word_probs / first_word_probs[:, None]
    )
    assert all(
        0.7 < transition_probs[i, (i + 1) % 6] < 0.85 and transition_probs[i, i] < 0.01
        for i in range(6)
    )


def test_edge_case_rows_are_scored_and_fit_is_independent_of_partitioning(spark):
    rows = [*make_edge_case_documents(), (11, "never seen one")]
    documents_df = make_documents_df(spark, rows)
    training_df = make_documents_df(spark, rows[:-1])
    models = [
        fit_pitman_yor(df, burn_in=1, samples=1, text_bytes_per_block=50_000)
        for df in (training_df, training_df.repartition(3))
    ]
    scored_rows = collect_rows(score_documents(documents_df, models[0], passes=1))
    assert_counts_and_base_scores(scored_rows, rows, [text for _, text in rows[:-1]])
    assert all(row["score"] < 0 and row["perplexity"] > 1 for row in scored_rows)
    assert collect_tuples(models[0].weights) == collect_tuples(models[1].weights)


def test_model_trained_on_empty_corpus(spark):
    model = fit_pitman_yor(make_documents_df(spark, []), burn_in=1, samples=1)
    assert collect_tuples(
        score_documents(make_documents_df(spark, [(1, "a b")]), model, passes=1)
    ) == [(1, 3, 0, 0, 0, 1)]
    assert score_documents(make_documents_df(spark, []), model, passes=1).isEmpty()


def test_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    scored_rows = collect_rows(queries.document_perplexities(spark, data_dir))
    assert_counts_and_base_scores(
        scored_rows,
        rows,
        [text for doc_id, text in rows if zlib.crc32(b"%d" % doc_id) % 5 != 1],
    )
    assert {row["train_tokens"] for row in scored_rows} == {
        sum(row["n_tokens"] for row in scored_rows if not row["held_out"])
    }
    held_out_rows = [row for row in scored_rows if row["held_out"]]
    assert sum(row["score"] for row in held_out_rows) > sum(
        row["base_score"] for row in held_out_rows
    )
