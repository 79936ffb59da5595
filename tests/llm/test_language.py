"""Tests for language identification: exact inference, held-out accuracy and code-switching."""

import itertools
import random

import numpy as np
import pytest

from lakeweir.llm import queries
from lakeweir.llm.chain import forward_backward
from lakeweir.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
    filter_by_recognised_share,
)
from tests.llm.corpus import assert_filtered_rows, make_documents_df, generate_text
from tests.support import read_rows, collect_rows, collect_tuples

# Three synthetic languages that share the word "na".
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "su", "na"),
    "bb": ("sch", "ung", "ör", "ei", "na"),
    "cc": ("жа", "ро", "ди", "na"),
}
COLUMNS = ("doc_id", "text", "lang")


def generate_language_text(language, num_words, seed=0):
    return generate_text(num_words, seed, SYLLABLES[language])


@pytest.fixture(scope="module")
def labelled():
    rows = [
        (seed, generate_language_text(language, 80, seed), language)
        for language in SYLLABLES
        for seed in range(40)
    ]
    return [
        *rows,
        (1, None, "zz"),
        (2, "123", "zz"),
        (None, generate_language_text("aa", 9), None),
        *[rows[0]] * 50,
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    return fit_language_model(make_documents_df(spark, labelled, COLUMNS))


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 2, 2, 7, 8, 11])
    scores = rng.normal(size=(11, 3)) * 3
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    log_partition = 0
    for start, end in itertools.pairwise(bounds):
        paths = [list(path) for path in itertools.product(range(3), repeat=end - start)]
        weights = np.exp(
            [
                scores[range(start, end), p].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        log_partition += np.log(weights.sum())
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[range(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    assert all(
        map(
            np.allclose,
            forward_backward(scores, transitions, bounds),
            (marginals, transition_counts, log_partition),
        )
    )


def test_code_switched_text_is_segmented_at_language_boundaries(spark, model):
    expected_segments = [
        ("aa", "İkalo na misu lomi na kaka"),
        ("bb", "Schung na örei ungsch"),
        ("cc", "ЖАРО na диро"),
    ]
    text = " — ".join(words for _, words in expected_segments)
    (row,) = collect_rows(
        identify_languages(make_documents_df(spark, [(1, text)]), model)
    )
    assert [
        (segment["lang"], text[segment["start"] : segment["end"]])
        for segment in row["segments"]
    ] == expected_segments
    assert (row["lang_pred"], row["n_words"]) == ("aa", 13) and row[
        "score"
    ] == pytest.approx(6 / 13, abs=0.05)


def test_edge_case_rows_are_labelled_and_filtered(spark, cluster_like, model):
    undetermined_rows = [(1, None), (2, ""), (3, "12 🌿 — ́")]
    mixed_row = (
        4,
        generate_language_text("aa", 50) + " " + generate_language_text("bb", 50),
    )
    monolingual_rows = [
        (None, generate_language_text("cc", 20)),
        (5, generate_language_text("bb", 20)),
        (5, generate_language_text("bb", 20)),
    ]
    long_row = (
        6,
        generate_language_text("bb", 2000) + " " + generate_language_text("aa", 20_000),
    )
    documents_df = make_documents_df(
        spark, [*undetermined_rows, mixed_row, *monolingual_rows, long_row]
    )

    predictions = collect_tuples(
        identify_languages(documents_df, model), "doc_id", "lang_pred", "score"
    )
    assert predictions[:3] == [(doc_id, "und", 0) for doc_id, _ in undetermined_rows]
    assert [prediction[:2] for prediction in predictions[4:]] == [
        (5, "bb"),
        (5, "bb"),
        (6, "aa"),
        (None, "cc"),
    ]
    assert_filtered_rows(
        filter_by_language(documents_df, model), [*monolingual_rows, long_row]
    )
    assert_filtered_rows(
        filter_by_language(documents_df, model, ["cc"]), monolingual_rows[:1]
    )


def test_recognised_share_filter_keeps_code_switched_text_and_drops_unknown_text(
    spark, cluster_like, model
):
    unknown_rows = [
        (1, None),
        (2, ""),
        (3, "12 🌿"),
        (4, generate_text(80, 1, ("αβ", "γο", "δε", "λι"))),
    ]
    code_switched_rows = [
        (5, generate_language_text("aa", 50) + " " + generate_language_text("bb", 50))
    ] * 2
    other_language_rows = [
        (
            None,
            generate_language_text("aa", 30) + " " + generate_language_text("cc", 70),
        ),
        (6, generate_language_text("cc", 20_000)),
    ]
    documents_df = make_documents_df(
        spark, [*unknown_rows, *code_switched_rows, *other_language_rows]
    )
    assert_filtered_rows(
        filter_by_recognised_share(documents_df, model),
        [*code_switched_rows, *other_language_rows],
    )
    assert_filtered_rows(
        filter_by_recognised_share(documents_df, model, ["aa", "bb"]),
        code_switched_rows,
    )
    assert_filtered_rows(
        filter_by_recognised_share(make_documents_df(spark, []), model), []
    )


def test_fit_ignores_row_order_and_uninformative_rows(spark, labelled, model):
    shuffled_rows = random.Random(1).sample(labelled, len(labelled))
    refitted_model = fit_language_model(
        make_documents_df(spark, shuffled_rows, COLUMNS).repartition(5)
    )
    assert (
        model.languages == list(SYLLABLES)
        and (refitted_model.weights == model.weights).all()
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "word", "aa")], ("aa", 1))]
)
def test_models_trained_on_zero_or_one_language(spark, rows, expected):
    model = fit_language_model(make_documents_df(spark, rows, COLUMNS))
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, "any text")]), model
    )
    assert collect_tuples(predictions_df, "lang_pred", "score") == [expected]
    assert_filtered_rows(filter_by_language(make_documents_df(spark, []), model), [])


def test_held_out_accuracy(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")
    }
    predictions = collect_rows(queries.document_languages(spark, data_dir))
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert (
        len(predictions) == len(true_labels)
        and len(is_correct) > len(true_labels) / 5
        and np.mean(is_correct) >= 0.99
    )
