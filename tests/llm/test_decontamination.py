"""Tests for benchmark overlap detection, checked against a brute-force n-gram search."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeweir.llm import queries
from lakeweir.llm.automaton import WordAutomaton
from lakeweir.llm.decontamination import decontaminate, find_overlaps
from lakeweir.llm.sql import BENCHMARK_OVERLAP_SQL
from tests.llm.corpus import (
    LOWER_ASCII,
    assert_filtered_rows,
    make_edge_case_documents,
    make_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows, run_duckdb, collect_tuples


def make_benchmark_df(spark, rows):
    return make_documents_df(spark, rows, ("item_id", "text"))


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_ASCII)
    )


def reference_overlap(text, items, window_size):
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        size = min(window_size, len(item))
        ngrams = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, item_ids - {None}))


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.text("abc", max_size=9), max_size=5),
    st.text("abc", max_size=25),
    st.integers(1, 5),
)
def test_automaton_tracks_longest_match_and_matching_windows(items, text, window_size):
    automaton = WordAutomaton.build(enumerate(items), window_size)
    text = "".join(letter for letter in text if letter in automaton.vocabulary)
    for end, (state, match_length) in enumerate(
        automaton.walk(map(automaton.vocabulary.get, text)), 1
    ):
        assert match_length == max(
            n
            for n in range(end + 1)
            if any(text[end - n : end] in item for item in items)
        )
        item_ids = set().union(
            *(
                automaton.windows[window_key][1]
                for window_key in automaton.windows_ending(state, match_length)
            )
        )
        sizes = [min(window_size, len(item)) for item in items]
        assert item_ids == {
            item_id
            for item_id, size in enumerate(sizes)
            if 0 < size <= end and text[end - size : end] in items[item_id]
        }


@pytest.mark.parametrize("automaton_words", [10_000, 70])
def test_overlaps_match_brute_force_with_single_or_multiple_automata(
    spark, cluster_like, automaton_words
):
    rng = random.Random(2)

    def make_random_text(num_words):
        return "".join(
            rng.choice(["a", "B", "é", "7"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(num_words)
        )

    items = [
        (item_id, make_random_text(size))
        for item_id, size in enumerate([3, 4, 5, 6, 12, 12, 12, 20, 0, 9, 9, 9])
    ]
    items += [
        (20, None),
        (None, generate_text(60, 4)),
        (10, "one"),
        items[4],
        (21, generate_text(30_000, 7)[-99:]),
    ]
    rows = [
        *make_edge_case_documents(),
        *((100 + n, make_random_text(n)) for n in range(80)),
    ]
    overlaps = find_overlaps(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        5,
        automaton_words,
    )
    expected = sorted(
        ((doc_id, *reference_overlap(text, items, 5)) for doc_id, text in rows),
        key=repr,
    )
    assert (
        collect_tuples(overlaps, "doc_id", "n_words", "n_hit", "item_ids") == expected
    )


def test_removes_overlapping_spans_and_drops_heavily_contaminated_documents(spark):
    question = "Which of these Rivers flows north, and into which sea does it run?"
    filler = generate_text(60, 9)
    rows = [
        *make_edge_case_documents(),
        (20, f"{filler} «x» ({question.upper()}) {filler}"),
        (21, f"Q: {question}"),
    ]
    benchmark_df = make_benchmark_df(spark, [(1, question)])
    assert_filtered_rows(
        decontaminate(make_documents_df(spark, rows), benchmark_df),
        [*rows[:-2], (20, f"{filler} «x» (?) {filler}")],
    )
    assert_filtered_rows(
        decontaminate(make_documents_df(spark, rows), make_benchmark_df(spark, [])),
        rows,
    )
    assert_filtered_rows(decontaminate(make_documents_df(spark, []), benchmark_df), [])


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_duckdb(data_dir, BENCHMARK_OVERLAP_SQL).to_pylist()
    assert_same_rows(collect_rows(queries.benchmark_overlap(spark, data_dir)), expected)
    assert any(row["contaminated"] for row in expected)
