"""Tests for repeated substring removal, checked against a brute-force sliding window count."""

import hashlib
import random
import re
from collections import Counter
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeweir.llm import queries, suffix_sort
from lakeweir.llm.repeats import remove_repeats
from tests.llm.corpus import make_edge_case_documents, make_documents_df, generate_text
from tests.support import read_rows, collect_tuples


def reference_remove_repeats(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + min_length]
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        keep_mask = bytearray([1]) * len(text)
        for start in range(len(text) - min_length + 1):
            if window_counts[text[start : start + min_length]] > 1:
                keep_mask[start : start + min_length] = bytes(min_length)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\0+", keep_mask)
        ]
        yield doc_id, len(text), keep_mask.count(0), spans, bytes(
            compress(text, keep_mask)
        )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"abababab", b"\0" * 9]),
        min_size=1,
        max_size=30,
    ),
    st.integers(1, 300),
)
def test_suffixes_are_sorted_to_requested_depth(parts, depth):
    data = b"".join(parts)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_sort, "SUFFIXES_AT_ONCE", 3)
        suffixes = suffix_sort.sort_suffixes(np.frombuffer(data, np.uint8), depth)
    assert sorted(suffixes) == list(range(len(data)))
    assert [data[offset : offset + depth] for offset in suffixes] == sorted(
        data[offset : offset + depth] for offset in suffixes
    )


def test_handles_edge_case_rows_and_repeats_at_length_threshold(spark, cluster_like):
    passage = generate_text(90, 20, "abcdefg")
    excerpt = generate_text(30_000, 7).encode()[32_600:33_100].decode(errors="ignore")
    rows = [
        *make_edge_case_documents(),
        (20, "<" + passage[:200] + ">"),
        (21, "[" + passage[:200] + "]"),
        (22, "(" + passage[:199] + ")"),
        (23, passage[:100]),
        (24, passage[100:200]),
        (25, "x" * 200),
        (26, "y" * 201),
        (27, "é" * 40_000),
        (28, "à" + passage[::-1] + "è" + passage[::-1] + "é"),
        (29, excerpt),
    ]
    assert collect_tuples(remove_repeats(make_documents_df(spark, rows))) == sorted(
        reference_remove_repeats(rows, 200), key=repr
    )


def test_skewed_buckets_are_split_up_to_full_window_length(spark):
    rng = random.Random(4)

    def generate_noise(length_limit):
        return "".join(rng.choices("abc", k=rng.randrange(length_limit)))

    rows = [
        (
            doc_id,
            generate_noise(30)
            + "a common phrase, x"
            + generate_noise(30)
            + "ab" * rng.randrange(15),
        )
        for doc_id in range(300)
    ]
    result_df = remove_repeats(
        make_documents_df(spark, rows), min_length=24, bucket_bytes=200
    )
    assert collect_tuples(result_df) == sorted(
        reference_remove_repeats(rows, 24), key=repr
    )


def test_empty_input_produces_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).isEmpty()


def test_corpus_repeat_removal_matches_brute_force(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    expected = [
        (*fields, len(spans), hashlib.sha256(remaining_bytes).hexdigest())
        for *fields, spans, remaining_bytes in reference_remove_repeats(rows, 200)
    ]
    assert collect_tuples(queries.repeated_passages(spark, small_dir)) == sorted(
        expected, key=repr
    )
