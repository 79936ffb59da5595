"""Tests for tokenization, sequence packing and training shards, using a reference tokenizer and exact round trips."""

import base64
import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeweir.llm import queries, token_shards
from lakeweir.llm.feistel import FeistelPermutation
from lakeweir.llm.packing import LENGTH_COSTS, pack_documents, pack_lengths, pack_tokens
from lakeweir.llm.token_shards import read_layout, read_sequences, write_token_shards
from lakeweir.llm.tokenizer import SPLIT_PATTERN, Encoder, Vocabulary
from tests.llm.corpus import make_edge_case_documents, make_documents_df
from tests.support import read_rows, collect_rows, collect_tuples


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def slow_ids(vocabulary):
    reference_tokenizer = tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks(),
        special_tokens={},
    )
    end_id = vocabulary.end_id
    return lambda text: [*reference_tokenizer.encode_ordinary(text or ""), end_id]


def assert_valid_packing(pieces, lengths, costs):
    max_capacity = max(costs)
    expected = Counter(
        (doc_id, offset, min(max_capacity, n_tokens - offset))
        for doc_id, n_tokens in lengths
        for offset in range(0, n_tokens or 0, max_capacity)
    )
    assert (
        Counter(
            (piece["doc_id"], piece["doc_offset"], piece["n_tokens"])
            for piece in pieces
        )
        == expected
    )
    sorted_pieces = sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["sequence_offset"])
    )
    capacities = []
    for _, sequence_pieces in groupby(
        sorted_pieces, key=lambda piece: piece["sequence_id"]
    ):
        used_tokens = 0
        for piece in sequence_pieces:
            assert piece["sequence_offset"] == used_tokens
            used_tokens += piece["n_tokens"]
        assert (piece["sequence_tokens"], piece["capacity"]) == (
            used_tokens,
            min(size for size in costs if size >= used_tokens),
        )
        capacities.append(piece["capacity"])
    return sum(piece["n_tokens"] for piece in pieces) / sum(capacities)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("as' \n\t\x1c\x85\xa0 　é7.🌿", max_size=14) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(encoder, slow_ids, texts):
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == list(
        map(slow_ids, texts)
    )


def test_encoder_supports_token_ids_wider_than_16_bits():
    wide_vocabulary = Vocabulary(
        b"\n".join(
            b"%s %d" % (base64.b64encode(bytes([byte])), 70_000 + byte)
            for byte in range(256)
        )
    )
    assert Encoder(wide_vocabulary).encode(pa.array(["a"]))[0].tolist() == [
        70_097,
        70_256,
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 5000])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == list(permutation.inverse(slots)) == list(range(size))


def test_permutation_is_uncorrelated_across_adjacent_indices_and_keys():
    slots_a, slots_b = (
        FeistelPermutation(10**12, key).forward(np.arange(5000)) for key in "ab"
    )
    assert (
        abs(np.corrcoef(slots_a[1:], slots_a[:-1])[0, 1]) < 0.05
        and abs(np.corrcoef(slots_a, slots_b)[0, 1]) < 0.05
    )


def test_packing_opens_cheapest_capacity_uses_best_fit_and_downsizes(spark):
    lengths_df = spark.createDataFrame(
        list(enumerate([17, 8, 6, 5, 4, 3, 2])), "doc_id bigint, n_tokens bigint"
    )
    pieces = collect_tuples(
        pack_lengths(lengths_df, {5: 7, 10: 10, 20: 30}),
        "sequence_id",
        "capacity",
        "n_tokens",
    )
    assert pieces == [
        (0, 20, 17),
        (0, 20, 3),
        (1, 10, 2),
        (1, 10, 8),
        (2, 10, 4),
        (2, 10, 6),
        (3, 5, 5),
    ]
    equal_lengths_df = spark.createDataFrame(
        [(1, 6), (2, 6), (3, 6)], "doc_id bigint, n_tokens bigint"
    )
    assert collect_tuples(
        pack_lengths(equal_lengths_df, {6: 7, 10: 10}),
        "doc_id",
        "sequence_id",
        "capacity",
    ) == [(n + 1, n, 6) for n in range(3)]


def test_grouped_packing_is_efficient_and_independent_of_partitioning(
    spark, cluster_like
):
    rng = random.Random(0)
    lengths = [
        *((doc_id, int(rng.lognormvariate(6, 1.3))) for doc_id in range(3000)),
        *[(None, 700)] * 1500,
        (1, None),
        (2, 8192),
    ]
    lengths_df = spark.createDataFrame(lengths, "doc_id bigint, n_tokens bigint")
    packed_df = pack_lengths(lengths_df, group_pieces=1000)
    assert assert_valid_packing(collect_rows(packed_df), lengths, LENGTH_COSTS) > 0.99
    assert collect_tuples(packed_df) == collect_tuples(
        pack_lengths(lengths_df.repartition(3), group_pieces=1000)
    )


def test_packing_preserves_all_tokens_of_edge_case_rows_and_corpus(
    spark, data_dir, vocabulary, slow_ids
):
    corpus_rows = [
        (row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")
    ]
    packed_edge_cases_df = pack_documents(
        make_documents_df(spark, make_edge_case_documents()), vocabulary
    )
    for packed_df, rows in (
        (packed_edge_cases_df, make_edge_case_documents()),
        (queries.packed_sequences(spark, data_dir), corpus_rows),
    ):
        assert_valid_packing(
            collect_rows(packed_df),
            [(doc_id, len(slow_ids(text))) for doc_id, text in rows],
            LENGTH_COSTS,
        )


def test_packed_token_ids_round_trip(spark, cluster_like, vocabulary, slow_ids):
    rows = [
        *make_edge_case_documents(),
        (11, "red"),
        (11, "blue"),
        *[(12, "a copy")] * 300,
    ]
    costs = {64: 80, 512: 550}
    restored = Counter()
    for sequence in pack_tokens(
        make_documents_df(spark, rows), vocabulary, costs, group_pieces=100
    ).collect():
        ids, used_tokens = sequence.input_ids, sequence.sequence_tokens
        assert len(ids) == sequence.capacity and set(ids[used_tokens:]) <= {
            vocabulary.end_id
        }
        end_offsets = [
            *(piece.sequence_offset for piece in sequence.pieces[1:]),
            used_tokens,
        ]
        for (start, doc_id, doc_offset), end in zip(sequence.pieces, end_offsets):
            restored[doc_id, doc_offset, *ids[start:end]] += 1
    encoded = [(doc_id, slow_ids(text)) for doc_id, text in rows]
    assert restored == Counter(
        (doc_id, offset, *ids[offset : offset + 512])
        for doc_id, ids in encoded
        for offset in range(0, len(ids), 512)
    )
    assert pack_tokens(make_documents_df(spark, []), vocabulary).isEmpty()


def test_packed_token_ids_match_packed_sequence_offsets(spark, small_dir):
    columns = ["sequence_id", "capacity", "sequence_offset", "doc_id", "doc_offset"]
    pieces_df = queries.packed_token_ids(spark, small_dir).selectExpr(
        "sequence_id", "capacity", "inline(pieces)"
    )
    assert collect_tuples(pieces_df, *columns) == collect_tuples(
        queries.packed_sequences(spark, small_dir), *columns
    )


def test_shards_contain_every_document_and_can_be_read_from_any_slot(
    spark, tmp_path, vocabulary, slow_ids
):
    rows = make_edge_case_documents()
    output_dir = str(tmp_path / "100% shards")
    rerun_dir = str(tmp_path / "again")
    index = collect_rows(
        write_token_shards(
            make_documents_df(spark, rows), output_dir, vocabulary, "k", 64, 300
        ).orderBy("slot")
    )
    sequences = np.array(list(read_sequences(output_dir)))
    layout = read_layout(output_dir)

    token_stream = (
        sequences[np.argsort([entry["sequence_no"] for entry in index])]
        .ravel()
        .tolist()
    )
    document_spans = collect_tuples(spark.read.parquet(f"{output_dir}/documents"))
    restored = [
        (doc_id, token_stream[start : start + size])
        for doc_id, start, size in document_spans
    ]
    assert sorted(restored, key=repr) == sorted(
        ((doc_id, slow_ids(text)) for doc_id, text in rows), key=repr
    )
    assert sum(entry["n_tokens"] for entry in index) == layout.tokens and set(
        token_stream[layout.tokens :]
    ) <= {layout.end_id}
    assert [entry["sha256"] for entry in index] == [
        hashlib.sha256(sequence).hexdigest() for sequence in sequences
    ]
    assert (
        layout.shards > 3
        and (np.array(list(read_sequences(output_dir, 451))) == sequences[451:]).all()
    )

    write_token_shards(
        make_documents_df(spark, rows[::-1]).repartition(3),
        rerun_dir,
        vocabulary,
        "k",
        64,
        500,
        passes=1,
    )
    assert (np.array(list(read_sequences(rerun_dir))) == sequences).all()
    with pytest.raises(FileExistsError):
        write_token_shards(make_documents_df(spark, rows), output_dir, vocabulary, "k")


def test_interrupted_write_resumes_after_last_completed_pass(
    spark, tmp_path, vocabulary, monkeypatch
):
    rows = make_edge_case_documents()
    original_write_shards = token_shards._write_shards
    started_passes = []

    def write(dir_name, documents=rows, key="k"):
        return write_token_shards(
            make_documents_df(spark, documents),
            str(tmp_path / dir_name),
            vocabulary,
            key,
            64,
            100,
        )

    def fail_on_second_pass(positioned_df, layout, shards, location):
        started_passes.append(shards)
        if len(started_passes) == 2:
            raise InterruptedError
        return original_write_shards(positioned_df, layout, shards, location)

    expected = collect_tuples(write("whole"))
    monkeypatch.setattr(token_shards, "_write_shards", fail_on_second_pass)
    with pytest.raises(InterruptedError):
        write("resumed")
    for overrides in (
        {"key": "other"},
        {
            "documents": [
                (doc_id, "two" if text == "one" else text) for doc_id, text in rows
            ]
        },
    ):
        with pytest.raises(FileExistsError, match="unfinished"):
            write("resumed", **overrides)

    assert collect_tuples(write("resumed")) == expected
    assert len(started_passes) == 4 and started_passes[2] == started_passes[1]
    baseline_dir = str(tmp_path / "whole")
    resumed_dir = str(tmp_path / "resumed")
    assert np.array_equal(
        list(read_sequences(resumed_dir)), list(read_sequences(baseline_dir))
    )
    assert collect_tuples(
        spark.read.parquet(f"{resumed_dir}/documents")
    ) == collect_tuples(spark.read.parquet(f"{baseline_dir}/documents"))


def test_empty_input_produces_no_shards(spark, tmp_path, vocabulary):
    assert write_token_shards(
        make_documents_df(spark, []), str(tmp_path), vocabulary, "k"
    ).isEmpty()
    assert list(read_sequences(str(tmp_path))) == []


def test_corpus_round_trips_through_shards_in_doc_id_order(
    spark, data_dir, tmp_path, slow_ids
):
    index_df = queries.training_shards(spark, data_dir, str(tmp_path))
    slots = [
        slot for _, slot in sorted(collect_tuples(index_df, "sequence_no", "slot"))
    ]
    documents = sorted(read_rows(data_dir, "documents"), key=lambda row: row["doc_id"])
    expected = [token_id for row in documents for token_id in slow_ids(row["text"])]
    assert (
        np.array(list(read_sequences(str(tmp_path))))[slots]
        .ravel()
        .tolist()[: len(expected)]
        == expected
    )
