"""Tests for streaming deduplication, checked against a reference implementation that groups by the full text."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lakeweir.llm import exact_dedup, queries
from lakeweir.llm.exact_dedup import Deduplicator, drop_exact_duplicates
from lakeweir.llm.scratch import ScratchTable
from lakeweir.llm.sql import EXACT_DUPLICATES_SQL
from tests.llm.corpus import (
    LOWER_ASCII,
    assert_filtered_rows,
    make_edge_case_documents,
    make_documents_df,
)
from tests.support import assert_same_rows, collect_rows, run_duckdb, collect_tuples


def reference_duplicate_groups(rows):
    ids_by_text = {}
    groups = [
        ids_by_text.setdefault((text or "").translate(LOWER_ASCII), [])
        for _, text in rows
    ]
    for (doc_id, _), group in zip(rows, groups):
        group.append(doc_id)
    keep_ids = [max(set(group) - {None}, default=None) for group in groups]
    return [
        (doc_id, keep_id, len(group), doc_id == keep_id)
        for (doc_id, _), group, keep_id in zip(rows, groups, keep_ids)
    ]


def test_groups_are_correct_despite_hash_collisions_crash_and_restart(
    spark, cluster_like, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "HITS_PER_SHARE", 7)
    rows = [
        *make_edge_case_documents(),
        *((100 + n, ["hot", "HOT", "hat"][n % 3]) for n in range(60)),
    ]
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    deduplicator = Deduplicator(
        spark,
        str(input_dir),
        str(tmp_path / "job"),
        digest=lambda text: bytes([len(text) % 4]),
    )

    def inject_crash(_):
        raise OSError("made-up crash")

    pq.write_table(
        make_documents_df(spark, rows[::2]).toArrow(),
        input_dir / "100% [first].parquet",
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(ScratchTable, "discard", inject_crash)
        deduplicator.catch_up()
    pq.write_table(
        make_documents_df(spark, rows[1::2]).toArrow(), input_dir / "second.parquet"
    )
    query = deduplicator.start()
    query.awaitTermination()

    assert collect_tuples(
        deduplicator.groups(), "doc_id", "keep_id", "group_size", "kept"
    ) == sorted(reference_duplicate_groups(rows), key=repr)
    assert [progress.batchId for progress in query.recentProgress] == [0, 1]
    (state,) = query.lastProgress.stateOperators
    assert (
        state.numRowsTotal == 4
        and state.numRowsRemoved == 0
        and "rocksdbPutCount" in state.customMetrics
    )


def test_keeps_one_row_per_distinct_text(spark):
    rows = make_edge_case_documents()
    expected = {
        row
        for row, (*_, is_kept) in zip(rows, reference_duplicate_groups(rows))
        if is_kept
    }
    assert_filtered_rows(
        drop_exact_duplicates(make_documents_df(spark, rows)), expected
    )


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_duckdb(data_dir, EXACT_DUPLICATES_SQL).to_pylist()
    assert_same_rows(collect_rows(queries.exact_duplicates(spark, data_dir)), expected)
