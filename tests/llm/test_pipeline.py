"""Tests for the corpus pipeline, using a synthetic corpus with rows for each filter stage to remove."""

import pyarrow.parquet as pq

import corpus_pipeline
from lakeweir.llm import simhash
from lakeweir.llm.scratch import stored
from tests.llm.corpus import assert_filtered_rows, make_documents_df, generate_text
from tests.support import get_executed_plan, collect_tuples

COLUMNS = ("doc_id", "text", "lang")
OTHER = ("sch", "ung", "ör", "ei")
UNLEARNED = ("αβ", "γο", "δε", "λι")


def write_tables(spark, output_dir, documents, benchmark_items):
    pq.write_table(
        make_documents_df(spark, documents, COLUMNS).toArrow(),
        output_dir / "documents.parquet",
    )
    pq.write_table(
        make_documents_df(spark, benchmark_items, ("item_id", "text")).toArrow(),
        output_dir / "benchmark.parquet",
    )


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    benchmark_text = generate_text(25, 100)
    clean_rows = [
        *((doc_id, generate_text(200, doc_id), "aa") for doc_id in range(20)),
        *(
            (doc_id, generate_text(200, doc_id, OTHER), "bb")
            for doc_id in range(20, 40)
        ),
        (40, generate_text(20_000, 40), None),
        (None, generate_text(200, 41), "aa"),
        (42, f"{generate_text(50, 1)} {generate_text(50, 1, OTHER)}", None),
    ]
    removed_by_stage = [
        [
            (50, None, "aa"),
            (51, "", None),
            (52, "1 2 3", "bb"),
            (53, generate_text(100, 1, UNLEARNED), None),
        ],
        [(-1, clean_rows[0][1].replace("k", "K"), "aa"), clean_rows[1]],
        [(60, generate_text(20_000, 40) + " kalo", "aa")],
        [(70, f"{generate_text(300, 70)}\n{benchmark_text}", "aa")],
    ]
    write_tables(
        spark, tmp_path, sum(removed_by_stage, clean_rows), [(1, benchmark_text)]
    )

    documents_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for stage_number, (name, stage) in enumerate(filter_stages, 1):
        documents_df = stored(stage(spark, documents_df, str(tmp_path)), name)
        assert_filtered_rows(
            documents_df, sum(removed_by_stage[stage_number:], clean_rows), COLUMNS
        )
    assert set(
        collect_tuples(pack_stage(spark, documents_df, str(tmp_path)), "doc_id")
    ) == {row[:1] for row in clean_rows}


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_near_duplicate_removal_does_not_broadcast_signatures(
    spark, tmp_path, monkeypatch
):
    captured_dfs = {}
    monkeypatch.setattr(
        simhash,
        "stored",
        lambda df, label: stored(captured_dfs.setdefault(label, df), label),
    )
    original_rows = [(1, generate_text(20_000, 40)), (2, generate_text(200, 2))]
    documents_df = make_documents_df(
        spark, [*original_rows, (3, generate_text(20_000, 40) + " kalo")]
    )
    assert_filtered_rows(
        corpus_pipeline.remove_near_copies(spark, documents_df, str(tmp_path)),
        original_rows,
    )
    assert "Broadcast" not in get_executed_plan(captured_dfs["fingerprint-links"])
