"""Test that approximate aggregations and ML models stay within their stated error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from lakeweir.jobs import rejection_model
from lakeweir.operators.envelope import decode_records, filter_valid_records
from lakeweir.plans import analytics, feed
from lakeweir.sources.datasets import read_dataset
from tests.support import (
    CLUSTER_LIKE_CONF,
    DAY_MS,
    assert_same_rows,
    read_rows,
    collect_rows,
    run_duckdb,
    session_settings,
    collect_tuples,
)

METHOD_RATE_SQL = """
    WITH examples AS (
        SELECT pagamento.id, status = 'Rejeitado' AS rejected, metodo_pagamento, created_at < '2024-02-15' AS is_past
        FROM pagamento JOIN compras ON compra_id = compras.id
        WHERE status IN ('Pago', 'Rejeitado') AND created_at IS NOT NULL
    )
    SELECT id AS payment_id, rejected,
           (count_if(is_past AND rejected) OVER method + 1) / (count_if(is_past) OVER method + 2) AS probability
    FROM examples
    WINDOW method AS (PARTITION BY metodo_pagamento)
    QUALIFY NOT is_past
"""


@pytest.fixture(scope="module")
def changes(spark, large_dir):
    valid_df = filter_valid_records(
        decode_records(read_dataset(spark, large_dir, "topic_records"))
    )
    return set(
        collect_tuples(
            valid_df,
            "topic",
            "id",
            "ts_ms",
            "lsn",
            "op",
            col("source.ts_ms").alias("commit_ms"),
        )
    )


def epoch_ms_to_date(ts_ms):
    return date(1970, 1, 1) + timedelta(ts_ms // DAY_MS)


def log_loss(rows):
    return -sum(
        math.log(row["probability"] if row["rejected"] else 1 - row["probability"])
        for row in rows
    ) / len(rows)


def test_approx_changed_keys_error_is_within_five_percent(spark, large_dir, changes):
    ids_by_topic_day = defaultdict(set)
    for topic, row_id, ts_ms, *_ in changes:
        ids_by_topic_day[topic, epoch_ms_to_date(ts_ms)].add(row_id)
    estimates = collect_tuples(feed.approx_changed_keys(spark, large_dir))

    assert sorted(row[:2] for row in estimates) == sorted(ids_by_topic_day)
    for topic, day, *approx_counts in estimates:
        for estimate, window_days in zip(approx_counts, (1, 7)):
            exact = len(
                set().union(
                    *(
                        ids_by_topic_day[topic, day - timedelta(i)]
                        for i in range(window_days)
                    )
                )
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_lag_quantiles_rank_error_is_within_half_a_percent(
    spark, large_dir, changes
):
    lags_by_topic_day = defaultdict(list)
    for topic, _, ts_ms, _, op, commit_ms in changes:
        if op != "r" and commit_ms is not None:
            lags_by_topic_day[topic, epoch_ms_to_date(ts_ms)].append(ts_ms - commit_ms)
    estimates = collect_tuples(feed.approx_lag_quantiles(spark, large_dir))

    assert sorted(row[:2] for row in estimates) == sorted(lags_by_topic_day)
    for topic, day, count, max_lag, *quantiles in estimates:
        lags = lags_by_topic_day[topic, day]
        assert (count, max_lag, quantiles) == (len(lags), max(lags), sorted(quantiles))
        for estimate, probability in zip(quantiles, (0.5, 0.95, 0.99)):
            assert estimate in lags
            assert sum(lag < estimate for lag in lags) <= (probability + 0.005) * count
            assert sum(lag <= estimate for lag in lags) >= (probability - 0.005) * count


def test_approx_hot_keys_finds_all_frequent_keys_and_excludes_rare_keys(
    spark, cluster_like, large_dir
):
    keyed_records = (
        row
        for row in read_rows(large_dir, "topic_records")
        if row["record_key"] is not None
    )
    counts = Counter(
        (row["topic"], row["record_key"].decode()) for row in keyed_records
    )
    tolerance = 0.001 * counts.total()
    estimates = {
        (topic, key): estimate
        for topic, key, estimate in collect_tuples(
            feed.approx_hot_keys(spark, large_dir)
        )
    }

    assert estimates and {
        key for key, count in counts.items() if count > 2 * tolerance
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert counts[key] >= tolerance and abs(estimate - counts[key]) <= tolerance


def test_rejection_model_beats_payment_method_baseline_on_holdout(spark, large_dir):
    predictions = collect_rows(analytics.predict_payment_rejection(spark, large_dir))
    baseline = run_duckdb(large_dir, METHOD_RATE_SQL).to_pylist()

    assert_same_rows(
        *(
            [{**row, "probability": None} for row in rows]
            for rows in (predictions, baseline)
        )
    )
    assert log_loss(predictions) < log_loss(baseline)
    with session_settings(spark, CLUSTER_LIKE_CONF):
        assert_same_rows(
            collect_rows(analytics.predict_payment_rejection(spark, large_dir)),
            predictions,
        )


@pytest.mark.parametrize("kept", ["false", "rejected", "NOT rejected"])
def test_rejection_model_handles_empty_or_single_class_training_data(
    spark, awkward_dir, tmp_path, kept
):
    tables = (
        read_dataset(spark, awkward_dir, name)
        for name in ("pagamento", "compras", "usuario")
    )
    examples_df = rejection_model.build_payment_examples(*tables)
    rejection_model.fit_model(
        rejection_model.open_model(spark, str(tmp_path)), examples_df.filter(kept)
    )
    predictions_df = rejection_model.predict(
        rejection_model.open_model(spark, str(tmp_path)), examples_df
    )
    assert (
        predictions_df.filter("probability > 0 AND probability < 1").count()
        == examples_df.count()
        > 0
    )
