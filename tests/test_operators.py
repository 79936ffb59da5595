"""Compare skew-aware operators with reference implementations and check their query plans."""

import random
from datetime import datetime, timedelta, timezone
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lit, spark_partition_id, zeroifnull

from lakeweir.functions import time
from lakeweir.operators.capture import diff_snapshots
from lakeweir.operators.components import connected_components
from lakeweir.operators.envelope import decode_distinct_changes
from lakeweir.operators.joins import skew_aware_join, prefilter_by_keys
from lakeweir.operators.ordered import (
    preceding_max,
    preceding_sum,
    next_non_null,
    previous_non_null,
    scan_in_order,
)
from lakeweir.plans import analytics, integrity
from lakeweir.plans.history import user_history
from lakeweir.session import new_scratch_path, side_by_side
from lakeweir.session import materialize
from lakeweir.sources.database import build_page_range_predicates
from lakeweir.sources.datasets import read_dataset
from tests.support import (
    assert_matches_sql,
    read_rows,
    session_settings,
    collect_tuples,
)


def largest_task_share(df):
    partition_sizes = [
        count for _, count in collect_tuples(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_explain_output(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def reference_connected_components(edges):
    neighbours = {}
    for a, b in edges:
        neighbours.setdefault(a, set()).add(b)
        neighbours.setdefault(b, set()).add(a)
    components = set()
    while neighbours:
        component = set()
        frontier = {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = set().union(*map(neighbours.pop, frontier)) - component
        components.add(frozenset(component))
    return components


def test_user_history_materializes_only_hot_keys(
    spark, cluster_like, data_dir, monkeypatch
):
    materialized_dfs = []

    def spy_materialize(df, label):
        materialized_dfs.append(materialize(df, label))
        return materialized_dfs[-1]

    monkeypatch.setattr("lakeweir.operators.ordered.materialize", spy_materialize)
    assert_matches_sql(user_history(spark, data_dir), data_dir, "user_history")
    materialized_ids = {
        user_id
        for df in materialized_dfs
        if "id" in df.columns
        for (user_id,) in collect_tuples(df, "id")
    }
    assert "7" in materialized_ids and len(materialized_ids) < 10


def test_scans_match_window_functions(spark, cluster_like):
    rng = random.Random(2)
    keys = ["hot"] * 12 + [None] * 5 + ["a", "i", "z"]
    rows = [
        (
            rng.choice(keys),
            n or None,
            rng.randrange(99) if rng.random() < 0.02 else None,
        )
        for n in range(900)
    ]
    df = spark.createDataFrame(rows, "key string, position int, value int")
    value = col("value")
    scans = dict(
        before=previous_non_null(value),
        after=next_non_null(value),
        most=preceding_max(value),
        total=preceding_sum(value),
    )

    window = Window.partitionBy("key").orderBy("position")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        last(value, True).over(preceding_window),
        F.first(value, True).over(window.rowsBetween(1, Window.unboundedFollowing)),
        F.max(value).over(preceding_window),
        zeroifnull(F.sum(value).over(preceding_window)),
    )
    assert collect_tuples(
        scan_in_order(df, ["key"], ["position"], **scans)
    ) == collect_tuples(expected_df)


def test_scan_distributes_single_key_across_tasks(spark, cluster_like):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        df = spark.range(20_000).withColumn("key", lit(1))
        numbered_df = scan_in_order(df, ["key"], ["id"], n=preceding_sum(lit(1)))
        matching_df = numbered_df.filter("n = id")
        assert matching_df.count() == 20_000
        assert largest_task_share(matching_df) < 0.25


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_keys(
    spark, cluster_like, how
):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    fact_df = spark.range(9000).selectExpr("id", key_expr)
    dim_df = spark.range(400).selectExpr("id AS key", "-id AS detail")
    joined_df = skew_aware_join(fact_df, dim_df, ["key"], how, spread_by=["id"])

    assert collect_tuples(joined_df) == collect_tuples(fact_df.join(dim_df, "key", how))
    assert (
        largest_task_share(joined_df)
        < 0.3
        < largest_task_share(fact_df.join(dim_df, "key", how))
    )


def test_large_table_is_prefiltered_by_small_batch_keys(spark):
    table_df = spark.range(5000).selectExpr(
        "id % 1000 AS id", "nullif(id % 3, 0) AS lsn"
    )
    batch_df = spark.sql("SELECT * FROM VALUES (7, 1), (9, NULL) AS batch(id, lsn)")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert set(
            collect_tuples(prefilter_by_keys(table_df, batch_df, ["id", "lsn"]))
        ) == {(7, 1), (9, None)}
        assert prefilter_by_keys(table_df, table_df, ["id"]) is table_df


@pytest.mark.parametrize("finishing_edges", [0, 30])
def test_connected_components_of_chain_star_and_isolated_pairs(spark, finishing_edges):
    chain = random.Random(4).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((100, n) for n in range(101, 200)),
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    nodes_by_component = {}
    edges_df = spark.createDataFrame(edges, "a int, b int")
    for node, component in collect_tuples(
        connected_components(edges_df, finishing_edges)
    ):
        nodes_by_component.setdefault(component, set()).add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == reference_connected_components(edges)


def test_duplicate_users_are_linked_transitively_by_phone_or_email(
    spark, cluster_like, large_dir
):
    edges = []
    for user in read_rows(large_dir, "usuario"):
        phone = "".join(char for char in user["telefone"] or "" if char in "0123456789")
        nodes = [
            ("user", user["id"]),
            ("phone", phone),
            ("mail", (user["email"] or "").lower().strip(" ")),
        ]
        edges += [(nodes[0], node) for node in nodes if node[1]]
    groups = [
        [value for kind, value in component if kind == "user"]
        for component in reference_connected_components(edges)
    ]
    expected = [
        (user_id, min(group), len(group)) for group in groups for user_id in group
    ]
    assert collect_tuples(analytics.link_duplicate_users(spark, large_dir)) == sorted(
        expected, key=repr
    )


def test_applying_diff_to_old_snapshot_yields_new_snapshot(spark):
    rng = random.Random(6)
    old, new = (
        {n: rng.choice([None, "", "a", "A"]) for n in rng.sample(range(60), 45)}
        for _ in range(2)
    )
    snapshot_dfs = (
        spark.createDataFrame(list(state.items()), "id int, value string")
        for state in (old, new)
    )
    for key, op, old_value, new_value in collect_tuples(
        diff_snapshots(*snapshot_dfs, ["id"])
    ):
        assert (op == "c") == (key not in old) and old.pop(key, None) == old_value
        assert op != "u" or old_value != new_value
        if op != "d":
            old[key] = new_value
    assert old == new


def test_epoch_conversions_are_exact_and_timezone_independent(spark):
    micros = [-(2**63) + 1, -1001, -1, 0, 1_710_037_800_000_001, 2**63 - 1]
    micros_df = spark.createDataFrame([(n,) for n in micros], "n bigint")
    timestamps_df = micros_df.withColumn("t", time.from_epoch_micros(col("n")))
    converted_df = timestamps_df.select(
        "n", time.epoch_micros(col("t")), time.epoch_millis(col("t"))
    )
    assert collect_tuples(converted_df) == sorted(
        ((n, n, n // 1000) for n in micros), key=repr
    )
    assert (
        time.millis_of(datetime(1970, 1, 1, tzinfo=timezone(timedelta(hours=-3))))
        == 3 * 3_600_000
    )


def test_page_ranges_cover_table_without_overlap():
    assert build_page_range_predicates(0, 4) == ["ctid >= '(0,0)'"]
    assert build_page_range_predicates(11, 2) == [
        "ctid >= '(0,0)' AND ctid < '(5,0)'",
        "ctid >= '(5,0)'",
    ]


def test_concurrent_task_error_is_raised_after_other_tasks_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError), side_by_side(spark) as submit:
        submit(lambda: 1 / 0)
        submit(lambda: results.append(spark.range(3).count()))
    assert results == [3]


def test_decoding_uses_one_from_json_per_table(spark, data_dir, capsys):
    plan = get_explain_output(
        decode_distinct_changes(read_dataset(spark, data_dir, "topic_records")).filter(
            "op = 'd'"
        ),
        capsys,
    )
    assert plan.count("from_json(") == 4
    assert "ReadSchema: struct<record_value:binary,topic:string>" in plan


def test_filters_and_rank_limits_are_pushed_down(spark, data_dir, capsys):
    status_plan = get_explain_output(
        integrity.check_payment_status(spark, data_dir), capsys
    )
    assert "PushedFilters: [IsNotNull(status), Not(In(status" in status_plan
    assert "row_number(), 10, Partial" in get_explain_output(
        analytics.top_buyers_by_state(spark, data_dir), capsys
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "job")
    second = new_scratch_path(spark, "job")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and first.startswith(checkpoint_dir)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "job")
