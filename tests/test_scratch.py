"""Test that intermediate tables are deleted when their scope exits and other tables are preserved."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from lakeweir.operators.ordered import previous_non_null, scan_in_order
from lakeweir.session import materialize, side_by_side, temporary_tables
from lakeweir.sources.datasets import stream_files
from lakeweir.streaming.runner import Schedule, start_foreach_batch


def get_input_folders(df):
    return {Path(urlparse(file).path).parent for file in df.inputFiles()}


def test_scope_deletes_only_its_own_scratch_tables_even_on_error(spark, tmp_path):
    df, scratch_dirs = spark.range(3), set()
    existing_df = materialize(df, "before")
    with pytest.raises(InterruptedError), temporary_tables(spark):
        outer_df = materialize(df, "outer")
        explicit_path_df = materialize(df, "placed", str(tmp_path / "placed"))
        with temporary_tables(spark), side_by_side(spark) as submit:
            submit(
                lambda: scratch_dirs.update(get_input_folders(materialize(df, "inner")))
            )
        assert [path.exists() for path in scratch_dirs] == [
            False
        ] and outer_df.count() == 3
        scratch_dirs |= get_input_folders(outer_df)
        raise InterruptedError
    assert [path.exists() for path in scratch_dirs] == [False, False]
    assert (
        existing_df.count()
        == explicit_path_df.count()
        == materialize(df, "after").count()
        == 3
    )


def test_stream_cleans_up_intermediate_tables(spark, cluster_like, tmp_path):
    spark.range(0, 6, 1, 2).selectExpr("id", "0 AS key").write.parquet(
        str(tmp_path / "inbox")
    )
    scratch_dirs, pairs = set(), set()

    def process_batch(batch_df, _):
        scanned_df = scan_in_order(
            batch_df, ["key"], ["id"], before=previous_non_null(col("id"))
        )
        scratch_dirs.update(get_input_folders(scanned_df))
        pairs.update((row.before, row.id) for row in scanned_df.collect())

    stream = stream_files(
        spark, str(tmp_path / "inbox"), "id bigint, key int", files_per_batch=1
    )
    start_foreach_batch(
        stream,
        process_batch,
        Schedule(str(tmp_path / "checkpoint"), until_caught_up=True),
    ).awaitTermination()
    assert pairs == {(None, 0), (0, 1), (1, 2), (None, 3), (3, 4), (4, 5)}
    assert [path.exists() for path in scratch_dirs] == [False, False]
