"""Join and union helpers that handle data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from lakeweir.operators.sizing import is_broadcastable, get_shuffle_partitions

# Salt buckets are hash partitioned across tasks, so each task needs many small buckets for the load to balance.
SALT_BUCKETS_PER_TASK = 16


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right, allow_missing), dfs)


def prefilter_by_keys(
    existing: DataFrame, incoming: DataFrame, join_key: Sequence[str]
) -> DataFrame:
    """Filter a large table to the keys in a small batch before a left or anti join.

    Spark cannot broadcast the left side of such a join and would shuffle the whole table. Returns `existing`
    unchanged if it is already broadcastable or if the batch's keys exceed the broadcast threshold.
    """
    incoming_keys = incoming.select(struct(*join_key).alias("_wanted"))
    if is_broadcastable(existing) or not is_broadcastable(incoming_keys):
        return existing
    return existing.join(
        broadcast(incoming_keys), struct(*join_key) == col("_wanted"), "left_semi"
    )


def skew_aware_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join `facts`, which may be skewed on any key (including null), to a `dimension` with few rows per key.

    If either side is within the broadcast threshold, a regular join is used, as it cannot overload a task.
    Otherwise hot keys are salted with a hash of the `spread_by` columns, and only the dimension rows of
    those keys are replicated. `facts` is read twice, so it should be a plain scan or cached.
    `how` is `inner`, `left`, `left_semi` or `left_anti`.
    """
    if is_broadcastable(dimension) or is_broadcastable(facts):
        return facts.join(
            prefilter_by_keys(dimension, facts, join_key), list(join_key), how
        )
    hot_keys = broadcast(find_hot_keys(facts, join_key))
    num_salt_buckets = coalesce("_shares", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_key", struct(*join_key)).join(hot_keys, "_key", "left")
        return joined.select(*df.columns, salt.alias("_salt"))

    salted_facts = with_salt(facts, pmod(xxhash64(*spread_by), num_salt_buckets))
    replicated_dimension = with_salt(
        dimension, explode(sequence(lit(0), num_salt_buckets - 1))
    )
    return salted_facts.join(replicated_dimension, [*join_key, "_salt"], how).drop(
        "_salt"
    )


def find_hot_keys(facts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each `_key` that needs multiple salt buckets, with its bucket count in `_shares`.

    Regardless of input size, there are fewer hot keys than `SALT_BUCKETS_PER_TASK` times the shuffle partitions.
    """
    key_counts = facts.groupBy(*key).agg(count("*").alias("_rows"))
    rows_per_bucket = key_counts.select(
        F.sum("_rows")
        / (SALT_BUCKETS_PER_TASK * get_shuffle_partitions(facts.sparkSession))
    ).scalar()
    bucket_counts = key_counts.select(
        struct(*key).alias("_key"),
        ceil(col("_rows") / rows_per_bucket).alias("_shares"),
    )
    return bucket_counts.filter(col("_shares") > 1)
