"""Reports on raw broker records. Record values are never parsed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    left,
    length,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    split,
    struct,
    substr,
    when,
    zeroifnull,
)

from lakeweir.functions.text import decode_utf8
from lakeweir.operators.ordered import previous_non_null, scan_in_order
from lakeweir.sources.datasets import RECORD_DEDUP_KEY

TOPIC_PARTITION = ("topic", "partition_no")
ARRIVAL_ORDER = ("record_ts", "record_offset")

# Tracking this many keys keeps the sketch's error per key below 0.05% of the total record count.
MAX_TRACKED_KEYS = 6000
HOT_KEY_SHARE = 0.0015
SKETCH_MERGE_GROUPS = 256


def find_offset_discontinuities(records: DataFrame) -> DataFrame:
    """Find offset gaps and resets: records whose offset does not directly follow the previous record's.

    Records are ordered by arrival, since offsets start over after a reset.
    """
    offsets = records.select(*RECORD_DEDUP_KEY).distinct()
    with_previous = scan_in_order(
        offsets,
        TOPIC_PARTITION,
        ARRIVAL_ORDER,
        before=previous_non_null(struct(*ARRIVAL_ORDER)),
    )
    offset_delta = col("record_offset") - col("before.record_offset")
    return with_previous.filter(offset_delta != 1).select(
        *RECORD_DEDUP_KEY,
        col("before.record_offset").alias("previous_offset"),
        col("before.record_ts").alias("previous_ts"),
        when(offset_delta > 1, "gap").otherwise("reset").alias("kind"),
        when(offset_delta > 1, offset_delta - 1).alias("missing_offsets"),
    )


def compute_partition_skew(records: DataFrame) -> DataFrame:
    """Compute the distribution of records, bytes and keys across each topic's partitions."""
    sizes = records.select(
        *RECORD_DEDUP_KEY, "record_key", octet_length("record_value").alias("size")
    ).distinct()
    key_stats = sizes.groupBy(*TOPIC_PARTITION, "record_key").agg(
        count("*").alias("records"),
        count_if(col("size").isNull()).alias("tombstones"),
        F.sum(zeroifnull("size")).alias("value_bytes"),
    )
    partition_stats = key_stats.groupBy(*TOPIC_PARTITION).agg(
        *(F.sum(name).alias(name) for name in ("records", "tombstones", "value_bytes")),
        count("record_key").alias("distinct_keys"),
        F.max(when(col("record_key").isNotNull(), col("records")).otherwise(0)).alias(
            "top_key_records"
        ),
    )
    return partition_stats.withColumn(
        "topic_share",
        col("records") / F.sum("records").over(Window.partitionBy("topic")),
    )


def find_hot_keys(records: DataFrame, min_share: float = HOT_KEY_SHARE) -> DataFrame:
    """Find keys whose estimated share of keyed records exceeds `min_share`. Only fixed-size sketches are shuffled."""
    keyed = records.filter(col("record_key").isNotNull())
    # The sketch counts strings, so encode topic and key as one string, prefixed with the topic's length.
    item = concat(
        length("topic"), lit(":"), "topic", decode_utf8(col("record_key"))
    ).alias("item")
    merge_group = pmod(spark_partition_id(), lit(SKETCH_MERGE_GROUPS)).alias("merger")
    sketches = (
        keyed.select(item, merge_group)
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(item, {MAX_TRACKED_KEYS})").alias("sketch"),
            count("*").alias("records"),
        )
    )
    # Group by a constant, because a task with no input sketches cannot run the combine.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_KEYS})").alias("sketch"),
        F.sum("records").alias("records"),
    )
    counts = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {MAX_TRACKED_KEYS}))", "records"
    )
    parts = split("item", ":", 2)
    topic_length = parts[0].cast("int")
    return counts.filter(col("count") > min_share * col("records")).select(
        left(parts[1], topic_length).alias("topic"),
        substr(parts[1], topic_length + 1).alias("key_text"),
        col("count").alias("estimated_records"),
    )
