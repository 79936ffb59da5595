"""Test that Python UDF memory use stays bounded on large Spark batches. All texts are synthetic."""

import numpy as np
import pyarrow.compute as pc
import pytest

from lakeweir.functions.batches import SLICE_BYTES, SLICE_ROWS, sliced_arrow_udf
from lakeweir.retrieval.chunks import ChunkingConfig, chunk_texts
from lakeweir.retrieval.models import with_embedding
from tests.support import collect_tuples


class BatchSizeTrackingEmbedder:
    """Fake embedder that returns [text length, batch size, total text length of the batch] for each text."""

    name = "measuring"

    def embed(self, texts):
        total_length = sum(map(len, texts))
        return np.array([[len(text), len(texts), total_length] for text in texts])


class InstanceCountingList(list):
    """A list subclass that counts its live instances."""

    alive = 0

    def __init__(self):
        InstanceCountingList.alive += 1
        super().__init__([str(InstanceCountingList.alive)])

    def __del__(self):
        InstanceCountingList.alive -= 1


class MemoryTrackingChunking(ChunkingConfig):
    """Emit one chunk per text, containing the number of chunk lists in memory when it was created."""

    def split(self, text):
        return InstanceCountingList()


def make_single_partition_df(spark, texts):
    rows = [(0, n, text) for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file int, n int, text string").coalesce(1)


@pytest.mark.parametrize("count, length", [(3000, 5), (100, 20_000)])
def test_embedder_input_stays_within_slice_limits(spark, count, length):
    texts = ["a" * (length + n % 7) for n in range(count)]
    vectors = dict(
        collect_tuples(
            with_embedding(
                make_single_partition_df(spark, texts),
                "text",
                BatchSizeTrackingEmbedder(),
            ),
            "n",
            "embedding",
        )
    )
    assert [vectors[n][0] for n in range(count)] == list(map(len, texts))
    assert all(
        num_rows <= SLICE_ROWS and num_bytes <= SLICE_BYTES
        for _, num_rows, num_bytes in vectors.values()
    )


def test_chunking_holds_at_most_one_slice_of_chunk_lists(spark):
    chunks_df = chunk_texts(
        make_single_partition_df(spark, ["page"] * 3000),
        "text",
        ["file"],
        MemoryTrackingChunking(),
    )
    live_counts = [int(text) for (text,) in collect_tuples(chunks_df, "chunk_text")]
    assert len(live_counts) == 3000 and max(live_counts) <= SLICE_ROWS


def test_sliced_udf_preserves_rows_with_null_empty_and_oversized_values(spark):
    texts = [None, "", "é" * SLICE_BYTES, "a", "b" * SLICE_BYTES, None, *["c"] * 600]
    byte_length = sliced_arrow_udf(lambda values: pc.binary_length(values), "int")(
        "text"
    ).alias("size")
    char_length = sliced_arrow_udf(lambda values: pc.utf8_length(values), "int")(
        "text"
    ).alias("length")
    expected = [
        (n, None, None) if t is None else (n, len(t.encode()), len(t))
        for n, t in enumerate(texts)
    ]
    assert (
        sorted(
            collect_tuples(
                make_single_partition_df(spark, texts).select(
                    "n", byte_length, char_length
                )
            )
        )
        == expected
    )
