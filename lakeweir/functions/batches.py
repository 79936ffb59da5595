"""Arrow UDFs whose working memory is independent of Spark's batch size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# The byte limit bounds slices of large values. The row limit covers small values, whose output may be much larger.
SLICE_BYTES = 256 << 10
SLICE_ROWS = 256


def sliced_arrow_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that lazily applies `func` to a string or binary column, one small slice at a time."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, _iter_slices(batch))

    return arrow_udf(process_batches, return_type)


def _iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices within the byte and row limits. An oversized value gets its own slice."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(values):
        rows_within_byte_limit = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right"))
            - 1
            - start
        )
        num_rows = min(max(rows_within_byte_limit, 1), SLICE_ROWS)
        yield values.slice(start, num_rows)
        start += num_rows
