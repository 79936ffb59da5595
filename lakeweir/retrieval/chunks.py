"""Split text into overlapping chunks at paragraph, line, sentence or word boundaries."""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from lakeweir.functions.batches import sliced_arrow_udf
from lakeweir.functions.text import WHITE_SPACE
from lakeweir.operators.sizing import repartition_if_small


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking settings, with lengths in code points. Text with no separator is not split, even beyond `size`."""

    size: int = 1000
    overlap: int = 100
    separators: Sequence[str] = ("\n\n", "\n", ".", " ")

    def __post_init__(self):
        if not 0 <= self.overlap < self.size:
            raise ValueError(
                "The overlap must be at least 0 and smaller than the chunk size"
            )

    def split(self, text: str | None) -> list[str]:
        """Split text recursively, coarsest separator first, and merge short segments into overlapping chunks."""
        trimmed = (
            chunk.strip(WHITE_SPACE) for chunk in self._cut(text or "", self.separators)
        )
        return [chunk for chunk in trimmed if chunk]

    def _cut(self, text: str, separators: Sequence[str]) -> Iterator[str]:
        if len(text) < self.size or not separators:
            yield text
            return
        head, *rest = text.split(separators[0])
        segments = [head, *(separators[0] + segment for segment in rest)]
        for is_short, group in groupby(
            segments, key=lambda segment: len(segment) < self.size
        ):
            if is_short:
                yield from self._pack(group)
            else:
                for segment in group:
                    yield from self._cut(segment, separators[1:])

    def _pack(self, segments: Iterable[str]) -> Iterator[str]:
        chunk, length = deque(), 0
        for segment in segments:
            if length + len(segment) > self.size:
                yield "".join(chunk)
                while length > min(self.overlap, self.size - len(segment)):
                    length -= len(chunk.popleft())
            chunk.append(segment)
            length += len(segment)
        yield "".join(chunk)


def chunk_texts(
    df: DataFrame,
    text_column: str,
    row_key: Sequence[str],
    config: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Explode a text column into one row per chunk, numbered by `chunk_no` from 0.

    Small inputs are repartitioned by `row_key`, so the pages of one long file are chunked and embedded in parallel.
    """

    def split_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [config.split(text) for text in texts.to_pylist()], pa.list_(pa.string())
        )

    chunks = posexplode(
        sliced_arrow_udf(split_batch, "array<string>")(text_column)
    ).alias("chunk_no", "chunk_text")
    return repartition_if_small(df, *row_key).select(
        *(name for name in df.columns if name != text_column), chunks
    )
