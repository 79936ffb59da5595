"""Whole batches of texts as NumPy arrays, for the work that tasks do on their share of a corpus."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def byte_class(excluded: Iterable[int]) -> Callable[[np.ndarray], np.ndarray]:
    """A test for arrays of bytes that is true for every value but the excluded ones."""
    table = np.isin(np.arange(256), list(excluded), invert=True).tobytes()
    return lambda data: np.frombuffer(data.tobytes().translate(table), bool)


NOT_SPACE = byte_class(b" \t\n\v\f\r")


class WordSpans(NamedTuple):
    """Where the words of consecutive texts lie. Text `i` has the words from `bounds[i]` up to `bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets between them. Null reads as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The pieces of `data` between consecutive offsets, as byte strings."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def find_words(in_word: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """The maximal runs of true positions that stay within one text."""
    joined = np.zeros(len(in_word) + 1, bool)
    joined[1:-1] = in_word[1:] & in_word[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(in_word & ~joined[:-1])
    return WordSpans(
        starts,
        np.flatnonzero(in_word & ~joined[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def dictionary_encode_words(
    letters: np.ndarray, words: WordSpans
) -> tuple[pa.Array, np.ndarray]:
    """The distinct spellings, and each word's place among them. `letters` holds the words with nothing between."""
    encoded = to_binary_array(
        letters, sizes_to_offsets(words.ends - words.starts)
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the piece that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True where a run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return begins


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The maximal runs that half-open spans cover, in order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def row_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive rows whose sizes add up to `limit` at most. A larger row is a slice of its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """The finaliser of SplitMix64."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
