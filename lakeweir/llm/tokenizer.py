"""Tokenize text with a published byte-level BPE vocabulary."""

import base64
import itertools
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from lakeweir.llm.arrays import (
    to_binary_array,
    byte_class,
    flatten_to_bytes,
    sizes_to_offsets,
)
from lakeweir.llm.documents import select_id_and_text

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern these vocabularies use to split text before applying BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Excludes the bytes that can start a whitespace character in UTF-8.
IS_VISIBLE = byte_class([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

# Larger batches have a higher share of duplicate words, which are encoded only once.
TEXT_BYTES_PER_BATCH = 6 << 20


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a BPE rank file (about 1 MB). Serialized with the job, so executors do not need the file."""

    rank_file: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a `.tiktoken` file. Defaults to `DEFAULT_VOCABULARY_FILE` in `$TOKENIZER_DIR`."""
        return cls(
            Path(
                path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_VOCABULARY_FILE)
            ).read_bytes()
        )

    def ranks(self) -> dict[bytes, int]:
        fields = self.rank_file.split()
        return dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))

    @cached_property
    def end_id(self) -> int:
        """The end-of-document token id, one greater than the highest rank."""
        return max(map(int, self.rank_file.split()[1::2])) + 1

    @property
    def dtype(self) -> np.dtype:
        return np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")


class Encoder:
    """Encodes batches of valid UTF-8 texts, running BPE only once per distinct word in a batch."""

    def __init__(self, vocabulary: Vocabulary):
        ranks = vocabulary.ranks()
        self._end_id = vocabulary.end_id
        self._dtype = vocabulary.dtype
        self._encoding = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(self._end_id, np.int32)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with an end token after each text, and the offsets of the text boundaries."""
        data, offsets = flatten_to_bytes(texts)
        is_word_start = _find_word_starts(data)
        is_word_start[offsets] = True
        word_boundaries = np.flatnonzero(is_word_start)
        words = to_binary_array(data, word_boundaries).dictionary_encode()
        id_bytes, word_offsets = flatten_to_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        token_offsets = (
            word_offsets[np.searchsorted(word_boundaries, offsets)]
            // self._dtype.itemsize
        )
        return np.insert(
            id_bytes.view(self._dtype), token_offsets[1:], self._end_id
        ), token_offsets + np.arange(len(token_offsets))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks. Only a text's first word, with no leading space, needs a new encoder call."""
        data, offsets = flatten_to_bytes(words)
        text = data.tobytes()
        chunk_boundaries = offsets[
            ~_find_word_starts(data)[offsets] | np.append(np.diff(offsets) == 1, True)
        ]
        chunks = (
            text[start:end].decode()
            for start, end in itertools.pairwise([0, *chunk_boundaries])
        )
        token_ids = np.concatenate(
            [
                self._encoding.encode_to_numpy(chunk, disallowed_special=())
                for chunk in chunks
            ]
        )
        return to_binary_array(
            token_ids.astype(self._dtype),
            np.searchsorted(sizes_to_offsets(self._token_bytes[token_ids]), offsets),
        )


def prepare_for_encoding(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return select_id_and_text(documents).withColumn("text", make_valid_utf8("text"))


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Mark each space before a visible character. It always starts a pre-token, so words can be encoded independently."""
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = (data[:-1] == ord(" ")) & IS_VISIBLE(data[1:])
    return is_word_start
