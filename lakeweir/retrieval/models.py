"""Embedder and language model interfaces used by jobs, with offline default implementations."""

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from lakeweir.functions.batches import sliced_arrow_udf
from lakeweir.functions.vectors import from_matrix

_SENTENCE = re.compile(r"[^.\n]+")
_NON_ASCII_SEPARATOR = re.compile(r"[^\x00-\x7f\w]")
_ASCII_SEPARATORS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def _words(text: str) -> list[bytes]:
    """Split text into lowercase alphanumeric UTF-8 tokens. Twice as fast as matching each token with a regex."""
    lowered = (
        text.lower() if text.isascii() else _NON_ASCII_SEPARATOR.sub(" ", text.lower())
    )
    return lowered.encode().translate(_ASCII_SEPARATORS_TO_SPACES).split()


class Embedder(Protocol):
    """Embeds texts as the rows of a matrix. `name` distinguishes models whose vectors are not comparable."""

    name: str

    def embed(self, texts: Sequence[str]) -> np.ndarray: ...


@dataclass(frozen=True)
class GenerationSettings:
    """Generation parameters sent to the language model with every prompt."""

    max_tokens: int = 1024
    temperature: float = 0.0
    top_p: float = 0.5
    stop_sequences: tuple[str, ...] = ()
    presence_penalty: float = 0.0
    frequency_penalty: float = 0.0


class LanguageModel(Protocol):
    """Completes prompts. `name` distinguishes the cached answers of different models."""

    name: str

    def complete(self, prompt: str, settings: GenerationSettings) -> str: ...


@dataclass(frozen=True)
class HashingEmbedder:
    """Feature-hashing embedder that counts lowercase tokens in CRC-32 buckets and L2-normalises the counts."""

    dimensions: int = 256

    @property
    def name(self) -> str:
        return f"word-hashing-{self.dimensions}"

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        counts = np.zeros((len(texts), self.dimensions))
        for row, text in enumerate(texts):
            hashes = np.fromiter(map(zlib.crc32, _words(text)), np.int64)
            counts[row] = np.bincount(
                hashes % self.dimensions, minlength=self.dimensions
            )
        return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)


@dataclass(frozen=True)
class ExtractiveStubModel:
    """Offline stub that returns the context sentence with the highest token overlap with the question.

    It lets jobs run without a model service and has no semantic understanding.
    """

    name: str = "quoting-stand-in"

    def complete(self, prompt: str, settings: GenerationSettings) -> str:
        context, _, question = prompt.rpartition("Question:")
        question_tokens = set(_words(question))
        overlaps = {
            text: len(question_tokens.intersection(_words(text)))
            for text in _SENTENCE.findall(context)
        }
        if not any(overlaps.values()):
            return "The context does not say."
        return " ".join(max(overlaps, key=overlaps.get).split()[: settings.max_tokens])


def with_embedding(df: DataFrame, text_column: str, embedder: Embedder) -> DataFrame:
    """Add an `embedding` column computed from `text_column` in small batches. Nulls are treated as empty strings."""

    def embed_batch(texts: pa.Array) -> pa.Array:
        return from_matrix(embedder.embed(texts.to_pylist()))

    return df.withColumn(
        "embedding",
        sliced_arrow_udf(embed_batch, "array<float>")(coalesce(text_column, lit(""))),
    )
