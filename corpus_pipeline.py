"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the data
directory. Every stage except the last only filters `docs`, leaving the remaining rows unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from lakeweir.llm.decontamination import decontaminate
from lakeweir.llm.exact_dedup import drop_exact_duplicates
from lakeweir.llm.language import fit_language_model, filter_by_recognised_share
from lakeweir.llm.packing import pack_documents
from lakeweir.llm.scratch import ScratchTable
from lakeweir.llm.simhash import drop_near_duplicates
from lakeweir.llm.tokenizer import Vocabulary
from lakeweir.sources.datasets import read_dataset


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the labelled documents and keep documents clearly in one or more known languages."""
    return filter_by_recognised_share(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document that overlaps the benchmark, since the text around a question may contain its answer."""
    return decontaminate(
        docs, read_dataset(spark, sf_dir, "benchmark"), max_coverage=0.0
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document's tokens to positions in packed training sequences."""
    return pack_documents(docs, Vocabulary.load())


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` dataset in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_dataset(spark, sf_dir, "documents")
    previous_table = None
    for name, stage in STAGES:
        table = ScratchTable(stage(spark, docs, sf_dir), name)
        if previous_table:
            previous_table.discard()
        docs, previous_table = table.rows, table
    return docs
