"""Queries that apply the corpus operators to the datasets in a directory. Each takes `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    char_length,
    col,
    crc32,
    greatest,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from lakeweir.llm.decontamination import find_overlaps
from lakeweir.llm.exact_dedup import Deduplicator
from lakeweir.llm.language import fit_language_model, identify_languages
from lakeweir.llm.licenses import common_licenses, scan_licenses
from lakeweir.llm.main_text import extract_main_text, fit_content_model, label_by_markup
from lakeweir.llm.packing import pack_documents, pack_tokens
from lakeweir.llm.perplexity import score_documents
from lakeweir.llm.pitman_yor import fit_pitman_yor
from lakeweir.llm.repeats import remove_repeats
from lakeweir.llm.simhash import near_duplicate_groups
from lakeweir.llm.token_shards import write_token_shards
from lakeweir.llm.tokenizer import Vocabulary
from lakeweir.session import new_scratch_path
from lakeweir.sources.datasets import dataset_path, read_dataset


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full-text license match and any license notices found in its lines."""
    matches = scan_licenses(
        read_dataset(spark, data_dir, "documents"), common_licenses(spark)
    )
    return matches.withColumn("notices", array_join("notices", ","))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a model that also trains on the pages with article markup."""
    pages = read_dataset(spark, data_dir, "pages")
    articles = extract_main_text(pages, fit_content_model(label_by_markup(pages)))
    return articles.withColumn("n_chars", char_length("text").cast("bigint"))


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's log probability and perplexity, with one of five folds `held_out` from training."""
    documents = read_dataset(spark, data_dir, "documents")
    held_out = _in_fold(1, of=5)
    model = fit_pitman_yor(documents.filter(~held_out))
    count_cols = [
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
    ]
    scores = score_documents(documents, model)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        *count_cols,
        "base_score",
        "score",
        "perplexity"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with one of four folds `held_out` from training."""
    documents = read_dataset(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    n_switches = greatest(size("segments") - 1, lit(0)).alias("n_switches")
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "n_words",
        n_switches,
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching items."""
    overlaps = find_overlaps(
        read_dataset(spark, data_dir, "documents"),
        read_dataset(spark, data_dir, "benchmark"),
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its connected component at a Hamming distance of at most 3."""
    groups = near_duplicate_groups(read_dataset(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained after deduplicating by text, ignoring ASCII case."""
    deduplicator = Deduplicator(
        spark,
        dataset_path(data_dir, "documents"),
        new_scratch_path(spark, "exact-dedup"),
    )
    digest = lower(F.hex("group.digest")).alias("text_sha256")
    return (
        deduplicator.catch_up()
        .groups()
        .select("doc_id", "keep_id", "group_size", "kept", digest)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all 200-byte substrings that occur more than once in the corpus."""
    removals = remove_repeats(read_dataset(spark, data_dir, "documents"))
    n_spans = size("spans").cast("bigint").alias("n_spans")
    return removals.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the positions of each document's tokens in packed training sequences of 512 to 8,192 tokens."""
    return pack_documents(
        read_dataset(spark, data_dir, "documents"), Vocabulary.load(tokenizer)
    )


def packed_token_ids(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the packed training sequences as padded token ids, with the document chunks each contains."""
    return pack_tokens(
        read_dataset(spark, data_dir, "documents"), Vocabulary.load(tokenizer)
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    key: str = "epoch-0",
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled sequences of token ids and return each sequence's position and checksum."""
    documents = read_dataset(spark, data_dir, "documents")
    location = location or new_scratch_path(spark, "token-shards")
    return write_token_shards(documents, location, Vocabulary.load(tokenizer), key)


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership using a deterministic hash of `doc_id`. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
