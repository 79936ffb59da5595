"""Lexical retrieval by TF-IDF cosine similarity, fitted on the passages. No embedding model is required."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    log,
    struct,
)

from lakeweir.functions.text import words
from lakeweir.operators.joins import skew_aware_join
from lakeweir.operators.sizing import repartition_if_small
from lakeweir.retrieval.search import (
    DEFAULT_TOP_K,
    TIE_MARGIN,
    Pairs,
    TopKSearch,
    kth_smallest_upper_bound,
    round_half_up,
)
from lakeweir.sources.layout import Layout
from lakeweir.sources.table import LakeTable


def open_term_weights(spark: SparkSession, location: str) -> LakeTable:
    """Open the table that stores each term's document frequency (`passages`) and IDF weight."""
    return LakeTable(
        spark,
        location,
        Layout({"term": "string", "passages": "bigint", "idf": "double"}, ("term",)),
    )


def fit_term_weights(weights: LakeTable, passages: DataFrame) -> None:
    """Overwrite `weights` with each term's smoothed inverse document frequency."""
    texts = repartition_if_small(
        passages.select("passage_id", "passage_text"), "passage_id"
    )
    terms = texts.select(
        explode(array_distinct(words(col("passage_text")))).alias("term")
    )
    doc_freqs = terms.groupBy("term").agg(count("*").alias("passages"))
    idf = 1 + log((1 + passages.count()) / (1 + col("passages")))
    weights.overwrite(doc_freqs.withColumn("idf", idf))


def search_by_terms(
    weights: LakeTable,
    questions: DataFrame,
    passages: DataFrame,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return each question's top `k` passages by `score`, among those that share at least one term with it."""
    search = TopKSearch(
        "question_id",
        ["passage_id"],
        k,
        features="terms",
        scorer=_cosine_scorer,
        cost="score",
    )
    hits = search.run(
        _extract_weighted_terms(questions, "question_id", "question_text", weights),
        _extract_weighted_terms(passages, "passage_id", "passage_text", weights),
    )
    return hits.withColumn("score", F.abs("score"))


def _extract_weighted_terms(
    texts: DataFrame, key: str, text_column: str, weights: LakeTable
) -> DataFrame:
    """Compute TF-IDF for each text's known terms. Repartitioning first avoids two shuffles of the exploded terms."""
    term = explode(words(col(text_column))).alias("term")
    tokens = texts.repartition(key).select(key, term)
    term_freqs = tokens.groupBy(key, "term").count()
    with_idf = skew_aware_join(
        term_freqs,
        weights.read().select("term", "idf"),
        ["term"],
        "inner",
        spread_by=[key],
    )
    weighted_term = struct("term", (col("count") * col("idf")).alias("weight"))
    return with_idf.groupBy(key).agg(collect_list(weighted_term).alias("terms"))


def _normalise_term_weights(
    term_vectors: pa.Array,
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Flatten term vectors into row indices, terms and weights, L2-normalized per row."""
    rows = np.repeat(
        np.arange(len(term_vectors)), term_vectors.value_lengths().to_numpy()
    )
    terms, weights = term_vectors.flatten().flatten()
    weights = weights.to_numpy()
    return rows, terms, weights / np.sqrt(np.bincount(rows, weights**2))[rows]


def _cosine_scorer(questions: pa.Array, passages: pa.Array, k: int) -> Pairs:
    """Accumulate each question's cosine similarities over its terms' posting lists. Costs are negated scores."""
    question_rows, question_terms, question_weights = _normalise_term_weights(questions)
    passage_rows, passage_terms, passage_weights = _normalise_term_weights(passages)
    vocabulary = question_terms.unique()
    question_term_ids = pc.index_in(question_terms, vocabulary).to_numpy()
    passage_term_ids = pc.index_in(passage_terms, vocabulary).fill_null(-1).to_numpy()
    term_order = np.argsort(passage_term_ids, kind="stable")
    offsets = np.searchsorted(
        passage_term_ids[term_order], np.arange(len(vocabulary) + 1)
    )
    passage_rows = passage_rows[term_order]
    passage_weights = passage_weights[term_order]

    costs = np.zeros((len(questions), len(passages)))
    for row, term_id, weight in zip(question_rows, question_term_ids, question_weights):
        postings = slice(offsets[term_id], offsets[term_id + 1])
        costs[row][passage_rows[postings]] -= weight * passage_weights[postings]
    threshold = np.minimum(kth_smallest_upper_bound(costs, k) + TIE_MARGIN, 0)
    rows, columns = np.divmod(np.flatnonzero(costs < threshold[:, None]), len(passages))
    return rows, columns, -round_half_up(-costs[rows, columns])
