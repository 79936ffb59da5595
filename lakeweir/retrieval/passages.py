"""Search and audit an existing passage index using its stored embeddings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, when

from lakeweir.functions.text import is_blank
from lakeweir.functions.vectors import is_finite, is_valid_vector, is_zero
from lakeweir.retrieval.prompts import (
    PROMPT_TEMPLATE,
    filter_nonblank_questions,
    with_prompts,
)
from lakeweir.retrieval.search import DEFAULT_TOP_K, TopKSearch
from lakeweir.sources.datasets import EMBEDDING_DIMENSIONS


def searchable(rows: DataFrame, dimensions: int = EMBEDDING_DIMENSIONS) -> DataFrame:
    """Return the passages or questions whose embedding is valid for search."""
    return rows.filter(is_valid_vector(col("embedding"), dimensions))


def find_nearest_passages(
    questions: DataFrame,
    passages: DataFrame,
    *columns: str,
    k: int = DEFAULT_TOP_K,
    same_document: bool = False
) -> DataFrame:
    """Return the `k` nearest passages per question by exact search, including the given passage `columns`."""
    items = searchable(passages).select(
        "passage_id", *columns, "embedding", *(["source_id"] if same_document else [])
    )
    search = TopKSearch(
        "question_id", ["passage_id"], k, within="source_id" if same_document else None
    )
    return search.run(searchable(questions), items)


def build_passage_prompts(
    questions: DataFrame,
    passages: DataFrame,
    template: str = PROMPT_TEMPLATE,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Build a prompt for each non-blank question from its nearest passages."""
    queries = filter_nonblank_questions(questions)
    return with_prompts(
        queries,
        find_nearest_passages(queries, passages, "passage_text", k=k),
        "passage_text",
        template,
    )


def find_invalid_passages(
    passages: DataFrame, dimensions: int = EMBEDDING_DIMENSIONS
) -> DataFrame:
    """Return passages with an invalid embedding or blank text, with the first failed check in `problem`."""
    vector = col("embedding")
    failure_reason = (
        when(vector.isNull(), "no_vector")
        .when(array_size(vector) != dimensions, "wrong_length")
        .when(~is_finite(vector), "not_finite")
        .when(is_zero(vector), "zero_vector")
        .when(is_blank(col("passage_text")), "blank_text")
    )
    length = array_size(vector).alias("dimensions")
    checked = passages.select(
        "passage_id", "source_id", failure_reason.alias("problem"), length
    )
    return checked.filter(col("problem").isNotNull())
