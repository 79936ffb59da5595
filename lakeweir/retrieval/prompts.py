"""Build a prompt from each question and its retrieved context."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from lakeweir.functions.text import is_blank

PROMPT_TEMPLATE = "Context:\n{context}\n\nQuestion: {question}\nAnswer:"


def filter_nonblank_questions(questions: DataFrame) -> DataFrame:
    return questions.filter(~is_blank(col("question_text")))


def with_prompts(
    questions: DataFrame,
    hits: DataFrame,
    text_column: str,
    template: str = PROMPT_TEMPLATE,
) -> DataFrame:
    """Return `question_id`, `hits` in rank order, `hit_count`, `context` and `prompt` for every question.

    The `{context}` and `{question}` placeholders are substituted only in the template; values are inserted verbatim.
    """
    payload = [name for name in hits.columns if name not in ("question_id", "hit_rank")]
    ranked = hits.groupBy("question_id").agg(
        sort_array(collect_list(struct("hit_rank", *payload))).alias("hits")
    )
    context = coalesce(
        array_join(col("hits")[text_column], "\n\n", null_replacement=""), lit("")
    )
    placeholders = {"{context}": context, "{question}": col("question_text")}
    parts = (
        placeholders.get(part, lit(part))
        for part in re.split(r"(\{context\}|\{question\})", template)
    )
    return questions.join(ranked, "question_id", "left").select(
        "question_id",
        "hits",
        zeroifnull(array_size("hits")).alias("hit_count"),
        context.alias("context"),
        concat(*parts).alias("prompt"),
    )
