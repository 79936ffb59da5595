"""Streaming retrieval jobs that refresh the document index and answer questions as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import StreamingQuery

from lakeweir.functions.text import is_blank
from lakeweir.functions.vectors import is_valid_vector
from lakeweir.operators.merge import unseen_rows
from lakeweir.retrieval.calls import ModelCallCache
from lakeweir.retrieval.index import DocumentIndex
from lakeweir.retrieval.passages import build_passage_prompts
from lakeweir.session import cached
from lakeweir.sources.datasets import EMBEDDING_DIMENSIONS
from lakeweir.sources.layout import Layout
from lakeweir.sources.table import BatchId, LakeTable
from lakeweir.streaming.runner import Schedule, start_foreach_batch


def refresh_index(
    files: DataFrame, index: DocumentIndex, schedule: Schedule
) -> StreamingQuery:
    """Merge each batch of added, updated and deleted files into the index."""
    return start_foreach_batch(files, index.refresh, schedule)


def open_answer_log(spark: SparkSession, location: str, buckets: int = 1) -> LakeTable:
    """Open the answer log: one row per question, with `outcome` `answered`, `refused`, `blank` or `no_vector`."""
    columns = {
        "question_id": "bigint",
        "asked_at": "timestamp_ntz",
        "outcome": "string",
        "passage_ids": "array<bigint>",
        "answer": "string",
    }
    return LakeTable(
        spark, location, Layout(columns, ("question_id",), buckets=buckets)
    )


def answer_stream(
    questions: DataFrame,
    passages: DataFrame,
    completions: ModelCallCache,
    answers: LakeTable,
    schedule: Schedule,
) -> StreamingQuery:
    """Append one row per question, answered from `passages` if it has non-blank text and a valid embedding."""
    outcome = (
        when(is_blank(col("question_text")), "blank")
        .when(is_valid_vector(col("embedding"), EMBEDDING_DIMENSIONS), "answered")
        .otherwise("no_vector")
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if answers.has_applied(batch_id):
            return
        with (
            unseen_rows(answers, batch_df) as new_questions,
            cached(
                build_passage_prompts(
                    new_questions.filter("outcome = 'answered'"), passages
                )
            ) as prompts,
        ):
            responses = completions.attach(
                prompts, "prompt", "answer", row_key=["question_id"]
            )
            responses = responses.withColumn(
                "passage_ids", expr("ifnull(hits.passage_id, array())")
            )
            answers.append(_join_answers(new_questions, responses), batch_id)

    return start_foreach_batch(
        questions.withColumn("outcome", outcome), process_batch, schedule
    )


def open_document_answer_log(
    spark: SparkSession, location: str, buckets: int = 1
) -> LakeTable:
    """Open the document answer log: one row per text question, with `outcome` `answered`, `refused` or `blank`."""
    columns = {
        "question_id": "bigint",
        "asked_at": "timestamp_ntz",
        "outcome": "string",
        "hit_count": "int",
        "best_distance": "double",
        "context": "string",
        "prompt": "string",
        "answer": "string",
    }
    return LakeTable(
        spark, location, Layout(columns, ("question_id",), buckets=buckets)
    )


def answer_from_documents(
    questions: DataFrame,
    index: DocumentIndex,
    completions: ModelCallCache,
    answers: LakeTable,
    schedule: Schedule,
) -> StreamingQuery:
    """Append one row per question. No embedding is required: the index embeds the text the same way as its chunks."""

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if answers.has_applied(batch_id):
            return
        with (
            unseen_rows(answers, batch_df) as new_questions,
            cached(index.prompts(new_questions)) as prompts,
        ):
            responses = completions.attach(
                prompts, "prompt", "answer", row_key=["question_id"]
            )
            answers.append(_join_answers(new_questions, responses), batch_id)

    outcome = (
        when(is_blank(col("question_text")), "blank")
        .otherwise("answered")
        .alias("outcome")
    )
    return start_foreach_batch(
        questions.select("question_id", "asked_at", "question_text", outcome),
        process_batch,
        schedule,
    )


def _join_answers(questions: DataFrame, responses: DataFrame) -> DataFrame:
    outcome = when(col("refusal").isNotNull(), "refused").otherwise(col("outcome"))
    return questions.join(responses, "question_id", "left").withColumn(
        "outcome", outcome
    )
