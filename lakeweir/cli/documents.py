"""Commands that index documents and answer questions about them."""

from pyspark.sql import SparkSession

from lakeweir.retrieval.calls import (
    ModelCallCache,
    open_completion_cache,
    open_embedding_cache,
)
from lakeweir.retrieval.hosted import Endpoint, HostedEmbedder, HostedLanguageModel
from lakeweir.retrieval.index import (
    DocumentIndex,
    answer_from_index,
    open_answers_table,
)
from lakeweir.retrieval.models import ExtractiveStubModel
from lakeweir.retrieval.pages import (
    pdf_page_extractor,
    pypdf_page_extractor,
    make_text_or_pdf_extractor,
)
from lakeweir.sources.datasets import read_parquet, stream_parquet
from lakeweir.sources.files import read_document_folder
from lakeweir.streaming.preview import print_rows
from lakeweir.streaming.retrieval import (
    answer_from_documents,
    answer_stream,
    open_answer_log,
    open_document_answer_log,
    refresh_index,
)
from lakeweir.streaming.runner import Schedule


def _open_index(
    spark: SparkSession,
    location: str,
    url: str | None,
    name: str,
    token_variable: str | None,
    pypdf: bool,
) -> DocumentIndex:
    extractor = make_text_or_pdf_extractor(
        pypdf_page_extractor if pypdf else pdf_page_extractor
    )
    if not url:
        return DocumentIndex(spark, location, extractor=extractor)
    embedder = HostedEmbedder(Endpoint(url, token_variable), name)
    embedding_cache = open_embedding_cache(spark, f"{location}/vectors", embedder)
    return DocumentIndex(
        spark, location, embedder, extractor, vector_store=embedding_cache
    )


def _open_completions(
    spark: SparkSession,
    location: str,
    url: str | None,
    name: str,
    token_variable: str | None,
) -> ModelCallCache:
    model = (
        HostedLanguageModel(Endpoint(url, token_variable), name)
        if url
        else ExtractiveStubModel()
    )
    return open_completion_cache(spark, f"{location}/completions", model)


def index_documents(
    spark: SparkSession,
    documents: str,
    index: str,
    from_table: bool = False,
    embedder_url: str | None = None,
    embedder_name: str = "default",
    pypdf: bool = False,
    token_variable: str | None = None,
) -> None:
    """Build or refresh INDEX from a directory of text and PDF files, or a table of file versions with --from-table.

    Only new and changed files are embedded. The offline embedder is used unless EMBEDDER_URL is set. PDFs are
    parsed with the built-in reader unless --pypdf is set; use the same PDF reader for every command.
    """
    doc_index = _open_index(
        spark, index, embedder_url, embedder_name, token_variable, pypdf
    )
    if from_table:
        doc_index.refresh(read_parquet(spark, documents, "doc_files"))
    else:
        doc_index.mirror(read_document_folder(spark, documents))
    print(
        f"{doc_index.chunks.read().count()} chunks; {doc_index.unreadable.read().count()} files cannot be read"
    )


def follow_documents(
    spark: SparkSession,
    documents: str,
    index: str,
    schedule: Schedule,
    embedder_url: str | None = None,
    embedder_name: str = "default",
    pypdf: bool = False,
    token_variable: str | None = None,
) -> None:
    """Incrementally refresh INDEX as rows arrive in DOCUMENTS, a table of file versions."""
    doc_index = _open_index(
        spark, index, embedder_url, embedder_name, token_variable, pypdf
    )
    refresh_index(
        stream_parquet(spark, documents, "doc_files"), doc_index, schedule
    ).awaitTermination()


def ask(
    spark: SparkSession,
    index: str,
    answers: str,
    question: str | None = None,
    questions: str | None = None,
    embedder_url: str | None = None,
    embedder_name: str = "default",
    pypdf: bool = False,
    model_url: str | None = None,
    model_name: str = "default",
    token_variable: str | None = None,
) -> None:
    """Answer one QUESTION, or a Parquet table of QUESTIONS, from INDEX and store the results under ANSWERS.

    If MODEL_URL is not set, an offline stub model extracts answers from the retrieved context.
    """
    if (question is None) == (questions is None):
        raise SystemExit("Give either --question or --questions")
    if questions:
        questions_df = read_parquet(spark, questions, "questions")
    else:
        questions_df = spark.sql(
            "SELECT xxhash64(:text) AS question_id, :text AS question_text",
            {"text": question},
        )
    answers_table = open_answers_table(spark, f"{answers}/answers")
    completions = _open_completions(
        spark, answers, model_url, model_name, token_variable
    )
    doc_index = _open_index(
        spark, index, embedder_url, embedder_name, token_variable, pypdf
    )
    answers_df = answer_from_index(
        doc_index, questions_df, completions, answers_table
    ).join(questions_df, "question_id")
    print_rows(
        answers_df.selectExpr(
            "question_text AS question",
            "ifnull(answer, 'refused: ' || refusal) AS answer",
        )
    )


def serve_questions(
    spark: SparkSession,
    questions: str,
    index: str,
    answers: str,
    schedule: Schedule,
    documents: str | None = None,
    embedder_url: str | None = None,
    embedder_name: str = "default",
    pypdf: bool = False,
    model_url: str | None = None,
    model_name: str = "default",
    token_variable: str | None = None,
) -> None:
    """Answer a stream of plain-text QUESTIONS from INDEX, first indexing the DOCUMENTS directory if given."""
    doc_index = _open_index(
        spark, index, embedder_url, embedder_name, token_variable, pypdf
    )
    if documents:
        doc_index.mirror(read_document_folder(spark, documents))
    completions = _open_completions(
        spark, answers, model_url, model_name, token_variable
    )
    questions_df = stream_parquet(spark, questions, "questions")
    answer_log = open_document_answer_log(spark, f"{answers}/answers")
    answer_from_documents(
        questions_df, doc_index, completions, answer_log, schedule
    ).awaitTermination()


def follow_questions(
    spark: SparkSession,
    questions: str,
    passages: str,
    answers: str,
    schedule: Schedule,
    model_url: str | None = None,
    model_name: str = "default",
    token_variable: str | None = None,
) -> None:
    """Answer a stream of QUESTIONS from the PASSAGES table, using the questions' precomputed embeddings."""
    questions_df = stream_parquet(spark, questions, "questions")
    passages_df = read_parquet(spark, passages, "passages")
    completions = _open_completions(
        spark, answers, model_url, model_name, token_variable
    )
    answer_stream(
        questions_df,
        passages_df,
        completions,
        open_answer_log(spark, f"{answers}/answers"),
        schedule,
    ).awaitTermination()
