"""Document indexing, search and question answering.

Queries that take a model default to an offline one, so they run without an external service.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from lakeweir.functions.text import words
from lakeweir.operators.joins import union_all
from lakeweir.operators.sizing import estimate_bucket_count, repartition_if_small
from lakeweir.retrieval.calls import open_completion_cache, open_embedding_cache
from lakeweir.retrieval.cells import CellIndex
from lakeweir.retrieval.chunks import ChunkingConfig, chunk_texts
from lakeweir.retrieval.compression import CompressedVectors
from lakeweir.retrieval.index import (
    CHUNK_KEY,
    DocumentIndex,
    answer_from_index,
    open_answers_table,
    build_page_chunks,
)
from lakeweir.retrieval.models import (
    Embedder,
    HashingEmbedder,
    LanguageModel,
    ExtractiveStubModel,
    with_embedding,
)
from lakeweir.retrieval.pages import (
    PageExtractor,
    is_pdf,
    load_pages,
    pdf_page_extractor,
    text_or_pdf_page_extractor,
    text_page_extractor,
)
from lakeweir.retrieval.passages import (
    find_nearest_passages,
    find_invalid_passages,
    build_passage_prompts,
    searchable,
)
from lakeweir.retrieval.prompts import PROMPT_TEMPLATE
from lakeweir.retrieval.search import DEFAULT_TOP_K, TopKSearch
from lakeweir.retrieval.terms import (
    fit_term_weights,
    open_term_weights,
    search_by_terms,
)
from lakeweir.session import materialize, new_scratch_path
from lakeweir.sources.datasets import read_dataset
from lakeweir.sources.files import read_document_folder


def _read_questions_and_passages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_dataset(spark, data_dir, "questions"), read_dataset(
        spark, data_dir, "passages"
    )


def _open_index(
    files: DataFrame, location: str, embedder: Embedder, extractor: PageExtractor
) -> DocumentIndex:
    """Open the document index. Embeddings are cached by text, except hashing ones, which are cheaper to recompute."""
    spark = files.sparkSession
    skip_cache = isinstance(embedder, HashingEmbedder)
    embedding_cache = (
        None
        if skip_cache
        else open_embedding_cache(spark, f"{location}/vectors", embedder)
    )
    return DocumentIndex(
        spark,
        location,
        embedder,
        extractor,
        buckets=estimate_bucket_count(files),
        vector_store=embedding_cache,
        rebuild=True,
    )


def _read_files(spark: SparkSession, data_dir: str, folder: str | None) -> DataFrame:
    return (
        read_document_folder(spark, folder)
        if folder
        else read_dataset(spark, data_dir, "doc_files")
    )


def load_document_pages(
    spark: SparkSession,
    data_dir: str,
    extractor: PageExtractor = text_page_extractor,
    folder: str | None = None,
) -> DataFrame:
    """Load the pages of every file version in the dataset, or in `folder`. An unreadable version yields one row."""
    return load_pages(_read_files(spark, data_dir, folder), extractor).drop("problem")


def extract_pdf_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the pages of every PDF file. A corrupt file yields one row with the error in `problem`."""
    files = read_dataset(spark, data_dir, "doc_files").filter(is_pdf(col("file_bytes")))
    return load_pages(repartition_if_small(files, "file_id"), pdf_page_extractor)


def extract_uploaded_pdf_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the pages of files uploaded as PDF. A corrupt or non-PDF file yields one row with its `problem`."""
    return load_pages(
        repartition_if_small(read_dataset(spark, data_dir, "pdf_files"), "file_id"),
        pdf_page_extractor,
    )


def chunk_pages(
    spark: SparkSession, data_dir: str, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Split every page of every text file into overlapping chunks."""
    return build_page_chunks(load_document_pages(spark, data_dir), chunking).drop(
        "file_path"
    )


def embed_texts(
    spark: SparkSession, data_dir: str, embedder: Embedder = HashingEmbedder()
) -> DataFrame:
    """Re-embed all passages and questions with the same embedder so that their vectors are comparable."""
    texts = union_all(
        read_dataset(spark, data_dir, f"{kind}s").selectExpr(
            f"'{kind}' AS kind", f"{kind}_id AS item_id", f"{kind}_text AS text"
        )
        for kind in ("passage", "question")
    )
    with_token_counts = repartition_if_small(texts, "item_id").withColumn(
        "token_count", size(words(col("text"))).cast("bigint")
    )
    return with_embedding(with_token_counts, "text", embedder).drop("text")


def embed_with_hosted_model(
    spark: SparkSession,
    data_dir: str,
    embedder: Embedder = HashingEmbedder(),
    store: str | None = None,
) -> DataFrame:
    """Return each document chunk with its embedding or `refusal`. Reruns with the same `store` skip completed calls."""
    embedding_cache = open_embedding_cache(
        spark, store or new_scratch_path(spark, "vectors"), embedder
    )
    chunks = materialize(chunk_pages(spark, data_dir), "chunks")
    return embedding_cache.attach(chunks, "chunk_text", "embedding", CHUNK_KEY)


def build_document_index(
    spark: SparkSession,
    data_dir: str,
    embedder: Embedder = HashingEmbedder(),
    extractor: PageExtractor = text_page_extractor,
    folder: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Index each file's current version and return the chunks and embeddings. An index at `store` is only refreshed."""
    files = _read_files(spark, data_dir, folder)
    index = _open_index(
        files, store or new_scratch_path(spark, "document-index"), embedder, extractor
    )
    if folder:
        index.mirror(files)
    else:
        index.refresh(files)
    return index.chunks.read()


def answer_questions(
    spark: SparkSession,
    data_dir: str,
    embedder: Embedder = HashingEmbedder(),
    model: LanguageModel = ExtractiveStubModel(),
    extractor: PageExtractor = text_page_extractor,
    store: str | None = None,
) -> DataFrame:
    """Return each question's document context, prompt and answer, reusing results at `store` that are still valid."""
    files = read_dataset(spark, data_dir, "doc_files")
    folder = store or new_scratch_path(spark, "answers")
    index = _open_index(files, f"{folder}/index", embedder, extractor)
    index.refresh(files)
    answers = open_answers_table(spark, f"{folder}/answers")
    completion_cache = open_completion_cache(spark, f"{folder}/completions", model)
    return answer_from_index(
        index, read_dataset(spark, data_dir, "questions"), completion_cache, answers
    ).drop("refusal")


def answer_questions_with_pdfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `answer_questions` against an index of both text and PDF files."""
    return answer_questions(spark, data_dir, extractor=text_or_pdf_page_extractor)


def audit_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages with an invalid embedding or no text."""
    return find_invalid_passages(read_dataset(spark, data_dir, "passages"))


def retrieve_nearest_passages(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Retrieve the top `k` passages for each question by exact nearest-neighbor search."""
    return find_nearest_passages(*_read_questions_and_passages(spark, data_dir), k=k)


def retrieve_within_document(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Retrieve the `k` nearest passages within the document that each question refers to."""
    return find_nearest_passages(
        *_read_questions_and_passages(spark, data_dir),
        "page_no",
        k=k,
        same_document=True,
    )


def build_prompts(
    spark: SparkSession, data_dir: str, template: str = PROMPT_TEMPLATE
) -> DataFrame:
    """Build each question's prompt, with its nearest passages as the context."""
    return build_passage_prompts(
        *_read_questions_and_passages(spark, data_dir), template
    ).drop("hits")


def generate_with_hosted_model(
    spark: SparkSession,
    data_dir: str,
    model: LanguageModel = ExtractiveStubModel(),
    store: str | None = None,
) -> DataFrame:
    """Return each question's prompt and its completion or `refusal`.

    Duplicate prompts and prompts cached in `store` need no additional model call.
    """
    completion_cache = open_completion_cache(
        spark, store or new_scratch_path(spark, "completions"), model
    )
    prompts = materialize(
        build_prompts(spark, data_dir).select("question_id", "prompt"), "prompts"
    )
    return completion_cache.attach(prompts, "prompt", "answer", ["question_id"])


def search_text_corpus(
    spark: SparkSession,
    data_dir: str,
    embedder: Embedder = HashingEmbedder(),
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Retrieve the `k` nearest chunks of the plain-text `documents` for each text in `benchmark`."""
    documents = read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    chunks = with_embedding(
        chunk_texts(documents, "text", ["doc_id"]), "chunk_text", embedder
    )
    questions = with_embedding(
        read_dataset(spark, data_dir, "benchmark"), "text", embedder
    )
    hits = TopKSearch("item_id", ["doc_id", "chunk_no"], k).run(questions, chunks)
    return hits.select(
        "item_id", "hit_rank", "doc_id", "chunk_no", "distance", "chunk_text"
    )


def retrieve_by_term_weights(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Retrieve the top `k` passages for each question by weighted term overlap."""
    questions, passages = _read_questions_and_passages(spark, data_dir)
    weights = open_term_weights(spark, new_scratch_path(spark, "term-weights"))
    fit_term_weights(weights, passages)
    return search_by_terms(weights, questions, passages, k)


def train_index_cells(spark: SparkSession, data_dir: str, cells: int = 32) -> DataFrame:
    """Train and store a partitioned vector index, and return each passage's cell and distance to its centroid."""
    index = CellIndex(spark, new_scratch_path(spark, "cell-index"))
    index.build(
        searchable(read_dataset(spark, data_dir, "passages")), cells, settle=True
    )
    return index.entries.read().drop("embedding")


def approx_retrieve_passages(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K, store: str | None = None
) -> DataFrame:
    """Retrieve each question's approximate nearest passages by probing nearby cells.

    An existing index at `store` is updated rather than rebuilt.
    """
    questions, passages = map(searchable, _read_questions_and_passages(spark, data_dir))
    index = CellIndex(spark, store or new_scratch_path(spark, "cell-index"))
    index.build(passages)
    index.tune(questions, k)
    return index.search(questions, k)


def compress_index_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each passage's embedding to a 16-byte code, and return the code with its reconstructed vector."""
    compressed_vectors = CompressedVectors(
        spark, new_scratch_path(spark, "compressed-vectors")
    )
    compressed_vectors.build(searchable(read_dataset(spark, data_dir, "passages")))
    return compressed_vectors.read()
