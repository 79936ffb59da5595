"""A persistent document index holding the chunks and embeddings of each file's current version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, col

from lakeweir.operators.merge import replace_keys, commit_upserts, winning_rows
from lakeweir.retrieval.calls import ModelCallCache
from lakeweir.retrieval.chunks import ChunkingConfig, chunk_texts
from lakeweir.retrieval.models import Embedder, HashingEmbedder, with_embedding
from lakeweir.retrieval.pages import PageExtractor, load_pages, text_page_extractor
from lakeweir.retrieval.prompts import (
    PROMPT_TEMPLATE,
    filter_nonblank_questions,
    with_prompts,
)
from lakeweir.retrieval.search import DEFAULT_TOP_K, TopKSearch
from lakeweir.session import cached, side_by_side, temporary_tables
from lakeweir.sources.layout import Layout
from lakeweir.sources.table import BatchId, LakeTable

CHUNK_KEY = ("file_id", "page_no", "chunk_no")

CHUNK_COLUMNS = {
    "file_path": "string",
    "page_no": "int",
    "chunk_no": "int",
    "file_id": "bigint",
    "chunk_text": "string",
    "embedding": "array<float>",
}


def build_page_chunks(
    pages: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Split readable pages into chunks. Chunks never cross page boundaries."""
    readable_pages = pages.filter("readable").select(
        "file_id", "file_path", "page_no", "page_text"
    )
    return chunk_texts(readable_pages, "page_text", ["file_id", "page_no"], chunking)


class DocumentIndex:
    """An index stored in three tables under `location`: `chunks`, file `versions` by path, and `unreadable` files.

    If a `vector_store` for the same embedder is given, embeddings are cached by text, so unchanged chunks of an
    updated file and retries of a partially failed run do not repeat model calls. In that mode, a chunk the embedder
    rejects gets a null embedding and is excluded from search.

    Opening an index built with a different embedder, extractor or chunking config raises ValueError, unless
    `rebuild` is set, in which case the index is cleared.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        embedder: Embedder = HashingEmbedder(),
        extractor: PageExtractor = text_page_extractor,
        chunking: ChunkingConfig = ChunkingConfig(),
        buckets: int = 1,
        vector_store: ModelCallCache | None = None,
        rebuild: bool = False,
    ):
        version_schema = {
            "file_path": "string",
            "modified_at": "timestamp_ntz",
            "file_id": "bigint",
        }
        error_schema = {"file_path": "string", "file_id": "bigint", "problem": "string"}
        path_key = ("file_path",)
        chunk_layout = Layout(
            CHUNK_COLUMNS,
            (*path_key, "page_no", "chunk_no"),
            buckets=buckets,
            changed_by=path_key,
        )
        self.chunks = LakeTable(spark, f"{location}/chunks", chunk_layout)
        self.versions = LakeTable(
            spark,
            f"{location}/versions",
            Layout(
                version_schema, path_key, ("modified_at", "file_id"), buckets=buckets
            ),
        )
        self.unreadable = LakeTable(
            spark,
            f"{location}/unreadable",
            Layout(error_schema, path_key, buckets=buckets),
        )
        self.embedder = embedder
        self.extractor = extractor
        self.chunking = chunking
        self.vector_store = vector_store
        self._recipe = {
            "embedded": embedder.name,
            "extracted": extractor.name,
            "chunked": repr(chunking),
        }
        metadata = self.chunks.version.notes
        if step := next(
            (
                step
                for step, config in self._recipe.items()
                if metadata.get(step, config) != config
            ),
            None,
        ):
            if not rebuild:
                raise ValueError(
                    f"The index at {location} was {step} with {metadata[step]}, not {self._recipe[step]}"
                )
            # Clear `chunks` last: it stores the build config, so the mismatch is still detected after a partial reset.
            for table in (self.versions, self.unreadable, self.chunks):
                table.overwrite(table.read(partitions=()), self._recipe)

    def refresh(self, files: DataFrame, batch_id: BatchId | None = None) -> None:
        """Index file versions newer than the latest recorded for their path. Nothing else is read or embedded.

        A version with null bytes is a tombstone: it deletes its path's chunks and stops older versions restoring them.
        """
        with winning_rows(
            self.versions, files.select(*self.versions.layout.columns)
        ) as new_versions:
            if self.versions.version.number and new_versions.isEmpty():
                return
            self._replace_files(
                new_versions,
                files.join(new_versions, ["file_path", "file_id"], "left_semi"),
                batch_id,
            )
            # Commit versions last, so a retry after a failure selects the same versions and replaces their chunks.
            commit_upserts(self.versions, new_versions, batch_id)

    def mirror(self, files: DataFrame) -> None:
        """Sync the index to a full snapshot with one version per path, such as a directory listing."""
        join_keys = ["file_path", "file_id"]
        indexed = self.versions.read()
        listed = files.select(*self.versions.layout.columns)
        diff = indexed.join(listed, join_keys, "left_anti").unionByName(
            listed.join(indexed, join_keys, "left_anti")
        )
        with cached(diff.select("file_path").distinct()) as changed_paths:
            if not changed_paths.isEmpty():
                changed_files = files.join(changed_paths, "file_path", "left_semi")
                self._replace_files(changed_paths, changed_files)
                replace_keys(self.versions, changed_paths, changed_files)

    def _replace_files(
        self, paths: DataFrame, files: DataFrame, batch_id: BatchId | None = None
    ) -> None:
        spark = self.chunks.spark
        paths = paths.select("file_path")
        with temporary_tables(spark), cached(
            load_pages(files, self.extractor)
        ) as pages, side_by_side(spark) as submit:
            chunks = self._embedded(
                build_page_chunks(pages, self.chunking), "chunk_text", CHUNK_KEY
            )
            submit(replace_keys, self.chunks, paths, chunks, batch_id, self._recipe)
            submit(
                replace_keys,
                self.unreadable,
                paths,
                pages.filter(~col("readable")),
                batch_id,
            )

    def search(self, questions: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return the `k` nearest chunks for each `question_text`."""
        queries = self._embedded(
            questions.select("question_id", "question_text"),
            "question_text",
            ["question_id"],
        )
        if self.vector_store:
            queries = queries.dropna(subset="embedding")
        return TopKSearch("question_id", CHUNK_KEY, k).run(
            queries, self.chunks.read().dropna(subset="embedding")
        )

    def prompts(
        self,
        questions: DataFrame,
        template: str = PROMPT_TEMPLATE,
        k: int = DEFAULT_TOP_K,
    ) -> DataFrame:
        """Return `question_id`, `hit_count`, `context`, `prompt` and `best_distance` for each non-blank question."""
        valid_questions = filter_nonblank_questions(questions).select(
            "question_id", "question_text"
        )
        prompts = with_prompts(
            valid_questions, self.search(valid_questions, k), "chunk_text", template
        )
        return prompts.withColumn("best_distance", array_min("hits.distance")).drop(
            "hits"
        )

    def _embedded(
        self, df: DataFrame, text_column: str, row_key: tuple[str, ...]
    ) -> DataFrame:
        if self.vector_store:
            return self.vector_store.attach(df, text_column, "embedding", row_key).drop(
                "refusal"
            )
        return with_embedding(df, text_column, self.embedder)


def open_answers_table(spark: SparkSession, location: str) -> LakeTable:
    """Open the answers table: one row per question, with its context, prompt, and answer or `refusal`."""
    columns = {
        "question_id": "bigint",
        "hit_count": "int",
        "best_distance": "double",
        "context": "string",
        "prompt": "string",
        "answer": "string",
        "refusal": "string",
    }
    return LakeTable(spark, location, Layout(columns, ("question_id",)))


def answer_from_index(
    index: DocumentIndex,
    questions: DataFrame,
    completion_cache: ModelCallCache,
    answers: LakeTable,
    template: str = PROMPT_TEMPLATE,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Run retrieval-augmented generation for each non-blank question and return its row from `answers`.

    Prompts are rebuilt on every run to reflect the current index. The model is called only on cache misses.
    """
    with temporary_tables(questions.sparkSession), cached(
        index.prompts(questions, template, k)
    ) as prompts:
        replace_keys(
            answers,
            None,
            completion_cache.attach(
                prompts, "prompt", "answer", row_key=["question_id"]
            ),
        )
    return answers.read().join(
        filter_nonblank_questions(questions), "question_id", "left_semi"
    )
