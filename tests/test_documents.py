"""Test page extraction, chunking, embedding and question answering against naive reference implementations."""

import io
import json
import os
import re
import unicodedata
import zlib
from datetime import datetime
from itertools import groupby
from urllib.error import HTTPError

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeweir.plans import retrieval, streams
from lakeweir.retrieval import calls
from lakeweir.retrieval.chunks import ChunkingConfig
from lakeweir.retrieval.hosted import Endpoint, HostedEmbedder, HostedLanguageModel
from lakeweir.retrieval.index import (
    DocumentIndex,
    answer_from_index,
    open_answers_table,
)
from lakeweir.retrieval.models import GenerationSettings, HashingEmbedder
from lakeweir.retrieval.pages import text_or_pdf_page_extractor, text_page_extractor
from lakeweir.sources.files import read_document_folder
from tests.fakes import RecordingModel
from tests.pdf_files import make_pdf, reference_page_texts
from tests.support import (
    assert_same_rows,
    expected_result,
    make_dataset_df,
    read_rows,
    collect_rows,
    collect_tuples,
    write_datasets,
)


def reference_chunks(text, size=1000, overlap=100, separators=("\n\n", "\n", ".", " ")):
    found_separators = [separator for separator in separators if separator in text]
    if not found_separators:
        return [chunk for chunk in [text.strip(" \t\r\n")] if chunk]
    boundaries = [
        0,
        *(match.start() for match in re.finditer(re.escape(found_separators[0]), text)),
        len(text),
    ]
    chunks, buffer = [], []
    for split in (text[start:end] for start, end in zip(boundaries, boundaries[1:])):
        if len(split) >= size:
            chunks += [
                "".join(buffer),
                *reference_chunks(split, size, overlap, found_separators[1:]),
            ]
            buffer = []
            continue
        if len("".join(buffer) + split) > size:
            chunks.append("".join(buffer))
            tails = (buffer[start:] for start in range(len(buffer) + 1))
            buffer = next(
                tail
                for tail in tails
                if len("".join(tail)) <= overlap and len("".join(tail) + split) <= size
            )
        buffer.append(split)
    return [
        trimmed
        for chunk in [*chunks, "".join(buffer)]
        if (trimmed := chunk.strip(" \t\r\n"))
    ]


def reference_tokens(text):
    groups = groupby(
        (text or "").lower(), key=lambda char: unicodedata.category(char)[0] in "LN"
    )
    return ["".join(chars) for is_token, chars in groups if is_token]


def slow_vector(text):
    counts = np.zeros(256)
    for token in reference_tokens(text):
        counts[zlib.crc32(token.encode()) % 256] += 1
    return (counts / (np.linalg.norm(counts) or 1)).astype(np.float32).tolist()


def reference_nearest_neighbors(text, vectors):
    distances = np.linalg.norm(vectors - slow_vector(text), axis=1).round(6)
    return [(i, distances[i]) for i in np.argsort(distances, kind="stable")[:4]]


def reference_page_chunks(data_dir):
    pages = expected_result(data_dir, "load_document_pages").sort_by(
        [("file_id", "ascending"), ("page_no", "ascending")]
    )
    return [
        {
            "file_path": page["file_path"],
            "page_no": page["page_no"],
            "chunk_no": n,
            "file_id": page["file_id"],
            "chunk_text": text,
        }
        for page in pages.to_pylist()
        for n, text in enumerate(reference_chunks(page["page_text"] or ""))
    ]


def reference_index(data_dir):
    versions = sorted(
        read_rows(data_dir, "doc_files"),
        key=lambda file: (file["modified_at"], file["file_id"]),
    )
    latest_file_ids = set(
        {file["file_path"]: file["file_id"] for file in versions}.values()
    )
    chunks = (
        chunk
        for chunk in reference_page_chunks(data_dir)
        if chunk["file_id"] in latest_file_ids
    )
    return [
        {**chunk, "embedding": slow_vector(chunk["chunk_text"])} for chunk in chunks
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.text("aaab🌿 .\n\r\t\xa0", max_size=120), st.integers(2, 25), st.integers(0, 24)
)
def test_chunking_matches_reference(text, size, overlap):
    assert ChunkingConfig(size, overlap % size).split(text) == reference_chunks(
        text, size, overlap % size
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text(), min_size=1, max_size=4))
def test_embedding_matches_reference(texts):
    assert HashingEmbedder().embed(texts).astype(np.float32).tolist() == list(
        map(slow_vector, texts)
    )


@pytest.mark.parametrize(
    "query",
    [retrieval.answer_questions_with_pdfs, streams.stream_answer_from_documents],
)
def test_answer_context_uses_nearest_chunks_from_text_and_pdf_files(
    spark, data_dir, query
):
    versions = sorted(
        read_rows(data_dir, "doc_files"),
        key=lambda file: (file["modified_at"], file["file_id"]),
    )
    latest_files = {file["file_path"]: file for file in versions}.values()
    chunks = [
        (chunk["file_id"], chunk["chunk_text"]) for chunk in reference_index(data_dir)
    ]
    for file in (
        file
        for file in latest_files
        if (file["file_bytes"] or b"").startswith(b"%PDF-")
    ):
        pages = reference_page_texts(file["file_bytes"])
        chunks += [
            (file["file_id"], text) for page in pages for text in reference_chunks(page)
        ]
    texts = [text for _, text in sorted(chunks, key=lambda chunk: chunk[0])]
    vectors = np.array(list(map(slow_vector, texts)))
    expected = {
        row["question_id"]: "\n\n".join(
            texts[i]
            for i, _ in reference_nearest_neighbors(row["question_text"], vectors)
        )
        for row in read_rows(data_dir, "questions")
        if (row["question_text"] or "").strip(" \t\r\n")
    }
    assert len(texts) > len(reference_index(data_dir))
    assert (
        dict(
            collect_tuples(
                query(spark, data_dir).dropna(subset="answer"), "question_id", "context"
            )
        )
        == expected
    )


def test_load_document_pages_includes_hidden_and_empty_files(spark, tmp_path):
    names = [
        "a.txt",
        "empty.txt",
        "_notes.txt",
        ".hidden",
        "_drafts/b.txt",
        "_drafts/.deep/[c]*.gz",
    ]
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("" if name == "empty.txt" else name)
    pages = collect_tuples(
        retrieval.load_document_pages(spark, "unused", folder=str(tmp_path)),
        "file_path",
        "page_text",
    )
    assert pages == [
        (name, "" if name == "empty.txt" else name) for name in sorted(names)
    ]


def test_reused_store_reflects_document_question_model_and_extractor_changes(
    spark, tmp_path
):
    log_path = str(tmp_path / "calls")
    store_path = str(tmp_path / "store")
    files = [
        ("a", b"old text"),
        ("b", make_pdf(b"BT (printed) Tj ET")),
        ("a", b"new text"),
    ]

    def run_retrieval(
        num_files, question_ids, model_name="first", extractor=text_page_extractor
    ):
        file_rows = [
            {
                "file_id": n,
                "file_path": path,
                "modified_at": datetime(2024, 1, 1),
                "file_bytes": data,
            }
            for n, (path, data) in enumerate(files[:num_files])
        ]
        question_rows = [
            {"question_id": n, "question_text": "which text?"} for n in question_ids
        ]
        tables = {
            "doc_files": make_dataset_df(spark, "doc_files", file_rows),
            "questions": make_dataset_df(spark, "questions", question_rows),
        }
        data_dir = write_datasets(
            tmp_path / "data", **{name: df.toArrow() for name, df in tables.items()}
        )
        answers_df = retrieval.answer_questions(
            spark,
            data_dir,
            HashingEmbedder(),
            RecordingModel(log_path, name=model_name),
            extractor,
            store_path,
        )
        return collect_tuples(answers_df, "question_id", "context"), len(
            RecordingModel(log_path).texts()
        )

    assert (
        run_retrieval(2, [1, 2])
        == run_retrieval(2, [1, 2])
        == ([(1, "old text"), (2, "old text")], 1)
    )
    assert run_retrieval(3, [2]) == ([(2, "new text")], 2)
    assert run_retrieval(3, [2], "second") == ([(2, "new text")], 3)
    assert run_retrieval(3, [3], "second", text_or_pdf_page_extractor) == (
        [(3, "new text\n\nprinted")],
        4,
    )


def test_chunks_and_stored_index_match_reference(spark, awkward_dir):
    chunks_df = retrieval.chunk_pages(spark, awkward_dir)
    expected = [
        {name: row[name] for name in chunks_df.columns}
        for row in reference_page_chunks(awkward_dir)
    ]
    assert_same_rows(collect_rows(chunks_df), expected)
    assert_same_rows(
        collect_rows(retrieval.build_document_index(spark, awkward_dir)),
        reference_index(awkward_dir),
    )


def test_passage_and_question_embeddings_match_reference(spark, awkward_dir):
    expected = [
        (
            kind,
            row[f"{kind}_id"],
            len(reference_tokens(row[f"{kind}_text"])),
            slow_vector(row[f"{kind}_text"]),
        )
        for kind in ("passage", "question")
        for row in read_rows(awkward_dir, f"{kind}s")
    ]
    assert collect_tuples(retrieval.embed_texts(spark, awkward_dir)) == sorted(
        expected, key=repr
    )


def test_answer_context_uses_four_nearest_chunks(spark, cluster_like, data_dir):
    index = reference_index(data_dir)
    vectors = np.array([chunk["embedding"] for chunk in index])
    answers = {
        row["question_id"]: row
        for row in collect_rows(retrieval.answer_questions(spark, data_dir))
    }
    questions = [
        row
        for row in read_rows(data_dir, "questions")
        if (row["question_text"] or "").strip(" \t\r\n")
    ]

    assert len(answers) == len(questions)
    for question in questions:
        answer, hits = answers[question["question_id"]], reference_nearest_neighbors(
            question["question_text"], vectors
        )
        context = "\n\n".join(index[i]["chunk_text"] for i, _ in hits)
        assert (answer["hit_count"], answer["best_distance"], answer["context"]) == (
            4,
            hits[0][1],
            context,
        )
        assert (
            question["question_text"] in answer["prompt"].split(context, 1)[1]
            and answer["answer"]
        )


def test_text_corpus_search_returns_exact_nearest_neighbors(spark, awkward_dir):
    documents = sorted(
        read_rows(awkward_dir, "documents"), key=lambda document: document["doc_id"]
    )
    chunks = [
        (doc["doc_id"], n, text)
        for doc in documents
        for n, text in enumerate(reference_chunks(doc["text"] or ""))
    ]
    vectors = np.array([slow_vector(text) for *_, text in chunks])
    expected = [
        (item["item_id"], rank, *chunks[i][:2], float(distance), chunks[i][2])
        for item in read_rows(awkward_dir, "benchmark")
        for rank, (i, distance) in enumerate(
            reference_nearest_neighbors(item["text"], vectors), 1
        )
    ]
    assert collect_tuples(retrieval.search_text_corpus(spark, awkward_dir)) == sorted(
        expected, key=repr
    )


def test_index_sync_embeds_only_changed_files(spark, tmp_path):
    folder = tmp_path / "my documents"
    model = RecordingModel(str(tmp_path / "calls"))
    (folder / "sub folder").mkdir(parents=True)
    pdf = make_pdf(b"BT (three) Tj ET")
    files = {
        "sub folder/a 100%.txt": b"one\ftwo",
        "b.pdf": pdf,
        "c.txt": b"\xff",
        "d": b"four",
    }
    for name, data in files.items():
        (folder / name).write_bytes(data)

    def sync_index(filter_files=lambda df: df):
        index = DocumentIndex(
            spark, str(tmp_path / "index"), model, text_or_pdf_page_extractor
        )
        index.mirror(filter_files(read_document_folder(spark, str(folder))))
        unreadable = collect_tuples(index.unreadable.read(), "file_path")
        return (
            collect_tuples(index.chunks.read(), "file_path", "chunk_text"),
            unreadable,
        )

    unchanged_chunks = [
        ("b.pdf", "three"),
        ("sub folder/a 100%.txt", "one"),
        ("sub folder/a 100%.txt", "two"),
    ]
    assert (
        sync_index()
        == sync_index()
        == (sorted([*unchanged_chunks, ("d", "four")]), [("c.txt",)])
    )
    (folder / "c.txt").write_bytes(b"mended")
    assert sync_index(lambda df: df.filter("file_path <> 'd'")) == (
        sorted([*unchanged_chunks, ("c.txt", "mended")]),
        [],
    )
    assert model.texts() == ["four", "mended", "one", "three", "two"]
    assert ("d", "four") in sync_index()[0]
    with pytest.raises(ValueError, match="embedded with recording"):
        DocumentIndex(spark, str(tmp_path / "index"))


def test_cached_embeddings_and_completions_are_reused(spark, awkward_dir, tmp_path):
    model = RecordingModel(str(tmp_path / "calls"))
    cache_path = str(tmp_path / "vectors")
    chunks = [chunk["chunk_text"] for chunk in reference_page_chunks(awkward_dir)]
    for _ in range(2):
        embeddings_df = retrieval.embed_with_hosted_model(
            spark, awkward_dir, model, cache_path
        )
        embeddings = collect_tuples(embeddings_df, "chunk_text", "embedding")
        assert embeddings == sorted(
            ((text, slow_vector(text)) for text in chunks), key=repr
        )
    assert model.texts() == sorted(set(chunks))

    embedding_cache = calls.open_embedding_cache(spark, cache_path, model)
    index = DocumentIndex(
        spark, str(tmp_path / "index"), model, vector_store=embedding_cache
    )
    completion_cache = calls.open_completion_cache(
        spark, str(tmp_path / "completions"), model
    )
    answers_table = open_answers_table(spark, str(tmp_path / "answers"))
    questions_df = make_dataset_df(
        spark,
        "questions",
        [{"question_id": n, "question_text": "why?"} for n in range(2)],
    )
    for _ in range(2):
        answer_from_index(index, questions_df, completion_cache, answers_table)
    assert (
        collect_tuples(answers_table.read(), "hit_count", "best_distance", "context")
        == [(0, None, "")] * 2
    )
    assert len(model.texts()) == len(set(chunks)) + 2


def test_completed_model_calls_stay_cached_after_failed_run(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(calls, "TEXTS_PER_COMMIT", 150)
    log_path = str(tmp_path / "calls")
    cache_path = str(tmp_path / "completions")
    with pytest.raises(calls.ModelCallError, match="made-up outage"):
        retrieval.generate_with_hosted_model(
            spark, data_dir, RecordingModel(log_path, refuses="{context}"), cache_path
        )
    answers_df = retrieval.generate_with_hosted_model(
        spark, data_dir, RecordingModel(log_path), cache_path
    )

    prompts = expected_result(data_dir, "build_prompts")["prompt"].to_pylist()
    assert (
        answers_df.filter("answer = sha2(prompt, 256)").count()
        == answers_df.count()
        == len(prompts)
    )
    assert RecordingModel(log_path).texts() == sorted(set(prompts))


@pytest.mark.parametrize(
    ("query", "text", "result"),
    [
        (retrieval.generate_with_hosted_model, "prompt", "answer"),
        (retrieval.embed_with_hosted_model, "chunk_text", "embedding"),
    ],
)
def test_refusals_are_recorded_without_blocking_other_texts(
    spark, data_dir, tmp_path, query, text, result
):
    prompts = expected_result(data_dir, "build_prompts").to_pylist()
    texts = sorted(
        (
            row[text]
            for row in (
                prompts if text == "prompt" else reference_page_chunks(data_dir)
            )
        ),
        key=len,
    )
    log_path = str(tmp_path / "calls")
    cache_path = str(tmp_path / "store")
    max_length = len(texts[-len(texts) // 5])
    for model in (
        RecordingModel(log_path, limit=max_length, error=ValueError),
        RecordingModel(log_path),
    ):
        results_df = query(spark, data_dir, model, cache_path).selectExpr(
            text, f"{result} IS NULL", "refusal IS NOT NULL"
        )
        assert collect_tuples(results_df) == sorted(
            (
                (value, len(value) > max_length, len(value) > max_length)
                for value in texts
            ),
            key=repr,
        )
    assert model.texts() == sorted(
        {value for value in texts if len(value) <= max_length}
    )


def test_tasks_stop_calling_model_during_sustained_outage(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(calls, "OUTAGE_SECONDS", 0)
    model = RecordingModel(str(tmp_path / "calls"))

    def raise_timeout(texts):
        model.embed(texts)
        raise TimeoutError("made-up outage")

    cache = calls.ModelCallCache(
        spark,
        str(tmp_path / "store"),
        "down",
        raise_timeout,
        "string",
        1,
        concurrency=2,
    )
    with pytest.raises(calls.ModelCallError, match="made-up outage"):
        cache.attach(
            spark.range(50).selectExpr("string(id) AS text"), "text", "result", ["text"]
        )
    assert len(model.texts()) == 2 and cache.table.read().isEmpty()


def test_hosted_clients_send_settings_and_retry_only_transient_errors(monkeypatch):
    # The URL and token are fake, and no network requests are made.
    monkeypatch.setitem(os.environ, "MODEL_TOKEN", "made-up-token")
    embedding_response = {
        "data": [{"index": 1, "embedding": [2]}, {"index": 0, "embedding": [1]}]
    }
    responses = [429, 503, {"choices": [{"text": "yes"}]}, embedding_response, 400]
    requests = []

    def fake_open_url(request, timeout):
        requests.append(request)
        if isinstance(response := responses.pop(0), int):
            raise HTTPError(request.full_url, response, "refused", None, None)
        return io.StringIO(json.dumps(response))

    endpoint = Endpoint(
        "https://models.invalid/",
        "MODEL_TOKEN",
        first_pause_seconds=0,
        open_url=fake_open_url,
    )
    assert (
        HostedLanguageModel(endpoint, "m").complete("well?", GenerationSettings())
        == "yes"
    )
    payload = json.loads(requests[0].data)
    assert (
        payload["max_tokens"],
        payload["temperature"],
        payload["top_p"],
        payload["stop"],
    ) == (1024, 0, 0.5, [])
    assert requests[0].get_header("Authorization") == "Bearer made-up-token"
    assert HostedEmbedder(endpoint, "e").embed(["a", "b"]).tolist() == [[1], [2]]
    with pytest.raises(HTTPError):
        endpoint.post({})
    assert len(requests) == 5
