"""Detect and remove benchmark contamination in training documents.

Texts are lower-cased (A-Z only) and tokenized into words: runs of ASCII letters, digits and non-ASCII characters.
Benchmark items are indexed in a generalised suffix automaton, and each document is streamed through it while
tracking the longest match. A *window* is `window` consecutive words of an item, or the whole item if it is shorter.
A document word is a *hit* if it falls within a matching window.

Each automaton holds at most `automaton_words` item words (or one longer item), which bounds the broadcast size. A
benchmark within that limit needs one scan and no shuffle. A larger one needs one scan per automaton plus one join.

Null and empty texts have no words, in both documents and items. Every document row gets its own result, including
duplicate rows and rows with a null id. Items that share an id count as one. Items with a null id produce hits but
are omitted from `item_ids`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, flatten, struct

from lakeweir.llm.arrays import (
    byte_class,
    dictionary_encode_words,
    find_words,
    flatten_to_bytes,
    merge_spans,
    offsets_to_segment_ids,
)
from lakeweir.llm.automaton import WordAutomaton
from lakeweir.llm.documents import repartition_if_small, text_checksum, sliced_text_udf
from lakeweir.operators.joins import union_all

WINDOW_WORDS = 10
MAX_AUTOMATON_WORDS = 250_000

SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
IN_WORD = byte_class(SEPARATORS)
SEPARATORS_TO_SPACES = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))

SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
OVERLAP_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("longest_match", pa.int64()),
        ("spans", SPANS_TYPE),
        ("item_ids", pa.list_(pa.string())),
        ("cleaned_text", pa.string()),
    ]
)


def find_overlaps(
    documents: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    automaton_words: int = MAX_AUTOMATON_WORDS,
) -> DataFrame:
    """Find each document's overlap with the benchmark `items`, which have `item_id` and `text` columns.

    Returns `doc_id`, `n_words`, `n_hit`, the matched word `spans` (zero-based, half-open), the `longest_match` in
    words, the `item_ids` sorted as strings, and `cleaned_text` with the spans removed (null if there are none).
    """
    overlaps = _with_overlap(
        documents.select("doc_id", "text"), items, window, automaton_words
    )
    return overlaps.select("row.doc_id", "overlap.*")


def decontaminate(
    documents: DataFrame,
    items: DataFrame,
    max_coverage: float = 0.2,
    window: int = WINDOW_WORDS,
    automaton_words: int = MAX_AUTOMATON_WORDS,
) -> DataFrame:
    """Remove matched spans from `text`, and drop documents whose fraction of matched words exceeds `max_coverage`."""
    overlaps = _with_overlap(documents, items, window, automaton_words)
    filtered = overlaps.filter(
        col("overlap.n_hit") <= col("overlap.n_words") * max_coverage
    )
    cleaned_row = col("row").withField(
        "text", coalesce("overlap.cleaned_text", "row.text")
    )
    return filtered.select(cleaned_row.alias("row")).select("row.*")


def _with_overlap(
    documents: DataFrame, items: DataFrame, window: int, automaton_words: int
) -> DataFrame:
    """Return each `row` with its `overlap`. The last automaton's scan merges in the matches from the other scans."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    sc = documents.sparkSession.sparkContext
    *prior_automata, last_automaton = [
        sc.broadcast(vars(WordAutomaton.build(group, window)))
        for group in _iter_item_groups(items, automaton_words)
    ]
    keyed = repartition_if_small(documents).select(
        struct("doc_id", text_checksum()).alias("key"), struct("*").alias("row")
    )
    if not prior_automata:
        return keyed.select("row", _overlap_column(last_automaton))
    hits = union_all(
        keyed.select("key", _overlap_column(automaton)) for automaton in prior_automata
    ).filter("overlap.n_hit > 0")
    merged_matches = struct(
        flatten(collect_set("overlap.spans")).alias("spans"),
        flatten(collect_set("overlap.item_ids")).alias("item_ids"),
        F.max("overlap.longest_match").alias("longest_match"),
    )
    prior_matches = hits.groupBy("key").agg(merged_matches.alias("earlier"))
    return keyed.join(prior_matches, "key", "left").select(
        "row", _overlap_column(last_automaton, col("earlier"))
    )


def _iter_item_groups(
    items: DataFrame, max_words: int
) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    group, word_count = [], 0
    texts = items.filter(col("text").isNotNull()).select(
        col("item_id").cast("string"), col("text").cast("binary")
    )
    for item_id, text in texts.toLocalIterator():
        words = bytes(text).lower().translate(SEPARATORS_TO_SPACES).split()
        if group and word_count + len(words) > max_words:
            yield group
            group, word_count = [], 0
        group.append((item_id, words))
        word_count += len(words)
    yield group


def _overlap_column(automaton: Broadcast, *prior_matches: Column) -> Column:
    def scan(*columns: pa.Array) -> pa.Array:
        return _scan(WordAutomaton(**automaton.value), *columns)

    # Mark the UDF nondeterministic to prevent filter pushdown, which would scan the text a second time.
    scan_udf = sliced_text_udf(scan, OVERLAP_TYPE).asNondeterministic()
    return scan_udf(col("row.text").cast("string"), *prior_matches).alias("overlap")


def _scan(
    automaton: WordAutomaton, texts: pa.Array, prior_matches: pa.Array | None = None
) -> pa.Array:
    data, offsets = flatten_to_bytes(pc.ascii_lower(texts))
    in_word = IN_WORD(data)
    words = find_words(in_word, offsets)
    unique_words, word_ids = dictionary_encode_words(data[in_word], words)
    get_token_id = automaton.vocabulary.get
    tokens = np.array(
        [
            get_token_id(word, -1)
            for word in unique_words.to_numpy(zero_copy_only=False)
        ],
        np.int32,
    )[word_ids]

    results = [
        {"n_words": count, "n_hit": 0, "longest_match": 0, "spans": [], "item_ids": []}
        for count in np.diff(words.bounds).tolist()
    ]
    for result, prior in zip(
        results, prior_matches.to_pylist() if prior_matches is not None else []
    ):
        if prior:
            result |= prior | {
                "spans": [(span["start"], span["end"]) for span in prior["spans"]]
            }

    # An out-of-vocabulary word resets the automaton to its root, so runs of known words can be scanned independently.
    runs = find_words(tokens >= 0, words.bounds)
    long_enough = runs.ends - runs.starts >= automaton.shortest_window
    for row, start, end in np.column_stack(
        [offsets_to_segment_ids(runs.bounds), runs.starts, runs.ends]
    )[long_enough].tolist():
        _record_matches(
            automaton,
            tokens[start:end].tolist(),
            start - int(words.bounds[row]),
            results[row],
        )

    for row, result in enumerate(results):
        if result["spans"]:
            spans = result["spans"] = merge_spans(result["spans"])
            result["n_hit"] = sum(end - start for start, end in spans)
            result["item_ids"] = sorted(set(result["item_ids"]) - {None})
            span_starts, span_ends = (np.array(spans) + words.bounds[row]).T
            clean_ranges = zip(
                [0, *words.ends[span_ends - 1] - offsets[row]],
                [*words.starts[span_starts] - offsets[row], None],
            )
            text = texts[row].as_buffer().to_pybytes()
            result["cleaned_text"] = b"".join(
                text[start:end] for start, end in clean_ranges
            ).decode(errors="replace")
    return pa.array(results, OVERLAP_TYPE)


def _record_matches(
    automaton: WordAutomaton, tokens: list[int], word_offset: int, result: dict
) -> None:
    matched_windows = set()
    for end, (state, match_length) in enumerate(
        automaton.walk(tokens), word_offset + 1
    ):
        if match_length >= automaton.shortest_window:
            for window in automaton.windows_ending(state, match_length):
                matched_windows.add(window)
                result["spans"].append((end - automaton.windows[window][0], end))
                result["longest_match"] = max(result["longest_match"], match_length)
    if matched_windows:
        result["item_ids"] += set().union(
            *(automaton.windows[window][1] for window in matched_windows)
        )
