"""Word-level language identification with a linear-chain conditional random field (CRF).

A word is a lower-cased run of letters and their combining marks. Its features are its prefixes, suffixes, character
n-grams and membership in each language's lexicon of frequent words. Learned transition weights link adjacent words,
and forward-backward over the whole text gives each word a probability per language, so code-switched text is
segmented at the switch points. A text's language is the one with the largest expected share of its words.

The model is fitted on a bounded sample: `documents_per_language` documents per language, each contributing
`excerpts_per_document` excerpts of up to `2 * EXCERPT_WORDS` words. The excerpts are shuffled and concatenated into
synthetic code-switched text with a label for every word. Inference reads each text in full and needs no shuffle.

Null texts and texts without letters are labelled `und` with score 0, as is every text if the training set was empty.
Rows with a null `lang` or `text` are excluded from training. Each row is labelled independently, and ties between
languages are broken alphabetically.
"""

import itertools
import random
import sys
import unicodedata
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    char_length,
    col,
    create_map,
    greatest,
    lit,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from lakeweir.llm.arrays import (
    WordSpans,
    run_start_mask,
    dictionary_encode_words,
    find_words,
    flatten_to_bytes,
    sizes_to_offsets,
    offsets_to_segment_ids,
)
from lakeweir.llm.chain import forward_backward
from lakeweir.llm.documents import hash_fraction, repartition_if_small, sliced_text_udf
from lakeweir.llm.optimize import minimize

UNDETERMINED = "und"
MIN_SCORE = 0.6

# A word is recognised if its script was seen in training and one language is twice as likely as all others combined.
MIN_RECOGNISED_SHARE = 2 / 3

MAX_LANGUAGES = 500
DOCUMENTS_PER_LANGUAGE = 500
EXCERPTS_PER_DOCUMENT = 2
EXCERPT_WORDS = 16
EXCERPTS_PER_CHAIN = 4
EXCERPT_CHARACTERS = 400
LEXICON_WORDS = 100

FEATURE_BITS = 17
MAX_AFFIX_LENGTH = 4
MAX_N_GRAM_LENGTH = 3
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
OTHER, MARK, LETTER = range(3)

SEGMENTS_TYPE = pa.list_(
    pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
PREDICTION_TYPE = pa.struct(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("n_words", pa.int64()),
        ("segments", SEGMENTS_TYPE),
        ("recognised", pa.float64()),
    ]
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF. Its size is set by `FEATURE_BITS` and `LEXICON_WORDS`: about 0.5 MB per language."""

    languages: list[str]
    lexicon: dict[bytes, list[int]]
    weights: np.ndarray
    transitions: np.ndarray
    character_kinds: np.ndarray
    alphabet: np.ndarray


def fit_language_model(
    labelled: DataFrame,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    excerpts_per_document: int = EXCERPTS_PER_DOCUMENT,
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns. Sampling is by text hash, so row order does not matter."""
    excerpts = _sample_excerpts(labelled, documents_per_language, excerpts_per_document)
    languages = sorted({language for language, _ in excerpts})
    category_table = _character_categories()
    alphabet = np.array(
        sorted({ord(char) for _, text in excerpts for char in set(text.lower())}),
        np.uint32,
    )
    n_langs = len(languages)
    weights = np.zeros((n_langs, 1 << FEATURE_BITS), np.float32)
    if n_langs < 2:
        return LanguageModel(
            languages,
            {},
            weights,
            np.zeros((n_langs, n_langs)),
            category_table,
            alphabet,
        )

    words, vocab, word_ids = _tokenize_words(
        [text for _, text in excerpts], category_table
    )
    labels = np.array([languages.index(language) for language, _ in excerpts])[
        offsets_to_segment_ids(words.bounds)
    ]
    lexicon = _build_lexicon(vocab, word_ids, labels)
    feature_ids, feature_word_ids = _extract_features(vocab, lexicon)
    active_features, feature_ids = np.unique(feature_ids, return_inverse=True)
    chain_offsets = np.append(words.bounds[:-1:EXCERPTS_PER_CHAIN], len(labels))
    non_initial = np.setdiff1d(np.arange(len(labels)), chain_offsets)
    observed_transitions = np.bincount(
        labels[non_initial - 1] * n_langs + labels[non_initial], minlength=n_langs**2
    ).reshape(n_langs, n_langs)
    one_hot_labels = np.eye(n_langs)[labels]

    def negative_log_likelihood(params: np.ndarray) -> tuple[float, np.ndarray]:
        transitions, feature_weights = np.hsplit(params.reshape(n_langs, -1), [n_langs])
        scores = _scatter_add_rows(
            feature_weights, feature_ids, feature_word_ids, len(vocab)
        ).T[word_ids]
        posterior = forward_backward(scores, transitions, chain_offsets)
        residuals = _scatter_add_rows(
            (posterior.marginals - one_hot_labels).T, slice(None), word_ids, len(vocab)
        )
        gradient = [
            posterior.expected_transitions - observed_transitions,
            _scatter_add_rows(
                residuals, feature_word_ids, feature_ids, len(active_features)
            ),
        ]
        true_score = (scores * one_hot_labels).sum() + (
            transitions * observed_transitions
        ).sum()
        return posterior.log_partition - true_score, np.hstack(gradient).ravel()

    fitted_params = minimize(
        negative_log_likelihood,
        n_langs * (n_langs + len(active_features)),
        ridge=10.0,
        tolerance=2e-3,
    )
    transitions, weights[:, active_features] = np.hsplit(
        fitted_params.reshape(n_langs, -1), [n_langs]
    )
    return LanguageModel(
        languages, lexicon, weights, transitions, category_table, alphabet
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each document.

    Returns `doc_id`, `lang_pred`, `score` (that language's share of the words), `n_words`, monolingual `segments`
    and `recognised` (the share of words confidently assigned to any language). Each segment has a `lang` and a
    zero-based, half-open range of code points.
    """
    prediction = _prediction_column(documents.sparkSession, model).alias("label")
    return (
        repartition_if_small(documents.select("doc_id", "text"))
        .select("doc_id", prediction)
        .select("doc_id", "label.*")
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: all in the model) with a score of at least `min_score`."""
    prediction = _prediction_column(documents.sparkSession, model)
    target_languages = model.languages if languages is None else languages
    return documents.filter(
        prediction["lang_pred"].isin(target_languages)
        & (prediction["score"] >= min_score)
    )


def filter_by_recognised_share(
    documents: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_share: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows where at least `min_share` of words are recognised as any of `languages` (default: all in the model).

    Unlike `filter_by_language`, this keeps texts that switch between those languages or contain long quotations.
    Texts with no words are dropped.
    """
    prediction = _prediction_column(documents.sparkSession, model, languages)
    return documents.filter(
        (prediction["n_words"] > 0) & (prediction["recognised"] >= min_share)
    )


def _sample_excerpts(
    labelled: DataFrame, documents_per_language: int, excerpts_per_document: int
) -> list[tuple[str, str]]:
    """Sample (language, excerpt) pairs in random order. Only about twice the requested number reach the Spark shuffle."""
    labelled = labelled.select(
        col("lang").cast("string").alias("lang"),
        col("text").cast("string").alias("text"),
    )
    eligible = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    lang_counts = eligible.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return []
    doc_count = create_map(*map(lit, itertools.chain.from_iterable(lang_counts)))[
        col("lang")
    ]
    eligible = eligible.withColumn("lot", hash_fraction("text")).filter(
        col("lot") * doc_count < 2 * documents_per_language
    )
    max_start = greatest(char_length("text") - EXCERPT_CHARACTERS // 2, lit(1))
    starts = (
        pmod(xxhash64("text", lit(i)), max_start) + 1
        for i in range(excerpts_per_document)
    )
    excerpts = array(
        *(substring("text", start, EXCERPT_CHARACTERS) for start in starts)
    ).alias("excerpts")
    candidates = eligible.select("lang", "lot", excerpts).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy("lot"))
    sample = (
        candidates.withColumn("rank", rank)
        .filter(col("rank") <= documents_per_language)
        .collect()
    )

    rng, examples = random.Random(0), []
    for row in sorted(sample):
        for excerpt in row.excerpts:
            words = excerpt.split()
            # Drop the first and last words, which may be truncated.
            examples.append(
                (
                    row.lang,
                    " ".join(
                        (words[1:-1] or words)[: rng.randint(1, 2 * EXCERPT_WORDS)]
                    ),
                )
            )
    rng.shuffle(examples)
    return examples


def _character_categories() -> np.ndarray:
    major_categories = "".join(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    )[::2]
    codes = np.frombuffer(major_categories.encode(), np.uint8)
    return np.select(
        [codes == ord("L"), codes == ord("M")], [LETTER, MARK], OTHER
    ).astype(np.uint8)


def _tokenize_words(
    texts: list[str], category_table: np.ndarray
) -> tuple[WordSpans, pa.Array, np.ndarray]:
    """Return the word spans, the vocabulary of distinct words in UTF-32, and each word's vocabulary index."""
    # The dotted capital I is the only letter that expands to multiple code points when lower-cased.
    code_points = np.frombuffer(
        "".join(texts).replace("İ", "i").lower().encode("utf-32-le"), np.uint32
    )
    offsets = sizes_to_offsets(np.fromiter(map(len, texts), np.int64))
    categories = category_table[code_points]
    in_word = categories != OTHER
    marks = find_words(categories == MARK, offsets)
    lacks_base_letter = np.isin(marks.starts, offsets) | (
        categories[marks.starts - 1] == OTHER
    )
    in_word[categories == MARK] = np.repeat(
        ~lacks_base_letter, marks.ends - marks.starts
    )
    words = find_words(in_word, offsets)
    return words, *dictionary_encode_words(code_points[in_word], words)


def _build_lexicon(
    vocab: pa.Array, word_ids: np.ndarray, labels: np.ndarray
) -> dict[bytes, list[int]]:
    """Map each language's most frequent words to feature ids: one for the word and one per language that lists it."""
    lexicon = {}
    for label in np.unique(labels).tolist():
        for word_id, _ in Counter(word_ids[labels == label].tolist()).most_common(
            LEXICON_WORDS
        ):
            lexicon.setdefault(vocab[word_id].as_py(), [2 * len(lexicon)]).append(
                2 * label + 1
            )
    return lexicon


def _extract_features(
    vocab: pa.Array, lexicon: dict[bytes, list[int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed feature ids and the vocabulary index of the word each one belongs to."""
    data, offsets = flatten_to_bytes(vocab)
    code_points = data.view(np.uint32).astype(np.uint64)
    offsets = offsets // 4
    char_word_ids = offsets_to_segment_ids(offsets)
    word_lengths = np.diff(offsets)
    groups, ngrams = [], code_points
    for n in range(1, MAX_AFFIX_LENGTH + 1):
        long_enough = np.flatnonzero(word_lengths >= n)
        groups += [
            (ngrams[offsets[long_enough]], long_enough),
            (ngrams[offsets[long_enough + 1] - n], long_enough),
        ]
        if n <= MAX_N_GRAM_LENGTH:
            within_word = char_word_ids[: len(ngrams)] == char_word_ids[n - 1 :]
            groups.append(
                (ngrams[within_word], char_word_ids[: len(ngrams)][within_word])
            )
        ngrams = ngrams[:-1] * HASH_MULTIPLIER + code_points[n:]

    entries = list(
        map(lexicon.get, vocab.to_numpy(zero_copy_only=False), itertools.repeat(()))
    )
    lexicon_word_ids = offsets_to_segment_ids(
        sizes_to_offsets(np.fromiter(map(len, entries), np.int64))
    )
    groups.append(
        (
            np.fromiter(itertools.chain.from_iterable(entries), np.uint64),
            lexicon_word_ids,
        )
    )
    keys = np.concatenate(
        [values * len(groups) + group_id for group_id, (values, _) in enumerate(groups)]
    )
    feature_ids = (keys ^ keys >> np.uint64(31)) * HASH_MULTIPLIER >> np.uint64(
        64 - FEATURE_BITS
    )
    return feature_ids.view(np.int64), np.concatenate(
        [word_ids for _, word_ids in groups]
    )


def _in_alphabet(vocab: pa.Array, alphabet: np.ndarray) -> np.ndarray:
    """Flag words whose characters were mostly seen in training. Labels in unseen scripts rely on transitions alone."""
    data, offsets = flatten_to_bytes(vocab)
    known_counts = np.bincount(
        offsets_to_segment_ids(offsets // 4),
        np.isin(data.view(np.uint32), alphabet, kind="table"),
        len(vocab),
    )
    return 2 * known_counts > np.diff(offsets // 4)


def _scatter_add_rows(
    matrix: np.ndarray,
    source_idx: np.ndarray | slice,
    target_idx: np.ndarray,
    n_bins: int,
) -> np.ndarray:
    """For each row of `matrix`, sum the values at `source_idx` into `n_bins` bins indexed by `target_idx`."""
    return np.array(
        [np.bincount(target_idx, row[source_idx], n_bins) for row in matrix]
    )


def _prediction_column(
    spark: SparkSession, model: LanguageModel, target_languages: list[str] | None = None
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(vars(model))
    is_target = np.array(
        [
            target_languages is None or language in target_languages
            for language in model.languages
        ]
    )
    predict_udf = sliced_text_udf(
        lambda texts: _predict_languages(
            LanguageModel(**broadcast_model.value), texts, is_target
        ),
        PREDICTION_TYPE,
    )
    return predict_udf(col("text").cast("string"))


def _predict_languages(
    model: LanguageModel, texts: pa.Array, is_target: np.ndarray
) -> pa.Array:
    if not model.languages:
        return pa.array([(UNDETERMINED, 0.0, 0, [], 0.0)] * len(texts), PREDICTION_TYPE)
    encoded = (
        texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    decoded = [text.decode(errors="replace") for text in encoded]
    words, vocab, word_ids = _tokenize_words(decoded, model.character_kinds)
    scores = _scatter_add_rows(
        model.weights, *_extract_features(vocab, model.lexicon), len(vocab)
    ).T[word_ids]
    marginals = forward_backward(scores, model.transitions, words.bounds).marginals

    text_ids = offsets_to_segment_ids(words.bounds)
    word_counts = np.diff(words.bounds)
    lang_shares = _scatter_add_rows(
        marginals.T, slice(None), text_ids, len(texts)
    ) / np.maximum(word_counts, 1)
    lang_codes = pa.array([*model.languages, UNDETERMINED])
    predicted = lang_codes.take(
        np.where(word_counts > 0, lang_shares.argmax(axis=0), len(model.languages))
    )

    labels = marginals.argmax(axis=1)
    is_segment_start = run_start_mask(labels) | run_start_mask(text_ids)
    first_words = np.flatnonzero(is_segment_start)
    last_words = np.flatnonzero(np.roll(is_segment_start, -1))
    text_offsets = sizes_to_offsets(np.fromiter(map(len, decoded), np.int64))[
        text_ids[first_words]
    ]
    segment_columns = [
        lang_codes.take(labels[first_words]),
        words.starts[first_words] - text_offsets,
        words.ends[last_words] - text_offsets,
    ]
    segments = pa.StructArray.from_arrays(
        segment_columns, fields=list(SEGMENTS_TYPE.value_type)
    )
    segments = pa.ListArray.from_arrays(
        np.searchsorted(first_words, words.bounds).astype(np.int32), segments
    )
    is_confident = marginals[np.arange(len(labels)), labels] >= MIN_RECOGNISED_SHARE
    is_recognised = (
        is_confident & is_target[labels] & _in_alphabet(vocab, model.alphabet)[word_ids]
    )
    recognised_share = np.bincount(text_ids, is_recognised, len(texts)) / np.maximum(
        word_counts, 1
    )
    columns = [
        predicted,
        lang_shares.max(axis=0).clip(0, 1),
        word_counts,
        segments,
        recognised_share,
    ]
    return pa.StructArray.from_arrays(columns, fields=list(PREDICTION_TYPE))
