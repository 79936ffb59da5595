"""Main text extraction from web pages, using a conditional random field over the DOM tree.

Each node is classified as a frame (an ancestor of the article), content, or boilerplate. Node features give the unary
potentials, and pairwise potentials link parents to children. Sum-product computes each text node's marginal probability
of being content, and the nodes above a threshold form the article. The output has one block per line in document order,
with character references decoded and whitespace (including line breaks) collapsed to single spaces.

The model is fitted on a sample of at most `max_pages` labelled pages. Extraction processes each page in full and needs
no shuffle. A null or empty page produces empty text. Rows are independent, so duplicates and null ids need no special
handling. Labelled rows with null HTML or text are ignored. A text node exactly at the threshold is excluded.
"""

import itertools
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakeweir.llm.arrays import sizes_to_offsets, offsets_to_segment_ids
from lakeweir.llm.documents import hash_fraction, repartition_if_small, sliced_text_udf
from lakeweir.llm.dom import Node, node_features, parse_page
from lakeweir.llm.layouts import generate_synthetic_pages
from lakeweir.llm.optimize import minimize
from lakeweir.llm.scratch import stored
from lakeweir.llm.trees import TreePosterior, sum_product

FRAME, CONTENT, BOILERPLATE = STATES = range(3)

MAX_PAGES = 200
SYNTHETIC_PAGE_COUNT = 360

# Only the most frequent features get weights, which limits the model to a few megabytes.
MAX_FEATURES = 20_000


@dataclass(frozen=True)
class ContentModel:
    """Fitted CRF parameters. `weights` has one column per feature, with column 0 reserved for unknown features."""

    features: dict[tuple, int]
    weights: np.ndarray
    pair_scores: np.ndarray


class _Forest:
    """A batch of DOM trees flattened into arrays."""

    def __init__(self, pages: list[list[Node]], features: dict[tuple, int]):
        sizes = [len(page) for page in pages]
        root_offsets = np.repeat(sizes_to_offsets(sizes)[:-1], sizes)
        self.parents = root_offsets + np.array(
            [node.parent for page in pages for node in page]
        )
        self.depths = np.array([node.depth for page in pages for node in page])
        feature_ids, feature_counts = [], []
        for page_features in map(node_features, pages):
            feature_ids += map(
                features.get,
                itertools.chain.from_iterable(page_features),
                itertools.repeat(0),
            )
            feature_counts += map(len, page_features)
        self.features = np.array(feature_ids)
        self.feature_nodes = offsets_to_segment_ids(sizes_to_offsets(feature_counts))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.bincount(self.feature_nodes, row[self.features]) for row in weights]
        )

    def posterior(self, weights: np.ndarray, pair_scores: np.ndarray) -> TreePosterior:
        return sum_product(self.scores(weights), pair_scores, self.parents, self.depths)


def fit_content_model(
    labelled: DataFrame | None = None,
    max_pages: int = MAX_PAGES,
    starters: int = SYNTHETIC_PAGE_COUNT,
) -> ContentModel:
    """Fit the model on `starters` synthetic pages plus a sample of `labelled` pages (`html` and expected `text`)."""
    examples = generate_synthetic_pages(starters)
    if labelled is not None:
        examples += sorted(
            _sample_pages(labelled.select("html", "text").dropna(), max_pages).collect()
        )
    if not examples:
        raise ValueError("There are no pages to learn from")
    pages = [parse_page(html) for html, _ in examples]
    counts = Counter(
        feature
        for page in pages
        for feature_list in node_features(page)
        for feature in feature_list
    )
    features = {
        feature: index
        for index, (feature, _) in enumerate(counts.most_common(MAX_FEATURES), 1)
    }

    forest = _Forest(pages, features)
    num_states = len(STATES)
    states = np.concatenate(
        [_ground_truth_states(page, text) for page, (_, text) in zip(pages, examples)]
    )
    one_hot = np.eye(num_states)[states]
    children = np.flatnonzero(forest.depths)

    def sum_by_feature(state_probs: np.ndarray) -> np.ndarray:
        by_state = state_probs[forest.feature_nodes].T
        return np.array(
            [np.bincount(forest.features, row, len(features) + 1) for row in by_state]
        )

    observed = np.hstack(
        [
            one_hot[forest.parents[children]].T @ one_hot[children],
            sum_by_feature(one_hot),
        ]
    ).ravel()

    def negative_log_likelihood(params: np.ndarray) -> tuple[float, np.ndarray]:
        pair_scores, weights = np.hsplit(params.reshape(num_states, -1), [num_states])
        posterior = forest.posterior(weights, pair_scores)
        expected = np.hstack(
            [posterior.expected_pairs, sum_by_feature(posterior.marginals)]
        ).ravel()
        return posterior.log_partition - (params * observed).sum(), expected - observed

    fitted_params = minimize(
        negative_log_likelihood, len(observed), ridge=1.0, tolerance=2e-3
    )
    pair_scores, weights = np.hsplit(
        fitted_params.reshape(num_states, -1), [num_states]
    )
    return ContentModel(features, weights, pair_scores)


def label_by_markup(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Sample pages and label those with exactly one `<article>` element, returning `html` and the article `text`."""

    def extract_article_text(html: bytes) -> str | None:
        nodes = parse_page(html.decode(errors="replace"))
        article_indices = {
            index
            for index, node in enumerate(nodes)
            if node.tag == "article" and not node.text
        }
        if len(article_indices) != 1:
            return None
        for index, node in enumerate(nodes):
            if node.parent in article_indices and not node.in_surroundings:
                article_indices.add(index)
        return (
            "\n".join(
                nodes[index].text
                for index in sorted(article_indices)
                if nodes[index].text
            )
            or None
        )

    label_udf = sliced_text_udf(
        lambda htmls: pa.array(
            map(extract_article_text, htmls.to_pylist()), pa.string()
        ),
        pa.string(),
    )
    sample = _sample_pages(pages.select("html"), max_pages).dropna()
    return stored(
        sample.withColumn("text", label_udf(col("html").cast("binary"))),
        "labelled-pages",
    ).dropna()


def extract_main_text(
    pages: DataFrame, model: ContentModel, threshold: float = 0.5
) -> DataFrame:
    """Extract the article from each page's `html`, returning `page_id`, `url` and `text`."""

    def extract_batch(htmls: pa.Array) -> pa.Array:
        trees = [
            parse_page(html and html.decode(errors="replace"))
            for html in htmls.to_pylist()
        ]
        marginals = (
            _Forest(trees, model.features)
            .posterior(model.weights, model.pair_scores)
            .marginals
        )
        content_mask = iter((marginals[:, CONTENT] > threshold).tolist())
        blocks = (
            [
                node.text
                for node, is_content in zip(tree, content_mask)
                if is_content and node.text
            ]
            for tree in trees
        )
        return pa.array(map("\n".join, blocks), pa.string())

    text = sliced_text_udf(extract_batch, pa.string())(col("html").cast("binary"))
    partitioned_pages = repartition_if_small(
        pages.select("page_id", "url", "html"), "page_id"
    )
    return partitioned_pages.select("page_id", "url", text.alias("text"))


def _sample_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    """Sample up to `max_pages` distinct rows by HTML hash. A pre-filter limits the shuffle to about twice that many."""
    candidates = pages.filter(
        hash_fraction("html") * pages.count() < 2 * max_pages
    ).distinct()
    return candidates.orderBy(hash_fraction("html"), *pages.columns).limit(max_pages)


def _ground_truth_states(nodes: list[Node], text: str) -> np.ndarray:
    """Label each node. Content covers the paths from the nodes matching `text` to their lowest common ancestor."""
    unmatched_lines = Counter(" ".join(line.split()) for line in text.split("\n"))
    match_counts = [0] * len(nodes)
    # If the same text also appears in a menu, prefer the occurrence inside the article.
    for index, node in sorted(
        enumerate(nodes),
        key=lambda entry: (entry[1].in_surroundings, not entry[1].in_article),
    ):
        if node.text and unmatched_lines[node.text] > 0:
            unmatched_lines[node.text] -= 1
            match_counts[index] = 1
    for index in range(len(nodes) - 1, 0, -1):
        match_counts[nodes[index].parent] += match_counts[index]
    states = np.where(match_counts, CONTENT, BOILERPLATE)
    if match_counts[0]:
        states[np.flatnonzero(np.equal(match_counts, match_counts[0]))[:-1]] = FRAME
    return states
