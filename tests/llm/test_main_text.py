"""Tests for article extraction, using synthetic pages that are not in the training data."""

import html
import itertools
import re

import numpy as np
import pytest

from lakeweir.llm import queries
from lakeweir.llm.layouts import NAMED, SEMANTIC, STYLES, generate_synthetic_pages
from lakeweir.llm.main_text import extract_main_text, fit_content_model, label_by_markup
from lakeweir.llm.trees import sum_product
from lakeweir.sources.datasets import read_dataset
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import read_rows, collect_tuples

FIRST = generate_text(50, 1)
SECOND = generate_text(70, 2)
CHATTER = generate_text(300, 3)
MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>About us</a><li><a href=/c>Contact</a></ul>"
ARTICLE = f"<h1>The headline</h1><p>{FIRST}<p>Yes.<p>{SECOND}</p>"
REPLIES = f"<article><p>{CHATTER}</p></article>" * 30
EXPECTED_TEXT = f"The headline\n{FIRST}\nYes.\n{SECOND}"

LAYOUTS = [
    f"<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{ARTICLE}</article></main><footer>{FIRST}</footer>",
    f"<div id=cookieNotice>{SECOND}</div><div class=menu>{MENU}</div><div class='post-body'>{ARTICLE}</div>",
    f"<article>{ARTICLE}<section id=comments><h2>Replies</h2>{REPLIES}</section></article>",
    f"<main>{ARTICLE}<div class='comment-content'><p>{CHATTER}</p></div><form><p>Join us</p><input></form></main>",
    f"<body class=has-sidebar><div class=with-sidebar><div id=content>{ARTICLE}</div><aside><p>{CHATTER}</aside></div>",
    f"<div>{MENU}</div><div class=x7f>{ARTICLE}</div><div>{MENU}</div>",
    f"<table><tr><td>{MENU}<td>{ARTICLE}</table><div class=footer>© Somebody</div>",
    f"<article><header><h1>The headline</h1></header><p>{FIRST}</p><div class=advert>{CHATTER}</div><p>Yes.<p>{SECOND}",
    f"<form id=page><div role=navigation>{MENU}</div><div role=main>{ARTICLE}</div></form>",
    f"<nav>{MENU}</nav>{ARTICLE}<footer><p>{CHATTER}</p></footer>",
    f"<nav>{MENU}</nav><article>{ARTICLE}</artic",
    ARTICLE,
]


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_content_model(label_by_markup(read_dataset(spark, data_dir, "pages")))


def extract_texts(spark, model, pages):
    pages_df = make_documents_df(
        spark,
        [(page_id, None, page) for page_id, page in enumerate(pages)],
        ("page_id", "url", "html"),
    )
    return [
        text
        for _, text in sorted(
            collect_tuples(extract_main_text(pages_df, model), "page_id", "text")
        )
    ]


def test_sum_product_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    scores = rng.normal(size=(7, 3)) * 3
    pair_scores = rng.normal(size=(3, 3))
    children = np.flatnonzero(depths)
    states = np.array(list(itertools.product(range(3), repeat=7)))
    edges = states[:, parents[children]], states[:, children]
    weights = np.exp(
        scores[range(7), states].sum(axis=1) + pair_scores[edges].sum(axis=1)
    )
    probabilities = weights / weights.sum()
    pair_counts = np.zeros((3, 3))
    np.add.at(pair_counts, edges, probabilities[:, None])
    expected = (
        np.tensordot(probabilities, np.eye(3)[states], 1),
        pair_counts,
        np.log(weights.sum()),
    )
    assert all(
        map(np.allclose, sum_product(scores, pair_scores, parents, depths), expected)
    )


def test_extracts_article_from_unseen_layouts(spark, model):
    assert [
        index
        for index, text in enumerate(extract_texts(spark, model, LAYOUTS))
        if text != EXPECTED_TEXT
    ] == []


def test_exact_match_rate_on_held_out_pages_with_landmarks(spark, model):
    pages = zip(generate_synthetic_pages(200, seed=1), itertools.cycle(STYLES))
    landmark_pages = [page for page, style in pages if style in (SEMANTIC, NAMED)]
    texts = extract_texts(spark, model, [page for page, _ in landmark_pages])
    assert (
        np.mean(
            [text == expected for text, (_, expected) in zip(texts, landmark_pages)]
        )
        >= 0.95
    )


def test_handles_markup_html_entities_and_whitespace(spark, model):
    page = """<title>No</title><article><h1> Fish &amp;\n chips&#33; </h1><script>"</p>no"</script><style>p{}</style>
        <p>Un<b>bro<i>ken</b> word<br>and&nbsp;more<!-- no --> <span hidden>no</span><p style='display: none'>no
        <p><a href=x>A whole link</a><ul><li>One<li>1 &lt; 2 < 3</ul><![odd]>
        <table><tr><td>a<td>b</table>Tail &eacute"""
    expected = [
        "Fish & chips!",
        "Unbroken word and more",
        "A whole link",
        "One",
        "1 < 2 < 3",
        "a",
        "b",
        "Tail é",
    ]
    assert extract_texts(spark, model, [page]) == ["\n".join(expected)]


def test_handles_edge_case_pages(spark, cluster_like, model):
    long_page = "<article>" + f"<p>{FIRST}" * 8000
    nested_page = "<article>" + "<div>" * 3000 + FIRST
    pages = [
        None,
        "",
        "</div><",
        f"<nav>{MENU}</nav><footer>{FIRST}</footer>",
        FIRST,
        long_page,
        nested_page,
    ]
    assert extract_texts(spark, model, pages) == [
        "",
        "",
        "",
        "",
        FIRST,
        "\n".join([FIRST] * 8000),
        FIRST,
    ]
    duplicates_df = make_documents_df(
        spark, [(None, "u", ARTICLE)] * 2, ("page_id", "url", "html")
    )
    assert (
        collect_tuples(extract_main_text(duplicates_df, model))
        == [(None, "u", EXPECTED_TEXT)] * 2
    )
    assert (
        extract_texts(spark, model, []) == []
        and label_by_markup(duplicates_df.limit(0)).isEmpty()
    )


def test_learns_site_specific_markup_from_labelled_pages(spark):
    def make_labelled_page(seed):
        return (
            f"<div class=rumor><p>{generate_text(90, seed)}</div><div class=fact><p>{generate_text(9, -seed)}</div>",
            generate_text(9, -seed),
        )

    labelled_df = spark.createDataFrame(
        [*map(make_labelled_page, range(1, 30)), (None, "x"), ("x", None)],
        "html string, text string",
    )
    assert extract_texts(
        spark, fit_content_model(labelled_df, starters=0), [make_labelled_page(99)[0]]
    ) == [make_labelled_page(99)[1]]


def test_extracts_every_article_in_crawl_dataset(spark, data_dir):
    def extract_expected_text(page):
        article_html = re.sub(
            "<[^>]*$", "", page.partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("</?(?:p|h1)>", article_html)
        )
        return "\n".join(" ".join(words) for words in blocks if words)

    expected = {
        row["page_id"]: extract_expected_text(row["html"])
        for row in read_rows(data_dir, "pages")
    }
    actual = collect_tuples(
        queries.page_articles(spark, data_dir), "page_id", "text", "n_chars"
    )
    assert actual == sorted(
        ((page_id, text, len(text)) for page_id, text in expected.items()), key=repr
    )
