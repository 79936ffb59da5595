"""Test PDF text extraction on synthetic files with known text, and on datasets against a slow reference parser."""

import pytest

from lakeweir.plans import retrieval
from lakeweir.retrieval.pages import load_pages, pdf_page_extractor
from tests.pdf_files import (
    assemble_pdf,
    make_pdf,
    build_page_objects,
    reference_page_texts,
    stream,
)
from tests.support import (
    CLUSTER_LIKE_CONF,
    make_dataset_df,
    read_rows,
    collect_rows,
    session_settings,
    collect_tuples,
)

ESCAPES = rb"BT (a \(b\) \\ \351) Tj T* [(ker) -20 (ned) -300 (word)] TJ 0 -9 Td <4869> Tj (next (line)) ' ET"
ESCAPED_PAGES = ["a (b) \\ é\nkerned word\nHi\nnext (line)", "", "last"]
PDF_SYNTAX_BYTES = b"endstream\nendobj\n4 0 obj\n<</Length 0>>\nstream\n%%EOF"
ONE_PAGE = build_page_objects(b"BT (text) Tj ET", deflate=True)
COMPOSITE_PAGE = build_page_objects(b"BT /F2 8 Tf <0100> Tj ET")

VALID_PDFS = {
    "escapes": (make_pdf(ESCAPES, b"", b"BT (last) Tj ET"), ESCAPED_PAGES),
    "deflated": (
        make_pdf(ESCAPES, b"", b"BT (last) Tj ET", deflate=True),
        ESCAPED_PAGES,
    ),
    "padded and moved sideways": (
        make_pdf(b"BT 9 9 Td (hel) Tj 20 0 Td (lo /Encrypt) Tj ET") + b"\0\n" * 2000,
        ["hello /Encrypt"],
    ),
    "text like syntax": (
        make_pdf(b"BT (%s) Tj ET" % PDF_SYNTAX_BYTES),
        [PDF_SYNTAX_BYTES.decode()],
    ),
    "tagged": (
        make_pdf(b"/P <</Lang (en-US)>> BDC BT % (note) Tj\n(hello) Tj ET EMC"),
        ["hello"],
    ),
    "windows characters": (
        make_pdf(b"BT (\x80\xa0\x93\\\n\\t) Tj <41 4> Tj ET"),
        ["€\xa0“\tA@"],
    ),
    "heights": (
        make_pdf(
            b'BT 0 .1 Td 0 .2 Td (a) Tj ET BT 1 0 0 1 9 0.3 Tm (b) Tj 0 -9 TD () Tj 1 -300 (c) " ET'
        ),
        ["ab\n\nc"],
    ),
    "fonts in turn": (
        make_pdf(
            b"BT /F2 8 Tf [<00010100> 9 <01190003 0002>] TJ /F1 8 Tf (!) Tj /F2 8 Tf <02000201> ' ET"
        ),
        ["flaz 🌿!\néOK"],
    ),
    "codes without a character": (
        make_pdf(b"BT /F2 8 Tf <010000047777> Tj ET"),
        ["a��"],
    ),
    "nested tree": (
        assemble_pdf(
            ONE_PAGE
            | {
                2: b"<< /Type /Pages /Kids [ 5 0 R 3 0 R ] /Resources 10 0 R >>",
                5: b"<</Type/Pages/Parent 2 0 R/Kids[7 0 R 6 0 R]>>",
                6: b"<</Type/Page/Parent 5 0 R>>",
                7: b"<</Type/Page/Parent 5 0 R/Contents[9 0 R 8 0 R]>>",
                8: stream(b"(two) ' ET"),
                9: stream(b"BT /F1 8 Tf (one) Tj", deflate=True),
                10: b"<</Font 11 0 R>>",
                11: b"<</F1 90 0 R>>",
            }
        ),
        ["one\ntwo", "", "text"],
    ),
    "revised": (
        assemble_pdf(
            {4: stream(b"BT /F1 8 Tf (new) Tj ET")}, earlier=assemble_pdf(ONE_PAGE)
        ),
        ["new"],
    ),
    "unused font is missing": (assemble_pdf(ONE_PAGE | {91: None}), ["text"]),
    "long line": (make_pdf(b"BT (%s) Tj ET" % (rb"a\( " * 50_000)), ["a( " * 50_000]),
    "no pages": (make_pdf(), [None]),
}

# These files are intentionally malformed or use unsupported features.
REJECTED_PDFS = {
    "empty": (b"", "not a PDF"),
    "cut short": (assemble_pdf(ONE_PAGE)[:-30], "cut short"),
    "broken stream": (
        assemble_pdf(ONE_PAGE).replace(b"stream\nx", b"stream\ny"),
        "does not decode",
    ),
    "other filter": (
        assemble_pdf(ONE_PAGE | {4: stream(b"00", entries=b"/Filter/LZWDecode")}),
        "does not decode",
    ),
    "cycle": (assemble_pdf(ONE_PAGE).replace(b"Kids[3", b"Kids[2"), "page tree"),
    "page listed twice": (
        assemble_pdf(ONE_PAGE | {2: b"<</Type/Pages/Kids[3 0 R 3 0 R]>>"}),
        "page tree",
    ),
    "no page tree": (assemble_pdf(ONE_PAGE | {1: b"<</Type/Catalog>>"}), "page tree"),
    "encrypted": (
        assemble_pdf(ONE_PAGE).replace(b"/Root", b"/Encrypt 9 0 R/Root"),
        "encrypted",
    ),
    "no cross-references": (
        assemble_pdf(ONE_PAGE).replace(b"00000 n", b"00000 f"),
        "cross-reference",
    ),
    "missing page": (assemble_pdf(ONE_PAGE | {3: None}), "missing"),
    "missing content": (assemble_pdf(ONE_PAGE | {4: None}), "missing"),
    "missing font": (assemble_pdf(ONE_PAGE | {90: None}), "known font"),
    "missing character map": (
        assemble_pdf(COMPOSITE_PAGE | {92: None}),
        "character map",
    ),
    "other encoding": (
        assemble_pdf(ONE_PAGE | {90: b"<</Type/Font/Encoding/MacRomanEncoding>>"}),
        "encoding",
    ),
    "restored font": (make_pdf(b"q /F2 8 Tf Q BT (text) Tj ET"), "known font"),
    "form on a later page": (make_pdf(b"BT (sound) Tj ET", b"/Form Do"), "operator Do"),
    "unclosed string": (make_pdf(b"BT (text Tj ET"), "operator ("),
}


@pytest.fixture(scope="module")
def pages(spark):
    """Return a lookup of page rows by synthetic file name, from one run with every input file duplicated."""
    cases = enumerate((VALID_PDFS | REJECTED_PDFS).items())
    files = [
        {"file_id": file_id, "file_path": name, "file_bytes": data}
        for file_id, (name, (data, _)) in cases
    ]
    with session_settings(spark, CLUSTER_LIKE_CONF):
        rows = collect_rows(
            load_pages(
                make_dataset_df(spark, "doc_files", files * 2), pdf_page_extractor
            ).orderBy("page_no")
        )
    return lambda name: [row for row in rows if row["file_path"] == name]


@pytest.mark.parametrize("name", VALID_PDFS)
def test_valid_pdf_yields_pages_in_reading_order(pages, name):
    expected = [
        (page_no, text, None) for page_no, text in enumerate(VALID_PDFS[name][1])
    ]
    assert [
        (row["page_no"], row["page_text"], row["problem"]) for row in pages(name)
    ] == expected


@pytest.mark.parametrize("name", REJECTED_PDFS)
def test_malformed_or_unsupported_pdf_yields_one_error_row(pages, name):
    (row,) = pages(name)
    assert (row["page_no"], row["page_text"], row["readable"]) == (0, None, False)
    assert REJECTED_PDFS[name][1] in row["problem"]


def test_deleted_file_yields_no_pages(spark):
    assert load_pages(
        make_dataset_df(spark, "doc_files", [{"file_id": 1, "file_path": "removed"}]),
        pdf_page_extractor,
    ).isEmpty()


@pytest.mark.parametrize(
    ("query", "dataset", "prefix"),
    [
        (retrieval.extract_pdf_pages, "doc_files", b"%PDF-"),
        (retrieval.extract_uploaded_pdf_pages, "pdf_files", b""),
    ],
)
def test_extracted_pages_match_reference_parser(
    spark, large_dir, query, dataset, prefix
):
    expected = [
        (file["file_id"], page_no, text, text is not None)
        for file in read_rows(large_dir, dataset)
        if file["file_bytes"] is not None and file["file_bytes"].startswith(prefix)
        for page_no, text in enumerate(
            reference_page_texts(file["file_bytes"]) or [None]
        )
    ]
    assert sum("ã" in (text or "") for _, _, text, _ in expected) > len(expected) / 3
    actual = collect_tuples(
        query(spark, large_dir), "file_id", "page_no", "page_text", "readable"
    )
    assert actual == sorted(expected, key=repr)
