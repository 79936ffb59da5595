"""Extract text from document files, one row per page."""

from collections.abc import Callable
from dataclasses import dataclass
from io import BytesIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    is_valid_utf8,
    lit,
    posexplode_outer,
    split,
    startswith,
    struct,
    when,
    zeroifnull,
)

from lakeweir.retrieval.pdf import read_pdf_pages

_EXTRACTION_RESULT_TYPE = pa.struct(
    [("pages", pa.list_(pa.string())), ("problem", pa.string())]
)


@dataclass(frozen=True)
class PageExtractor:
    """An extractor whose `read` maps files to rows of `file_id`, `page_no`, `file_path`, `page_text` and `problem`.

    An unreadable file yields one row with the error in `problem`. An index identifies its extractor by `name`.
    """

    name: str
    read: Callable[[DataFrame], DataFrame]


def make_column_extractor(
    name: str, extract: Callable[[Column], Column]
) -> PageExtractor:
    """Build an extractor from a column expression.

    `extract` maps file bytes to a struct of `pages` (null if unreadable) and `problem`.
    """

    def read(files: DataFrame) -> DataFrame:
        extracted = files.withColumn("extracted", extract(col("file_bytes")))
        pages = posexplode_outer("extracted.pages").alias("page_no", "page_text")
        return extracted.select("file_id", "file_path", "extracted.problem", pages)

    return PageExtractor(name, read)


def make_python_extractor(
    name: str, read_pages: Callable[[bytes], list[str]]
) -> PageExtractor:
    """Build an extractor from a per-file function. Exceptions other than ImportError mark the file as unreadable."""

    def extract(data: bytes) -> dict:
        try:
            return {"pages": read_pages(data)}
        except ImportError:
            raise
        except Exception as error:
            return {"problem": f"{type(error).__name__}: {error}"}

    def extract_batch(files: pa.Array) -> pa.Array:
        return pa.array(
            [extract(file.as_py()) if file.is_valid else {} for file in files],
            _EXTRACTION_RESULT_TYPE,
        )

    return make_column_extractor(
        name,
        lambda data: arrow_udf(extract_batch, "pages array<string>, problem string")(
            data
        ),
    )


def is_pdf(data: Column) -> Column:
    return startswith(data, lit(b"%PDF-"))


def make_text_or_pdf_extractor(pdf_extractor: PageExtractor) -> PageExtractor:
    """Build an extractor that detects text or PDF files by content. Only PDFs are passed to `pdf_extractor`."""

    def read(files: DataFrame) -> DataFrame:
        has_pdf_header = is_pdf(col("file_bytes"))
        text_pages = text_page_extractor.read(files.filter(~has_pdf_header))
        pdf_files = files.filter(has_pdf_header)
        return (
            text_pages
            if pdf_files.isEmpty()
            else text_pages.unionByName(pdf_extractor.read(pdf_files))
        )

    return PageExtractor(f"{text_page_extractor.name} or {pdf_extractor.name}", read)


def _split_text(data: Column) -> Column:
    """Decode UTF-8 text and split it into pages on form feeds."""
    text = data.cast("string")
    is_utf8 = is_valid_utf8(text)
    return struct(
        when(is_utf8, split(text, "\f")).alias("pages"),
        when(~is_utf8, "not UTF-8").alias("problem"),
    )


def _read_with_pypdf(data: bytes) -> list[str]:
    """Extract the text of each page with `pypdf`, which must be installed on the executors."""
    from pypdf import PdfReader

    return [page.extract_text() for page in PdfReader(BytesIO(data)).pages]


text_page_extractor = make_column_extractor("text", _split_text)
pdf_page_extractor = PageExtractor("pdf", read_pdf_pages)
pypdf_page_extractor = make_python_extractor("pypdf", _read_with_pypdf)
text_or_pdf_page_extractor = make_text_or_pdf_extractor(pdf_page_extractor)


def load_pages(
    files: DataFrame, extractor: PageExtractor = text_page_extractor
) -> DataFrame:
    """Return `file_id`, `page_no`, `file_path`, `page_text`, `readable` and `problem` for each page.

    An unreadable file yields a single row.
    """
    return extractor.read(files.filter(col("file_bytes").isNotNull())).select(
        "file_id",
        zeroifnull("page_no").alias("page_no"),
        "file_path",
        "page_text",
        col("problem").isNull().alias("readable"),
        "problem",
    )
