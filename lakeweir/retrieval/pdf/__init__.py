"""Extract text from PDF files using DataFrame operations on their objects.

Each file is parsed into one row per object (`objects`). Joins on object numbers then traverse the page tree and
resolve each page's content and fonts (`structure`, `fonts`), and a window over a page's operations tracks the current
font and line (`content`). Images are dropped during the scan, and the pages of a large file are spread across tasks.

Supported files have a cross-reference table, raw or deflated streams, and fonts with a ToUnicode map or WinAnsi
encoding. Unsupported and corrupt files are reported as unreadable with a reason; there is no best-effort parsing.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, coalesce, col, first, row_number, when

from lakeweir.retrieval.pdf.content import extract_page_texts
from lakeweir.retrieval.pdf.fonts import resolve_page_fonts
from lakeweir.retrieval.pdf.objects import TRAILER_OBJECT_NUMBER, parse_pdf_objects
from lakeweir.retrieval.pdf.structure import concat_page_streams, walk_page_trees
from lakeweir.session import materialize


def read_pdf_pages(files: DataFrame) -> DataFrame:
    """Return `file_id`, `page_no`, `file_path`, `page_text` and `problem` for each page.

    A file with an error yields a single row with no text.
    """
    objects = materialize(parse_pdf_objects(files), "pdf-objects")
    trailers = objects.filter(col("number") == TRAILER_OBJECT_NUMBER)
    pages, tree_errors = walk_page_trees(trailers.filter("problem IS NULL"), objects)
    page_texts = extract_page_texts(
        concat_page_streams(pages, objects), resolve_page_fonts(pages, objects)
    )

    file_window = Window.partitionBy("file_id").orderBy(asc_nulls_last("problem"))
    ranked = page_texts.unionByName(tree_errors, allowMissingColumns=True).withColumns(
        {
            "problem": first("problem").over(file_window),
            "rank": row_number().over(file_window),
        }
    )
    results = ranked.filter("problem IS NULL OR rank = 1").withColumnRenamed(
        "problem", "page_problem"
    )
    joined = trailers.join(results, "file_id", "left").withColumn(
        "problem", coalesce("problem", "page_problem")
    )
    is_readable = col("problem").isNull()
    page_no, page_text = (
        when(is_readable, col(name)).alias(name) for name in ("page_no", "page_text")
    )
    return joined.select("file_id", page_no, "file_path", page_text, "problem")
