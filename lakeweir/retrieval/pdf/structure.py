"""Extract pages and their content streams from PDF files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    when,
)

from lakeweir.operators.joins import union_all
from lakeweir.retrieval.pdf.objects import (
    resolve_object,
    extract_reference,
    extract_references,
)
from lakeweir.session import materialize

PAGE_KEY = ["file_id", "page_no"]


def walk_page_trees(
    trailers: DataFrame, objects: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Traverse all page trees breadth-first, with one join per level.

    Returns the pages, with their `contents` and own or inherited `resources`, and the files with an invalid tree,
    with their `problem`. To rule out cycles, each node must reference its parent and appear once among its children.
    """
    catalogs = resolve_object(
        trailers.select("file_id", "entries", "problem"),
        extract_reference("entries", "Root"),
        objects,
    )
    children = catalogs.select(
        "file_id",
        "problem",
        extract_reference("entries", "Pages").alias("child"),
        lit(None).cast("bigint").alias("parent"),
        array().cast("array<int>").alias("path"),
        lit("").alias("resources"),
    )
    leaves_by_level = []
    while True:
        nodes = materialize(_visit_child_nodes(children, objects), "pdf-page-tree")
        leaves_by_level.append(nodes.filter("NOT is_branch"))
        branches = nodes.filter("is_branch")
        if branches.isEmpty():
            break
        exploded = branches.select("*", posexplode("kids").alias("place", "child"))
        path = array_append("path", col("place")).alias("path")
        children = exploded.select(
            "file_id",
            "problem",
            "child",
            col("number").alias("parent"),
            path,
            "resources",
        )

    leaves = union_all(leaves_by_level)
    page_no = row_number().over(Window.partitionBy("file_id").orderBy("path")) - 1
    pages = leaves.filter("problem IS NULL").withColumn("page_no", page_no)
    invalid = leaves.filter("problem IS NOT NULL")
    return pages.select(*PAGE_KEY, "contents", "resources", "problem"), invalid.select(
        "file_id", "problem"
    )


def concat_page_streams(pages: DataFrame, objects: DataFrame) -> DataFrame:
    """Concatenate each page's streams in order into `content`, reporting any error in `problem`."""
    exploded = pages.select(
        *PAGE_KEY, "problem", posexplode_outer("contents").alias("place", "part")
    )
    content_objects = resolve_object(exploded, col("part"), objects)
    stream_error = when(
        ~col("entries").contains("/Length"), "the content of a page is not a stream"
    )
    streams = sort_array(collect_list(struct("place", "stream")))["stream"]
    return content_objects.groupBy(*PAGE_KEY).agg(
        array_join(streams, "\n").alias("content"),
        F.min(coalesce("problem", stream_error)).alias("problem"),
    )


def _visit_child_nodes(children: DataFrame, objects: DataFrame) -> DataFrame:
    entries = col("entries")
    kids = extract_references("entries", "Kids")
    is_branch = entries.rlike(r"/Kids\s*\[")
    is_page = entries.rlike(r"/Type\s*/Page\b")
    has_valid_links = extract_reference(entries, "Parent").eqNullSafe(col("parent")) & (
        array_distinct(kids) == kids
    )
    tree_error = when(has_valid_links & (is_branch | is_page), None).otherwise(
        "the page tree is malformed"
    )
    error = coalesce("problem", tree_error)
    return resolve_object(children, col("child"), objects).select(
        "file_id",
        "number",
        "path",
        kids.alias("kids"),
        extract_references(entries, "Contents").alias("contents"),
        when(entries.contains("/Resources"), entries)
        .otherwise(col("resources"))
        .alias("resources"),
        (is_branch & error.isNull()).alias("is_branch"),
        error.alias("problem"),
    )
