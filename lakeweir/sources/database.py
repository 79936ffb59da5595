"""Read snapshots directly from PostgreSQL. The JDBC driver jar must be on Spark's classpath."""

from pyspark.sql import DataFrame, SparkSession

from lakeweir.shop import SourceTable, ddl


def build_page_range_predicates(num_pages: int, num_partitions: int) -> list[str]:
    """Build predicates that partition a table by `ctid` page range, so each task scans only its own pages.

    The keys are text, so there is no numeric range to split. The last range is open-ended in case the table has grown.
    """
    starts = sorted({num_pages * i // num_partitions for i in range(num_partitions)})
    bounded_ranges = [
        f"ctid >= '({start},0)' AND ctid < '({end},0)'"
        for start, end in zip(starts, starts[1:])
    ]
    return [*bounded_ranges, f"ctid >= '({starts[-1]},0)'"]


def read_source_table(
    spark: SparkSession, url: str, table: SourceTable, num_partitions: int
) -> DataFrame:
    """Read a source table over JDBC using up to `num_partitions` parallel queries.

    The queries do not share a transaction, so a row modified during the read may be missed or duplicated.
    Replaying the change log corrects this, provided that it is consumed from a position before the read began.
    """
    size_query = f"SELECT pg_relation_size('{table.qualified_name}') / current_setting('block_size')::int AS pages"
    num_pages = (
        spark.read.format("jdbc")
        .options(url=url, query=size_query)
        .load()
        .first()
        .pages
    )
    options = {"customSchema": ddl(table.columns), "fetchsize": "10000"}
    return spark.read.jdbc(
        url,
        table.qualified_name,
        predicates=build_page_range_predicates(num_pages, num_partitions),
        properties=options,
    )
