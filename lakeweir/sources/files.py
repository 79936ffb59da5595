"""Read document folders and streaming checkpoint folders as DataFrames.

Spark's built-in file reader skips empty files and names that begin with `_` or `.`. This reader returns a row for
every file. Subfolder listing and file reads run in separate tasks, and contents are read only when a query needs them.
"""

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    lit,
    regexp_replace,
    substr,
    when,
    xxhash64,
)

from lakeweir.functions.text import decode_utf8
from lakeweir.functions.time import from_epoch_micros
from lakeweir.session import materialize
from lakeweir.sources.storage import Folder, resolve_arrow_file_system

BYTES_PER_TASK = 64 << 20

_FILE_INFO_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("is_file", pa.bool_()),
        ("size", pa.int64()),
        ("micros", pa.int64()),
    ]
)


def _to_file_info_batch(file_infos: Iterable[FileInfo]) -> pa.RecordBatch:
    rows = [
        (entry.path, entry.is_file, entry.size, (entry.mtime_ns or 0) // 1000)
        for entry in file_infos
    ]
    return pa.RecordBatch.from_struct_array(
        pa.array(rows, pa.struct(_FILE_INFO_SCHEMA))
    )


def _read_files(
    spark: SparkSession, folder: Folder, path_pattern: str = ""
) -> DataFrame:
    """Read the files whose path contains a match for the regular expression `path_pattern`."""
    fs, root = resolve_arrow_file_system(folder.location)

    def list_recursively(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield _to_file_info_batch(
                    fs.get_file_info(FileSelector(path, recursive=True))
                )

    def read_contents(paths: pa.Array) -> pa.Array:
        contents = []
        for path in paths.to_pylist():
            with fs.open_input_stream(path, compression=None) as file:
                contents.append(file.read())
        return pa.array(contents, pa.binary())

    if folder.is_file():
        top_level = [fs.get_file_info(root)]
        root = root.rpartition("/")[0]
    else:
        top_level = fs.get_file_info(FileSelector(root))
    entries = spark.createDataFrame(pa.table(_to_file_info_batch(top_level)))
    cores = spark.sparkContext.defaultParallelism
    nested = (
        entries.filter("NOT is_file")
        .repartition(cores, "path")
        .mapInArrow(list_recursively, entries.schema)
    )
    listing = materialize(
        entries.union(nested).filter(col("is_file") & col("path").rlike(path_pattern)),
        "listing",
    )
    num_tasks = max(
        cores, math.ceil((listing.agg(F.sum("size")).first()[0] or 0) / BYTES_PER_TASK)
    )
    return listing.repartition(num_tasks, "path").select(
        substr("path", lit(len(root) + 2)).alias("file_path"),
        from_epoch_micros(col("micros")).alias("modified_at"),
        arrow_udf(read_contents, "binary")("path").alias("file_bytes"),
    )


def read_document_folder(spark: SparkSession, location: str) -> DataFrame:
    """Read all files under a folder with the `doc_files` schema. Each version of a file gets a new id."""
    files = _read_files(spark, Folder(spark, location))
    return files.select(xxhash64("file_path", "modified_at").alias("file_id"), "*")


def read_checkpoint_folder(spark: SparkSession, location: str) -> DataFrame:
    """Read one checkpoint, or a folder of checkpoints, with the `checkpoint_files` schema.

    A run is named after the folder that contains its `offsets` and `commits`. A file source tracks a file batch
    number rather than topic offsets; that number is reported as the offset of a single-partition topic `files`.
    """
    folder = Folder(spark, location)
    path = col("file_path")
    run_prefix = when(
        path.rlike(r"\A((offsets|commits)/[^/]+|metadata)\z"),
        folder.location.rpartition("/")[2],
    )
    text = regexp_replace(
        decode_utf8(col("file_bytes")), r'\{"logOffset":(\d+)\}', '{"files":{"0":$1}}'
    )
    # The path pattern avoids reading state store files, which can be large.
    return _read_files(spark, folder, r"([0-9]|/metadata)\z").select(
        concat_ws("/", lit("checkpoint"), run_prefix, path).alias("file_path"),
        "modified_at",
        text.alias("file_text"),
    )
