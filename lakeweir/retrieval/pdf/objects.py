"""Parse PDF files into objects and resolve the indirect references between them.

Bytes are decoded as Latin-1 (one character per byte) so that Spark's regex functions can be applied to them.
"""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    char_length,
    coalesce,
    col,
    decode,
    encode,
    get,
    inline,
    lit,
    max_by,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    reverse,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from lakeweir.functions.batches import sliced_arrow_udf

LATIN_1 = "ISO-8859-1"

# Never a valid object number, so it can identify the trailer row, which holds file-level information.
TRAILER_OBJECT_NUMBER = 0

REFERENCE = r"(?<!\d)(\d{1,10})\s+\d+\s+R\b"
_HEADER = r"\A\s*([1-9]\d{0,9})\s+\d+\s+obj\b"
_CROSS_REFERENCE = r"[\r\n](\d{10}) \d{5} n"


def parse_pdf_objects(files: DataFrame) -> DataFrame:
    """`file_id`, `number`, the dictionary `entries`, the decoded `stream`, and the `problem` if it does not decode.

    Of an object that was revised, the last version counts. The `TRAILER` row has the `file_path`, and any `problem`
    of the file as a whole.
    """
    source = decode("file_bytes", LATIN_1)
    indexed = files.select("file_id", "file_path", "file_bytes", source.alias("source"))
    indexed = indexed.withColumns(
        {"starts": _parse_object_offsets(), "trailer": _extract_trailers()}
    )
    trailer = struct(lit(-1).alias("start"), encode("trailer", LATIN_1).alias("data"))
    raw_objects = indexed.withColumn("file_problem", _detect_file_error()).select(
        "file_id", "file_path", "file_problem", inline(array_append(_pieces(), trailer))
    )
    is_trailer = col("start") < 0
    text = decode("data", LATIN_1)
    parsed = raw_objects.filter(is_trailer | col("file_problem").isNull()).withColumns(
        {
            "number": when(is_trailer, TRAILER_OBJECT_NUMBER).otherwise(
                regexp_extract(text, _HEADER, 1).try_cast("bigint")
            ),
            "entries": regexp_extract(
                text,
                r"(?s)\A(?:\s*\d+\s+\d+\s+obj)?(.*?)(?:\bstream\r?\n|\bendobj|\z)",
                1,
            ),
            "data": regexp_extract(text, r"(?s)\A(?>.*?\bstream\r?\n)(.*)endstream", 1),
        }
    )
    decoded = parsed.withColumn("stream", _decode_stream())
    decode_error = when(col("stream").isNull(), "a stream does not decode")
    version = struct(
        when(is_trailer, col("file_path")).alias("file_path"),
        "entries",
        "stream",
        coalesce("file_problem", decode_error).alias("problem"),
    )
    latest = decoded.groupBy("file_id", "number").agg(
        max_by(version, "start").alias("version")
    )
    return latest.select("file_id", "number", "version.*")


def extract_references(entries: Column | str, name: str) -> Column:
    """Return the object numbers referenced by entry `name`, which may be a single reference or an array."""
    value = regexp_extract(entries, rf"/{name}\b\s*(\[[^\]]*\]|{REFERENCE})", 1)
    return regexp_extract_all(value, lit(REFERENCE)).cast("array<bigint>")


def extract_reference(entries: Column | str, name: str) -> Column:
    return get(extract_references(entries, name), 0)


def resolve_object(
    df: DataFrame, object_number: Column, objects: DataFrame
) -> DataFrame:
    """Left join the referenced object's `number`, `entries` and `stream`, setting `problem` if missing or invalid.

    A null object number is not an error. An existing `problem` on the row takes precedence.
    """
    references = df.withColumn("number", object_number).drop("entries", "stream")
    lookup = objects.select(
        "file_id", "number", "entries", "stream", col("problem").alias("object_problem")
    )
    missing_error = when(
        col("number").isNotNull() & col("entries").isNull(), "an object is missing"
    )
    joined = references.join(lookup, ["file_id", "number"], "left")
    return joined.withColumn(
        "problem", coalesce("problem", missing_error, "object_problem")
    ).drop("object_problem")


def _parse_object_offsets() -> Column:
    """Offsets come from the cross-reference tables, so page text that looks like an object is never taken for one."""
    offsets = regexp_extract_all("source", lit(_CROSS_REFERENCE)).try_cast("array<int>")
    valid = F.filter(
        offsets,
        lambda start: decode(substring("file_bytes", start + 1, 40), LATIN_1).rlike(
            _HEADER
        ),
    )
    return array_append(sort_array(array_distinct(valid)), octet_length("file_bytes"))


def _pieces() -> Column:
    def slice_object(start: Column, index: Column) -> Column:
        data = substring("file_bytes", start + 1, get("starts", index + 1) - start)
        return struct(start.alias("start"), data.alias("data"))

    return transform(F.slice("starts", 1, size("starts") - 1), slice_object)


def _extract_trailers() -> Column:
    """Concatenate all trailer dictionaries, latest first."""
    trailers = regexp_extract_all(
        "source", lit(r"(?s)[\r\n]trailer\s*(<<.*?)(?:startxref|\z)")
    )
    return array_join(reverse(trailers), " ")


def _detect_file_error() -> Column:
    source = col("source")
    trailer = col("trailer")
    return (
        when(~source.startswith("%PDF-"), "not a PDF file")
        .when(~source.rlike(r"%%EOF[\x00\s]*+\z"), "the file is cut short")
        .when(trailer.contains("/Encrypt"), "the file is encrypted")
        .when(
            extract_reference(trailer, "Root").isNull() | (size("starts") == 1),
            "no plain cross-reference table",
        )
    )


def _decode_stream() -> Column:
    """Null if it does not decode. Images and font programs hold no text, and are left behind."""
    entries = col("entries")
    is_needed = ~entries.rlike(r"/Subtype\b|/Length1\b")
    is_deflated = entries.rlike(
        r"/Filter\s*(/FlateDecode|\[\s*/FlateDecode\s*\])"
    ) & ~entries.contains("/Predictor")
    inflated = sliced_arrow_udf(_inflate_all, "binary")(
        when(is_needed & is_deflated, encode("data", LATIN_1))
    )
    declared_length = regexp_extract(
        entries, r"/Length\s+(\d++)(?!\s+\d+\s+R)", 1
    ).try_cast("bigint")
    return (
        when(~is_needed, "")
        .when(entries.contains("/Filter"), decode(inflated, LATIN_1))
        .when(char_length("data") >= zeroifnull(declared_length), col("data"))
    )


def _inflate_all(streams: pa.Array) -> pa.Array:
    def inflate(data: bytes) -> bytes | None:
        try:
            return zlib.decompress(data)
        except zlib.error:
            return None

    return pa.array(
        [data and inflate(data) for data in streams.to_pylist()], pa.binary()
    )
