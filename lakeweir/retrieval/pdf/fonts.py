"""Resolve the fonts of PDF pages and map their character codes to Unicode."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    char_length,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    decode,
    get,
    left,
    lit,
    lpad,
    map_from_entries,
    max_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    struct,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

from lakeweir.retrieval.pdf.objects import (
    LATIN_1,
    REFERENCE,
    resolve_object,
    extract_reference,
)
from lakeweir.retrieval.pdf.structure import PAGE_KEY

REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"

NAME = r"/[^\s/\[\]()<>%]*+"

# The only bytes in which Windows-1252 differs from Latin-1.
_WINDOWS_BYTES = bytes(range(0x80, 0xA0))

_CODE = r"<(\p{XDigit}{1,4})>\s*"
_TARGET = r"<(\p{XDigit}*)>"
_RANGE = rf"{_CODE}{_CODE}(<\p{{XDigit}}*>|\[[^\]]*\])"
_WELL_FORMED_UTF_16 = r"(?i)\A(?:(?!D[89A-F]).{4}|D[89AB]..D[C-F]..)*+\z"


def resolve_page_fonts(pages: DataFrame, objects: DataFrame) -> DataFrame:
    """Return each page's `fonts` keyed by name, for `decode_font_text`. Unreadable fonts have `problem` set."""
    df = pages.select(*PAGE_KEY, "resources", "problem")
    # Either dictionary may be inline or an indirect object.
    for dictionary in ("Resources", "Font"):
        df = resolve_object(df, extract_reference("resources", dictionary), objects)
        df = df.withColumn(
            "resources", coalesce(concat(lit(f"/{dictionary}"), "entries"), "resources")
        )
    entry_pattern = rf"({NAME})\s+{REFERENCE}"
    font_dict = regexp_extract("resources", r"(?s)/Font\s*<<(.*?)>>", 1)
    entries = regexp_extract_all(font_dict, lit(entry_pattern), 0)
    exploded = df.select(*PAGE_KEY, posexplode(entries).alias("place", "entry"))
    name, number = (regexp_extract("entry", entry_pattern, group) for group in (1, 2))
    font_refs = exploded.select(
        *PAGE_KEY,
        "place",
        name.alias("name"),
        number.try_cast("bigint").alias("number"),
    )
    return _aggregate_to_maps(
        font_refs.join(_parse_fonts(objects), ["file_id", "number"]),
        PAGE_KEY,
        "name",
        "font",
        "fonts",
    )


def decode_font_text(codes: Column, font: Column) -> Column:
    """Decode a PDF string's bytes using the font's ToUnicode map, or as Windows-1252 if it has none."""

    def lookup_character(code: Column) -> Column:
        return try_element_at(font["characters"], _parse_hex_int(code))

    hex_codes = regexp_extract_all(
        F.hex(codes), when(font["is_composite"], ".{1,4}").otherwise(".."), 0
    )
    mapped = array_join(
        transform(hex_codes, lookup_character), "", REPLACEMENT_CHARACTER
    )
    cp1252_table = _WINDOWS_BYTES.decode(LATIN_1), _WINDOWS_BYTES.decode(
        "cp1252", errors="replace"
    )
    return when(
        font["characters"].isNull(), translate(decode(codes, LATIN_1), *cp1252_table)
    ).otherwise(mapped)


def _parse_fonts(objects: DataFrame) -> DataFrame:
    entries = col("entries")
    is_composite = entries.rlike(r"/Subtype\s*/Type0\b")
    fonts = objects.filter(entries.rlike(r"/Type\s*/Font\b")).withColumn(
        "map_number", extract_reference(entries, "ToUnicode")
    )
    has_cmap = col("map_number").isNotNull()
    is_supported = when(
        is_composite, has_cmap & entries.rlike(r"/Encoding\s*/Identity-H\b")
    ).otherwise(has_cmap | entries.rlike(r"/Encoding\s*/WinAnsiEncoding\b"))
    error = when(~is_supported, "the encoding of a font is not supported").when(
        has_cmap & col("characters").isNull(),
        "the character map of a font is missing or broken",
    )
    font = struct(
        is_composite.alias("is_composite"), "characters", error.alias("problem")
    ).alias("font")
    return fonts.join(
        _parse_character_maps(objects), ["file_id", "map_number"], "left"
    ).select("file_id", "number", font)


def _parse_character_maps(objects: DataFrame) -> DataFrame:
    """Parse each ToUnicode CMap into `characters` keyed by code. `bfchar` entries are treated as one-code ranges."""

    def extract_sections(kind: str) -> Column:
        return array_join(
            regexp_extract_all("stream", lit(rf"(?s)begin{kind}(.*?)(?:end{kind}|\z)")),
            " ",
        )

    bfchar_ranges = regexp_replace(
        extract_sections("bfchar"), _CODE + _TARGET, "<$1> <$1> <$2>"
    )
    entries = regexp_extract_all(
        concat_ws(" ", bfchar_ranges, extract_sections("bfrange")), lit(_RANGE), 0
    )
    cmaps = objects.filter(col("stream").contains("begincmap"))
    exploded = cmaps.select(
        "file_id",
        col("number").alias("map_number"),
        posexplode(entries).alias("place", "entry"),
    )

    low, high, raw_targets = (
        regexp_extract("entry", _RANGE, group) for group in (1, 2, 3)
    )
    ranges = exploded.withColumns(
        {
            "low": _parse_hex_int(low),
            "high": _parse_hex_int(high),
            "targets": regexp_extract_all(raw_targets, lit(_TARGET)),
        }
    )
    codes = ranges.filter("low <= high").select(
        "*", posexplode(sequence("low", "high")).alias("step", "code")
    )
    # A range either lists one target per code, or gives a first target whose last UTF-16 code unit is incremented.
    first_target = get("targets", 0)
    last_unit = lpad(
        F.hex(_parse_hex_int(right(first_target, lit(4))) + col("step")), 4, "0"
    )
    incremented_target = concat(
        left(first_target, char_length(first_target) - 4), last_unit
    )
    target = when(col("entry").endswith("]"), get("targets", "step")).otherwise(
        incremented_target
    )
    text = when(target.rlike(_WELL_FORMED_UTF_16), decode(unhex(target), "UTF-16BE"))
    return _aggregate_to_maps(
        codes.withColumn("text", text),
        ["file_id", "map_number"],
        "code",
        "text",
        "characters",
    )


def _aggregate_to_maps(
    df: DataFrame, group_by: list[str], key: str, value: str, output_column: str
) -> DataFrame:
    """Build one map per group in a single shuffle. For duplicate keys, keep the value with the highest `place`."""
    deduped = (
        df.repartition(*group_by)
        .groupBy(*group_by, key)
        .agg(max_by(value, "place").alias(value))
    )
    return deduped.groupBy(*group_by).agg(
        map_from_entries(collect_list(struct(key, value))).alias(output_column)
    )


def _parse_hex_int(digits: Column) -> Column:
    return conv(digits, 16, 10).try_cast("int")
