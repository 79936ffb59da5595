"""Expressions for decoding bytes and parsing monetary amounts, integers and timestamps from strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    replace,
    when,
)

WHITE_SPACE = " \t\r\n"

_AMOUNT_PATTERN = r"\A *-?[0-9]{1,12}([.,][0-9]{1,2})? *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?\z"
_WORD_PATTERN = r"[\p{L}\p{N}]+"


def sql_string_literal(text: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def is_blank(text: Column) -> Column:
    return text.isNull() | (btrim(text, lit(WHITE_SPACE)) == "")


def words(text: Column) -> Column:
    """Tokenize text into lowercase runs of Unicode letters and numbers. Null input yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD_PATTERN), 0)


def parse_amount(text: Column) -> Column:
    """Parse a monetary amount with a decimal point or comma as an exact decimal, or return null if invalid."""
    return when(
        text.rlike(_AMOUNT_PATTERN),
        replace(text, lit(","), lit(".")).try_cast("decimal(18,2)"),
    )


def is_integer(text: Column) -> Column:
    """Check whether the text is an optional sign followed by ASCII digits, with no range limit."""
    return text.rlike(_INTEGER_PATTERN)


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer, or return null if the text is invalid or out of range."""
    return when(is_integer(text), text.try_cast("int"))


def parse_timestamp(text: Column) -> Column:
    """Parse `yyyy-MM-dd[ HH:mm:ss[.SSSSSS]]`, or return null if invalid. A plain cast accepts many more formats."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
