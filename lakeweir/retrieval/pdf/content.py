"""Extract text from the content streams of PDF pages."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    char,
    char_length,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    count_if,
    encode,
    format_string,
    lag,
    last,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    rtrim,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
    zeroifnull,
)

from lakeweir.retrieval.pdf.fonts import NAME, decode_font_text
from lakeweir.retrieval.pdf.objects import LATIN_1
from lakeweir.retrieval.pdf.structure import PAGE_KEY

# Standard PDF operators, grouped by whether they show text, position it, or do not affect extraction.
TEXT_SHOWING_OPERATORS = ["Tj", "TJ", "'", '"']
TEXT_POSITIONING_OPERATORS = "BT Tm Td TD T* TL Tf cm Q".split()
IGNORED_OPERATORS = (
    "ET Tc Tw Tz Tr Ts q gs w J j M d ri i g G rg RG k K cs CS sc SC scn SCN sh "
    "m l c v y re h S s f F f* B B* b b* n W W* BMC BDC EMC MP DP true false null"
).split()

# Minimum gap between two strings that counts as a word boundary, in thousandths of the font size.
WORD_GAP = 200

# Parentheses nested deeper than this in a string literal are parsed as an unknown operator.
_MAX_NESTING_DEPTH = 8
_LITERAL = reduce(
    lambda inner, _: rf"\((?:[^\\()]++|\\.|{inner})*+\)",
    range(_MAX_NESTING_DEPTH),
    "(?!)",
)
_NUMBER = r"[-+.\d]++"
_VALUE = rf"{_LITERAL}|<[\p{{XDigit}}\s]*+>|{_NUMBER}|%[^\r\n]*+"
_OPERATION = rf"(?s)((?:[\s\x00\[\]]++|{_VALUE}|{NAME}|[<>])*+)([A-Za-z*]++|.|\z)"


def extract_page_texts(contents: DataFrame, fonts: DataFrame) -> DataFrame:
    """Return each page's `page_text` or `problem`. Both inputs are partitioned by page, so no shuffle is needed.

    Text is emitted in drawing order, with a line break wherever its vertical position changes.
    """
    operator = col("operator")
    font = try_element_at("fonts", col("font_name"))
    shows_text = operator.isin(TEXT_SHOWING_OPERATORS)
    operations = _with_text_state(_parse_operations(contents)).filter(
        ~operator.isin(TEXT_POSITIONING_OPERATORS)
    )
    is_new_line = col("line") != lag("line").over(
        Window.partitionBy(*PAGE_KEY).orderBy("place")
    )
    runs = operations.withColumn(
        "line_break", when(is_new_line, "\n").otherwise("")
    ).join(fonts, PAGE_KEY, "left")

    text = when(shows_text, concat("line_break", _decode_text_run(font))).alias("text")
    font_error = when(font.isNull(), "text is shown without a known font").otherwise(
        font["problem"]
    )
    operator_error = format_string("the operator %s is not supported", operator)
    error = coalesce(
        "problem", when(shows_text, font_error).when(operator != "", operator_error)
    )
    joined = array_join(sort_array(collect_list(struct("place", text)))["text"], "")
    return runs.groupBy(*PAGE_KEY).agg(
        rtrim(joined, lit("\n")).alias("page_text"), F.min(error).alias("problem")
    )


def _parse_operations(contents: DataFrame) -> DataFrame:
    """Parse content streams into rows of `operands` and `operator`, with their position in `place`.

    Every page ends with an empty operator, so it always yields at least one row.
    """
    operands, operators = (
        regexp_extract_all("content", lit(_OPERATION), group) for group in (1, 2)
    )
    operations = arrays_zip(operands.alias("operands"), operators.alias("operator"))
    df = contents.select(
        *PAGE_KEY, "problem", posexplode(operations).alias("place", "operation")
    )
    return df.select(*PAGE_KEY, "problem", "place", "operation.*").filter(
        ~col("operator").isin(IGNORED_OPERATORS)
    )


def _with_text_state(operations: DataFrame) -> DataFrame:
    """Add the `font_name` and `line` in effect after each operation."""
    window = (
        Window.partitionBy(*PAGE_KEY)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    operator = col("operator")
    amount = col("amount")

    def forward_fill(value: Column) -> Column:
        return last(value, ignorenulls=True).over(window)

    # The last operand of every text-positioning operator is the vertical component.
    last_operand = regexp_extract(
        "operands", rf"(?<![-+.\d])({_NUMBER})\s*\z", 1
    ).try_cast("decimal(18, 4)")
    df = operations.withColumn(
        "amount", when(operator.isin(TEXT_POSITIONING_OPERATORS), last_operand)
    )
    # Restoring the graphics state (Q) may change the font, so subsequent text must set its font explicitly.
    font_name = when(operator == "Tf", regexp_extract("operands", NAME, 0)).when(
        operator == "Q", ""
    )
    leading = when(operator == "TL", amount).when(operator == "TD", -amount)
    df = df.withColumns(
        {
            "font_name": forward_fill(font_name),
            "leading": coalesce(forward_fill(leading), lit(1)),
        }
    )
    y_offset = when(operator.isin("Td", "TD"), amount).when(
        operator.isin("T*", "'", '"'), -col("leading")
    )
    df = df.withColumn("moved", zeroifnull(F.sum(y_offset).over(window)))
    y_origin = when(operator == "Tm", amount).when(operator == "BT", 0) - col("moved")
    transform_id = count_if(operator.isin("cm", "Q")).over(window).alias("frame")
    return df.withColumn(
        "line",
        struct(transform_id, (forward_fill(y_origin) + col("moved")).alias("height")),
    )


def _decode_text_run(font: Column) -> Column:
    def decode(operand: Column) -> Column:
        inner = substring(operand, 2, char_length(operand) - 2)
        return (
            when(
                operand.startswith("("),
                decode_font_text(_decode_literal_string(inner), font),
            )
            .when(
                operand.startswith("<"),
                decode_font_text(_decode_hex_string(inner), font),
            )
            .when(
                (col("operator") == "TJ") & (operand.try_cast("double") <= -WORD_GAP),
                " ",
            )
        )

    return array_join(
        transform(regexp_extract_all("operands", lit(f"(?s){_VALUE}"), 0), decode), ""
    )


def _decode_literal_string(literal: Column) -> Column:
    def unescape(token: Column) -> Column:
        escape_code = substring(token, 2, 3)
        return (
            when(~token.startswith("\\"), token)
            .when(
                escape_code.rlike("^[0-7]"),
                char(conv(escape_code, 8, 10).try_cast("int")),
            )
            .when(escape_code.rlike(r"^[\r\n]"), "")
            .otherwise(translate(escape_code, "nrtbf", "\n\r\t\b\f"))
        )

    tokens = regexp_extract_all(literal, lit(r"(?s)[^\\]++|\\(?:[0-7]{1,3}|\r\n|.)"), 0)
    return encode(array_join(transform(tokens, unescape), ""), LATIN_1)


def _decode_hex_string(hex_string: Column) -> Column:
    """Decode a PDF hex string, padding an odd number of digits with a trailing zero."""
    digits = regexp_replace(hex_string, r"\s", "")
    return unhex(concat(digits, repeat(lit("0"), char_length(digits) % 2)))
