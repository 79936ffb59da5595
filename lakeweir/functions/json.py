"""Compact JSON serialization and strict parsing that distinguishes malformed JSON from type mismatches."""

import secrets
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import to_json

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"

# Use a random field name so input data cannot forge the sentinel.
_SENTINEL = f"s{secrets.token_hex(8)}"


def to_compact_json(value: Column) -> Column:
    """Serialize a struct to JSON without whitespace, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})


@dataclass(frozen=True)
class JsonObjectParser:
    """Builds SQL expressions that parse a JSON object and inspect the result stored in `column`."""

    column: str
    object_type: str

    def parse(self, json_expr: str, read_schema: str | None = None) -> str:
        """Return SQL that parses `json_expr`. `read_schema` has the shape of `object_type`, with source field names."""
        # from_json ignores trailing content after the first value, so wrap the input in an array to parse all of it.
        # Sentinels on both sides detect input that closes the array early, as they no longer share the same array.
        sentinel_json = f'{{"{_SENTINEL}":{{}}}}'
        wrapped_expr = f"""concat('{{"items":[{sentinel_json},', try_validate_utf8({json_expr}), ',{sentinel_json}]}}')"""
        return f"CAST({_from_json(wrapped_expr, read_schema or self.object_type)} AS {_wrapper_type(self.object_type)})"

    @property
    def value(self) -> str:
        """The parsed object. Fields with type mismatches are null; other fields are preserved."""
        return f"get({self.column}.items, 1)"

    @property
    def is_clean(self) -> str:
        """True if the input is exactly one UTF-8 JSON object whose fields all match their declared types."""
        return f"({self.column}.corrupt IS NULL AND {self._is_one_object})"

    @property
    def is_well_formed(self) -> str:
        """True if the input is a single JSON object, regardless of field types. Only corrupt records are reparsed."""
        reparsed_expr = _from_json(f"{self.column}.corrupt", "struct<>")
        return f"({self._is_one_object} AND {reparsed_expr}.corrupt IS NULL)"

    @property
    def _is_one_object(self) -> str:
        has_sentinels = " AND ".join(
            f"get({self.column}.items, {index}).{_SENTINEL} IS NOT NULL"
            for index in (0, 2)
        )
        return f"(size({self.column}.items) = 3 AND {has_sentinels} AND {self.value} IS NOT NULL) IS TRUE"


def _wrapper_type(item_type: str) -> str:
    """Build the wrapper schema, adding a sentinel field to struct items. Maps of objects need no extra field."""
    if item_type.startswith("struct<"):
        fields = filter(
            None,
            [
                item_type.removeprefix("struct<").removesuffix(">"),
                f"{_SENTINEL} struct<>",
            ],
        )
        item_type = f"struct<{', '.join(fields)}>"
    return f"struct<items array<{item_type}>, corrupt string>"


def _from_json(wrapped_expr: str, item_type: str) -> str:
    return f"from_json({wrapped_expr}, '{_wrapper_type(item_type)}', {_STRICT_JSON_OPTIONS})"


def with_columns_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive SQL expressions as columns, evaluating each once per row.

    Catalyst inlines a projected expression into every filter that references it, which would parse the same JSON
    repeatedly. Emitting the columns from a generator blocks this predicate pushdown.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(struct({fields})))")
