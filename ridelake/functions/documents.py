"""Strict JSON parsing and typed field extraction from parsed documents (`variant`).

Spark's JSON parsers ignore anything after the first value, so `{} oops` would be accepted. To detect this, the input
is wrapped in an array and followed by a sentinel, which is parsed as the second element only if the input is exactly
one value. The sentinel is random, so the input cannot spoof it.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import ColumnOrName, any_of, as_column
from ridelake.functions.parsing import parse_integer, parse_number

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = f"end{secrets.token_hex(8)}"

# Maps `schema_of_variant` type names to JSON types. Unlisted types are numbers.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def parse_json_fields(text: ColumnOrName, schema_ddl: str) -> Column:
    """Parse a JSON object into a struct, ignoring fields that are not in `schema_ddl`.

    The struct is null unless the text is exactly one object. Keys are case-sensitive, and a field with a type
    mismatch becomes null without affecting the other fields.
    """

    def unwrap(pair: Column) -> Column:
        return F.when(
            F.get(pair, 1)[_SENTINEL_KEY] == 1, F.get(pair, 0).dropFields(_SENTINEL_KEY)
        )

    return F.transform(
        F.array(_parse_with_sentinel(text, f"{schema_ddl}, {_SENTINEL_KEY} int")),
        unwrap,
    )[0]


def parse_json_records(text: ColumnOrName, path: str, schema_ddl: str) -> Column:
    """Parse each element of the array at a dotted path like `parse_json_fields`. Return null if there is no array.

    Spark nulls the whole array if any element is not an object, so that case falls back to per-element parsing.
    """

    def parse_array(element_type: str) -> Column:
        keys = path.split(".")
        data_type = f"array<{element_type}>"
        for key in reversed(keys[1:]):
            data_type = f"struct<`{key}` {data_type}>"
        return reduce(
            Column.getField, keys, parse_json_fields(text, f"`{keys[0]}` {data_type}")
        )

    fallback_records = F.transform(
        parse_array("string"), lambda element: parse_json_fields(element, schema_ddl)
    )
    return F.coalesce(parse_array(f"struct<{schema_ddl}>"), fallback_records)


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one JSON object, without materializing its fields. Never returns null."""
    expected = F.expr(
        f"array(named_struct('{_SENTINEL_KEY}', int(NULL)), named_struct('{_SENTINEL_KEY}', 1))"
    )
    return _parse_with_sentinel(text, f"{_SENTINEL_KEY} int").eqNullSafe(expected)


def _parse_with_sentinel(text: ColumnOrName, schema_ddl: str) -> Column:
    return F.from_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{_SENTINEL_KEY}":1}}]')),
        f"array<struct<{schema_ddl}>>",
        _STRICT_JSON_OPTIONS,
    )


def may_contain_any(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Build a cheap prefilter on raw JSON that is false only if no key or value contains any of the keywords.

    Keywords are limited to letters, digits and hyphens, whose only alternative JSON encoding is a Unicode escape.
    """
    return any_of(as_column(text).contains(keyword) for keyword in [*keywords, "\\u"])


def parse_document(spark: SparkSession, text: ColumnOrName) -> Column:
    """Parse JSON text into a variant. Return null unless the text is exactly one value.

    Duplicate object keys are valid JSON, and the last value is used. Spark supports this only through a session
    config, which this function enables on `spark` as a side effect.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_SENTINEL_KEY}"]')))

    def unwrap(pair: Column) -> Column:
        return F.when(
            F.try_variant_get(pair, "$[1]", "string") == _SENTINEL_KEY,
            F.variant_get(pair, "$[0]", "variant"),
        )

    return F.transform(F.array(parsed), unwrap)[0]


def json_equals(spark: SparkSession, left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compare two JSON strings for equality, ignoring key order, whitespace and escaping. Never returns null.

    Identical strings skip parsing. Malformed JSON is compared as plain text, and null equals only null.
    """
    is_same_value = F.to_json(parse_document(spark, left)) == F.to_json(
        parse_document(spark, right)
    )
    return as_column(left).eqNullSafe(as_column(right)) | is_same_value.eqNullSafe(True)


def json_type(document: ColumnOrName) -> Column:
    """Return the JSON type: 'object', 'array', 'string', 'number', 'boolean' or 'null'. SQL null is propagated."""
    variant_type = F.substring_index(F.schema_of_variant(document), "<", 1)
    type_map = F.create_map(
        *[F.lit(type_name) for pair in _JSON_TYPES.items() for type_name in pair]
    )
    return F.when(
        as_column(document).isNotNull(),
        F.coalesce(F.try_element_at(type_map, variant_type), F.lit("number")),
    )


def extract_text(document: ColumnOrName, path: str) -> Column:
    """Extract the value at a path such as `$.a.b` as a string. Return null if it is missing or JSON null."""
    return F.try_variant_get(document, path, "string")


def scalar_at(document: ColumnOrName, path: str) -> Column:
    """Extract a scalar like `extract_text`, but also return null for objects and arrays."""
    return F.when(
        ~_get_variant_type(document, path).contains("<"), extract_text(document, path)
    )


def digits_at(document: ColumnOrName, path: str) -> Column:
    """Extract a value like `extract_text`, as input for `parse_integer`.

    Negative JSON numbers are allowed, but JSON strings with a leading minus sign return null.
    """
    text = extract_text(document, path)
    return F.when(
        ~text.startswith("-") | (_get_variant_type(document, path) != "STRING"), text
    )


def extract_integer(document: ColumnOrName, path: str) -> Column:
    """Extract an integer from the JSON integer or digit string at a path. Return null for anything else, even 7.0."""
    return F.when(
        _get_variant_type(document, path).isin("BIGINT", "STRING"),
        parse_integer(extract_text(document, path)),
    )


def _get_variant_type(document: ColumnOrName, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(document, path, "variant"))


def extract_number(document: ColumnOrName, path: str) -> Column:
    """Extract the finite number at a path, quoted or unquoted. Return null for anything else."""
    return parse_number(extract_text(document, path))


def extract_array(document: ColumnOrName, path: str) -> Column:
    """Extract the array at a path as `array<variant>`. Return null if there is no array."""
    return F.try_variant_get(document, path, "array<variant>")
