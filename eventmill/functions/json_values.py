"""Strictly typed accessors for JSON values stored as VARIANT.

Spark's built-in casts are lenient: ``"3"`` becomes 3 and an object becomes a JSON string. These accessors return
null on a type mismatch instead. The one exception is reading a number as text, which returns its literal.

VARIANT would normalize ``3.10`` to ``3.1`` and round very large integers. To preserve them, ``quote_numbers``
rewrites such numbers as marker-prefixed strings before parsing, and the accessors treat those strings as numbers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps Spark type name prefixes to JSON types. BIGINT is the only integer type.
_JSON_TYPE_BY_PREFIX = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "ARR": "array",
    "OBJ": "object",
}
INTEGER_TYPE_PREFIX = "BIG"
_NUMERIC_TYPE_PREFIXES = ("BIG", "DEC", "DOU")

# The marker starts with a Unicode noncharacter, which is reserved for internal use by applications.
_NUMBER_MARKER = "\ufdd0#"
_MAY_NEED_QUOTING_PATTERN = r"[:,\[]\s*+-?(?:\d{20}|\d++[.eE])"
_SKIP_TO_NUMBER_PATTERN = r'(?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d{1,19}+(?![\d.eE]))*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*[,\]}])"


def quote_numbers(json_text: Column) -> Column:
    """Rewrite floats and integers with 20 or more digits as marker-prefixed strings, preserving JSON validity."""
    quoted = F.regexp_replace(
        json_text,
        rf"\G({_SKIP_TO_NUMBER_PATTERN})({_NUMBER_PATTERN})",
        f'$1"{_NUMBER_MARKER}$2"',
    )
    return F.when(json_text.rlike(_MAY_NEED_QUOTING_PATTERN), quoted).otherwise(
        json_text
    )


def restore_numbers(value: Column, json_text: Column) -> Column:
    """Restore numeric types in a value parsed from ``quote_numbers(json_text)`` before it is stored."""
    restored = F.try_parse_json(
        F.regexp_replace(F.to_json(value), f'"{_NUMBER_MARKER}([-+.eE\\d]+)"', "$1")
    )
    return F.when(json_text.rlike(_MAY_NEED_QUOTING_PATTERN), restored).otherwise(value)


def unmarked(text: Column) -> Column:
    """Strip number markers from a value cast to string, leaving the original numeric literals."""
    return F.replace(text, F.lit(_NUMBER_MARKER))


def type_prefix(value: Column) -> Column:
    """Return the first three letters of the value's Spark type, which are enough to identify its JSON type."""
    return F.when(value.try_cast("string").startswith(_NUMBER_MARKER), "DEC").otherwise(
        _stored_type_prefix(value)
    )


def _stored_type_prefix(value: Column) -> Column:
    return F.schema_of_variant(value).substr(1, 3)


def property_of(key: str) -> Column:
    """Look up an exact key in a ``properties`` column parsed as a map or struct."""
    return F.col("properties")[key]


def stored_property(key: str) -> Column:
    """Look up an exact key in a VARIANT ``properties`` column, as used in the stored event tables."""
    return F.try_variant_get("properties", f'$["{key}"]', "variant")


def json_type_from_prefix(prefix: Column) -> Column:
    """Map a ``type_prefix`` result to its JSON type name."""
    return F.try_element_at(
        F.create_map(
            *(F.lit(item) for pair in _JSON_TYPE_BY_PREFIX.items() for item in pair)
        ),
        prefix,
    )


def json_type(value: Column) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``array`` or ``object``, or null for a missing or null value."""
    return json_type_from_prefix(type_prefix(value))


def has_value(value: Column) -> Column:
    """Return true unless the value is missing or JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def is_object(value: Column) -> Column:
    """Return true for a JSON object and false otherwise, including for a missing value."""
    return value.try_cast("struct<>").isNotNull()


def as_string(value: Column) -> Column:
    """Read a JSON string, returning null for any other type."""
    return F.when(type_prefix(value) == "STR", value.try_cast("string"))


def as_text(value: Column) -> Column:
    """Read a JSON string or numeric literal as text."""
    return F.when(
        _stored_type_prefix(value).isin("STR", *_NUMERIC_TYPE_PREFIXES),
        unmarked(value.try_cast("string")),
    )


def as_integer(value: Column) -> Column:
    """Read a JSON integer that fits in 64 bits."""
    return F.when(
        _stored_type_prefix(value) == INTEGER_TYPE_PREFIX, value.try_cast("bigint")
    )


def as_double(value: Column) -> Column:
    """Read any JSON number as a double."""
    return F.when(
        type_prefix(value).isin(*_NUMERIC_TYPE_PREFIXES),
        as_text(value).try_cast("double"),
    )


def as_boolean(value: Column) -> Column:
    """Read a JSON boolean."""
    return F.when(type_prefix(value) == "BOO", value.try_cast("boolean"))


def as_text_list(value: Column) -> Column:
    """Read a JSON array, converting each element with ``as_text``."""
    strings = F.transform(value.try_cast("array<string>"), unmarked)
    mixed = F.transform(value.try_cast("array<variant>"), as_text)
    return F.when(F.schema_of_variant(value) == "ARRAY<STRING>", strings).otherwise(
        mixed
    )


def as_map(value: Column) -> Column:
    """Read a JSON object as a map of string keys to VARIANT values."""
    return value.try_cast("map<string,variant>")


def text_sql(key: str) -> str:
    """Return the DuckDB equivalent of ``as_text(property_of(key))``."""
    return (
        f"CASE WHEN json_type(properties, '/{key}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN json_extract_string(properties, '/{key}') END"
    )


def integer_sql(key: str) -> str:
    """Return the DuckDB equivalent of ``as_integer(property_of(key))``."""
    return (
        f"CASE WHEN json_type(properties, '/{key}') IN ('BIGINT', 'UBIGINT') "
        f"THEN try_cast(json_extract_string(properties, '/{key}') AS BIGINT) END"
    )
