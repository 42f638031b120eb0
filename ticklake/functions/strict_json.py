"""Strict JSON parsing that accepts only a complete, standards-compliant JSON document.

Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is wrapped in an
outer array and followed by a sentinel, and is valid only if it is a single value and the sentinel is reached. The
sentinel key is random, so the input cannot inject it to close the wrapper early.
Parsing and extraction are separate steps, so callers can parse once and extract many times.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

_SENTINEL_KEY = f"m{secrets.token_hex(8)}"
_SENTINEL_SUFFIX = f',{{"{_SENTINEL_KEY}":true}}]'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}

# Matches string field values that may have been coerced from a JSON number, boolean, array or object.
_MAYBE_NON_STRING_PATTERN = r'\A([\[{"]|(true|false|[-+.\deE]+)\z)'


def parse_any(text: Column) -> Column:
    """Parse JSON with an unknown schema, for use with `is_valid`, `has_elements` and `array_elements`."""
    return try_parse_json(concat(lit("["), text, lit(_SENTINEL_SUFFIX)))


def is_valid(parsed: Column) -> Column:
    """Return whether the input was valid JSON."""
    return try_variant_get(parsed, f"$[1].{_SENTINEL_KEY}", "boolean").isNotNull()


def has_elements(parsed: Column) -> Column:
    """Return whether the input was a non-empty JSON array."""
    return is_valid(parsed) & try_variant_get(parsed, "$[0][0]", "variant").isNotNull()


def array_elements(parsed: Column) -> Column:
    """Return the elements of a JSON array as variants, or null for any other input."""
    return when(is_valid(parsed), try_variant_get(parsed, "$[0]", "array<variant>"))


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse only the declared fields of a JSON object, for use with `object_fields`. Keys are case-sensitive."""
    wrapped = concat(lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f"{_SENTINEL_SUFFIX}}}"))
    return from_json(
        wrapped,
        f"{_SENTINEL_KEY} array<struct<{fields_ddl}, {_SENTINEL_KEY} boolean>>, flawed string",
        _STRICT_JSON_OPTIONS,
    )


def object_fields(parsed: Column, text: Column) -> Column:
    """Return the fields as a struct, with type mismatches set to null, or null if the input was not a valid object.

    Type mismatches and syntax errors both set the corrupt record column, so only those rows are reparsed.
    """
    is_valid_json = parsed["flawed"].isNull() | is_valid(parse_any(text))
    payload = get(parsed[_SENTINEL_KEY], 0)
    sentinel = get(parsed[_SENTINEL_KEY], 1)
    return when(
        sentinel[_SENTINEL_KEY] & is_valid_json, payload.dropFields(_SENTINEL_KEY)
    )


def extract_member(text: Column, path: Column) -> Column:
    """Extract one member of a valid object as a variant. This reparses the input, so use it only for rare rows."""
    return try_variant_get(parse_any(text), concat(lit("$[0]."), path), "variant")


def is_present(value: Column) -> Column:
    """Return whether a variant is neither SQL null nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def as_string(field: Column, field_variant: Column) -> Column:
    """Return `field` if its JSON value is a string, else null. `field_variant` is read only for ambiguous values."""
    return when(
        ~field.rlike(_MAYBE_NON_STRING_PATTERN)
        | (schema_of_variant(field_variant) == "STRING"),
        field,
    )


def as_integer(value: Column) -> Column:
    """Return a variant's value if it is an unquoted 64-bit integer, else null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))
