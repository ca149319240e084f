"""Strict JSON parsing and serialization.

By default, Spark accepts single quotes and ``NaN``, ignores trailing content after the first value
and coerces any value to a string on request. Stored documents are validated against the JSON
standard instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    md5,
    schema_of_variant,
    struct,
    to_json,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def standard_json(text: Column) -> Column:
    """Return ``text`` if it is exactly one standard JSON value, otherwise null.

    To detect trailing content, the text is parsed as the first element of an array with its MD5
    digest appended as a sentinel. Trailing content either makes the array invalid or displaces
    the digest from the second position.
    """
    digest = md5(text)
    wrapped_json = concat(lit("["), text, lit(',"'), digest, lit('"]'))
    return when(
        get(from_json(wrapped_json, "array<string>", _STRICT_JSON_OPTIONS), 1)
        == digest,
        text,
    )


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse a JSON object, matching field names exactly. Missing or mistyped fields are null."""
    return from_json(standard_json(text), schema, _STRICT_JSON_OPTIONS)


def variant_as_string(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def to_json_object(*cols: Column | str) -> Column:
    """Serialize the given columns as a JSON object, including null fields."""
    return to_json(struct(*cols), {"ignoreNullFields": "false"})
