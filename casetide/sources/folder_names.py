"""Encode arbitrary text, such as a sentence staged as a disease name, as a directory name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    replace,
    sha2,
    url_encode,
    when,
)

# Values too long for a directory name are replaced by this prefix plus their SHA-256 digest.
DIGEST_SEPARATOR = "~~"
_MAX_LENGTH = 200


def encode(text: Column) -> Column:
    """Encode text as a short ASCII name. Escapes use ``~`` as Spark would double-escape ``%``."""
    encoded = replace(url_encode(text), lit("%"), lit("~"))
    # Avoid colliding with __HIVE_DEFAULT_PARTITION__, which Spark uses for empty values.
    encoded = replace(replace(encoded, lit("__"), lit("_~5F")), lit("*"), lit("~2A"))
    digest = concat(lit(DIGEST_SEPARATOR), sha2(text, 256))
    return when(octet_length(encoded) <= _MAX_LENGTH, encoded).otherwise(digest)


def decode(column: str) -> str:
    """Return SQL that reverses ``encode``. Digests decode to null and require a lookup."""
    return f"try_url_decode(replace(coalesce({column}, ''), '~', '%'))"
