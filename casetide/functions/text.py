"""Column expressions for stripping and splitting strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
)

# All Unicode whitespace. Spark's trim only removes the ASCII space.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Line terminators are CRLF, LF, VT, FF, CR, the FS/GS/RS control characters and NEL. They are
# listed individually because Java's regex engine matches that three times as fast as ranges.
_LINE_BREAK_CHARS = r"\n\x0B\f\r\x1C\x1D\x1E\x85"
LINE_END_PATTERN = rf"[{_LINE_BREAK_CHARS}](?:(?<=\r)\n)?"
_LINE_PATTERN = rf"(?s)(?!\z)([^{_LINE_BREAK_CHARS}]*)(?:\r\n|.)?"


def strip(text: Column, characters: str = WHITE_SPACE) -> Column:
    """Remove whitespace, or the given characters, from both ends."""
    return btrim(text, lit(characters))


def split_lines(text: Column) -> Column:
    """Split Latin-1 text into lines without terminators. A trailing one adds no empty line."""
    return regexp_extract_all(text, lit(_LINE_PATTERN), 1)


def regexp_extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match. Return null for no match or an empty group."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def name_uuid(*parts: Column) -> Column:
    """Build a name-based (version 3) UUID. Unlike a random one, it is stable across retries."""
    return regexp_replace(
        md5(concat_ws("\x00", *parts)), r"^(.{8})(.{4}).(.{3}).(.{3})", "$1-$2-3$3-8$4-"
    )
