"""Extract the main text of web pages by removing site-wide boilerplate templates.

The first pass hashes every element's subtree and counts the hashes per host and per host section.
The second pass removes the recurring subtrees. Adverts and comments differ from page to page, and
a host may have only one page, so markup-based boilerplate heuristics are applied as well; see
``html_page``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    size,
    when,
)

from casetide.llm.batches import map_slices, sliced_udf
from casetide.llm.columns import with_lookup_columns, unused_name
from casetide.llm.html_page import Page
from casetide.llm.storage import scratch, stored
from casetide.operators.joins import join_lookup

_SECTION_KEYS = ["host", "section"]
_TEMPLATE_KINDS = ("recurring", "pervasive")


class FrequencyThreshold(NamedTuple):
    """Minimum count (``pages``) and fraction (``share``) of a section's pages with a subtree."""

    pages: int
    share: float

    def reached(self, n_pages: Column, n_section_pages: Column) -> Column:
        return (n_pages >= self.pages) & (n_pages / n_section_pages >= self.share)


def host() -> Column:
    """Return the lowercase host of the ``url`` column, or null if the URL has no host."""
    hostname = regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return nullif(lower(hostname), lit(""))


def sections() -> list[Column]:
    """Return the keys of the host sections a page belongs to, null where one does not apply.

    The sections are the whole host, the URL's first directory, its first two directories, the
    declared language, and the layout: the body's CSS classes, with digits stripped to remove
    page-specific IDs.
    """

    def extract_or_null(column: str, pattern: str) -> Column:
        return nullif(regexp_extract(col(column).cast("string"), pattern, 1), lit(""))

    path_prefixes = (
        extract_or_null("url", rf"^[^/]*//[^/?#]*((?:/[^/?#]+){{{n}}})/")
        for n in (1, 2)
    )
    language = extract_or_null(
        "html", r"""(?i)<html\b[^<>]*?\slang\s*=\s*["']?([\w-]+)"""
    )
    body_classes = extract_or_null(
        "html", r"""(?i)<body\b[^<>]*?\sclass\s*=\s*("[^"<]*"|'[^'<]*'|[\w-]+)"""
    )
    layout = regexp_replace(body_classes, r"""[\d"']""", "")
    return [
        lit(""),
        *path_prefixes,
        concat(lit("lang "), language),
        concat(lit("."), layout),
    ]


def find_templates(
    pages_df: DataFrame,
    recurring: FrequencyThreshold = FrequencyThreshold(3, 0.3),
    pervasive: FrequencyThreshold = FrequencyThreshold(8, 0.8),
) -> DataFrame:
    """Return the ``recurring`` and ``pervasive`` subtree hashes per ``host`` and ``section``.

    Recurring subtrees are removed outside the article. Inside it, only pervasive ones are, because
    a frequently quoted paragraph is still content. Pages are deduplicated by main text, so copies
    of an article do not make it a template. Pages without a host are ignored.

    Frequencies are computed for each of a page's ``sections``, so section-specific boilerplate is
    detected even if the section is a small part of the host. Regardless of page count, a section's
    hash lists are bounded by its mean number of subtrees per page divided by the threshold's share.
    """
    keyed_df = pages_df.select(
        *_alias_columns(_template_lookup_keys()), col("html").cast("binary")
    )
    outlines_df = map_slices(
        keyed_df.dropna(subset=["host", "html"]),
        "html",
        _extract_outlines,
        "host string, sections array<string>, text long, subtrees array<long>",
    ).withColumn("section", explode("sections"))
    with scratch(pages_df.sparkSession) as store:
        deduplicated_df = store(
            outlines_df.groupBy("text", *_SECTION_KEYS).agg(
                F.max("subtrees").alias("subtrees")
            )
        )
        section_sizes_df = deduplicated_df.groupBy(*_SECTION_KEYS).agg(
            count("*").alias("n_section_pages")
        )
        counts_df = deduplicated_df.select(
            *_SECTION_KEYS, explode("subtrees").alias("subtree")
        )
        counts_df = (
            counts_df.groupBy(*_SECTION_KEYS, "subtree")
            .count()
            .filter(col("count") >= recurring.pages)
        )
        frequency_cols = col("count"), col("n_section_pages")
        is_pervasive = pervasive.reached(*frequency_cols)
        return stored(
            join_lookup(counts_df, section_sizes_df, _SECTION_KEYS)
            .filter(recurring.reached(*frequency_cols))
            .groupBy(*_SECTION_KEYS)
            .agg(
                collect_list("subtree").alias("recurring"),
                collect_list(when(is_pervasive, col("subtree"))).alias("pervasive"),
            )
        )


def extract_text(
    pages_df: DataFrame,
    templates_df: DataFrame | None = None,
    broadcast_bytes: int = 2**23,
) -> DataFrame:
    """Add a ``text`` column with each page's main text, based on its ``url`` and ``html``.

    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined with newlines in document order. The text is empty if the HTML is null or has
    no content. Malformed markup is parsed on a best-effort basis, duplicate rows get the same text,
    and empty input produces empty output.

    ``templates_df`` is the output of ``find_templates`` and is computed from ``pages_df`` by
    default. Templates up to ``broadcast_bytes`` in size are broadcast, which avoids shuffling the
    pages. Otherwise the pages are shuffled at most once, and skewed hosts are split across
    partitions. Both strategies produce the same text.
    """
    templates_df = find_templates(pages_df) if templates_df is None else templates_df
    main_text_udf = sliced_udf(_extract_main_texts, "string")
    temp_columns = {kind: unused_name(kind) for kind in _TEMPLATE_KINDS}
    empty_array = array().cast("array<long>")

    def merge_template_hashes(template: Column) -> dict[str, Column]:
        return {
            name: array_union(name, coalesce(template[kind], empty_array))
            for kind, name in temp_columns.items()
        }

    pages_df = pages_df.withColumns(dict.fromkeys(temp_columns.values(), empty_array))
    if _estimate_size_bytes(templates_df) <= broadcast_bytes:
        for section in sections():
            join_keys = {"host": host(), "section": section}
            pages_df = with_lookup_columns(
                pages_df, join_keys, broadcast(templates_df), merge_template_hashes
            )
    else:
        pages_df = with_lookup_columns(
            pages_df,
            _template_lookup_keys(),
            stored(_group_templates_by_key(pages_df, templates_df)),
            merge_template_hashes,
        )
    text = main_text_udf(col("html").cast("binary"), *temp_columns.values())
    return pages_df.withColumn("text", text).drop(*temp_columns.values())


def _template_lookup_keys() -> dict[str, Column]:
    """Return the join keys that determine which templates apply to a page."""
    return {"host": host(), "sections": array_compact(array(*sections()))}


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _estimate_size_bytes(templates_df: DataFrame) -> int:
    """Estimate the in-memory size of the template rows, in bytes."""
    row_bytes = (
        128
        + sum(map(octet_length, _SECTION_KEYS))
        + 8 * sum(map(size, _TEMPLATE_KINDS))
    )
    return templates_df.agg(F.sum(row_bytes)).first()[0] or 0


def _group_templates_by_key(pages_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Merge the section templates for each distinct lookup key in ``pages_df``."""
    keys_df = pages_df.select(*_alias_columns(_template_lookup_keys())).distinct()
    matched_df = join_lookup(
        keys_df.withColumn("section", explode("sections")), templates_df, _SECTION_KEYS
    )
    merged_hashes = {
        kind: array_distinct(flatten(collect_list(kind))) for kind in _TEMPLATE_KINDS
    }
    return matched_df.groupBy(*_template_lookup_keys()).agg(
        *_alias_columns(merged_hashes)
    )


def _parse_pages(sources: pa.Array) -> Iterator[Page]:
    return (
        Page((source or b"").decode("utf-8-sig", "replace"))
        for source in sources.to_pylist()
    )


def _extract_outlines(rows: pa.RecordBatch) -> dict:
    text_hashes, subtree_hashes = [], []
    for page in _parse_pages(rows["html"]):
        text_hashes.append(xxhash.xxh3_64_intdigest(page.main_text().encode()) >> 1)
        subtree_hashes.append(sorted(page.subtree_digests()))
    return {
        "host": rows["host"],
        "sections": rows["sections"],
        "text": text_hashes,
        "subtrees": subtree_hashes,
    }


def _extract_main_texts(
    sources: pa.Array, recurring: pa.Array, pervasive: pa.Array
) -> pa.Array:
    pages_with_templates = zip(
        _parse_pages(sources), recurring.to_pylist(), pervasive.to_pylist()
    )
    texts = [
        page.main_text(set(recurring_hashes or ()), set(pervasive_hashes or ()))
        for page, recurring_hashes, pervasive_hashes in pages_with_templates
    ]
    return pa.array(texts, pa.string())
