"""Collocation mining for names, terms, idioms, boilerplate and other multi-word expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
)

from casetide.llm.columns import text_or_empty, top_per_group
from casetide.llm.phrase_counts import BLOCK_BYTES, count_frequent_phrases
from casetide.llm.storage import Store, scratch, stored
from casetide.operators.joins import join_lookup

UNKNOWN_LANGUAGE = "und"
# Scores are Dice coefficients in millionths.
_SCORE_SCALE = 1_000_000
# Wide enough for the sum of two 64-bit counts, and leaves room to multiply by the scale.
_EXACT_DECIMAL_TYPE = "decimal(21, 0)"


def mine_collocations(
    docs_df: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    subsumption_percent: int = 80,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find phrases of 2 to ``max_words`` words occurring at least ``min_count`` times per ``lang``.

    A-Z are lowercased, words are split on spaces and tabs, and phrases never cross a line break
    or any of ``.,;:!?``. Overlapping occurrences are all counted. A phrase is dropped if a longer
    frequent phrase contains it and has at least ``subsumption_percent`` of its ``count``.

    ``score`` is the Dice coefficient, in integer millionths, of the two parts at the phrase's
    lowest-scoring split, with ties going to the earliest. ``cut`` is the number of words before
    the split, ``head_count`` and ``tail_count`` are the frequencies of the parts, and ``n_words``
    is the language's total word count.

    A null language becomes ``und``. Null and empty texts are ignored, as are other columns. Rows
    are not deduplicated, long texts are not truncated, and empty input gives an empty result.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("a phrase has at least two words and occurs at least once")
    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    texts_df = docs_df.select(lang.cast("binary"), text_or_empty().cast("binary")).toDF(
        "stratum", "text"
    )
    with scratch(docs_df.sparkSession, large_rows=True) as store:
        totals_df, count_dfs = count_frequent_phrases(
            texts_df, min_count, max_words, store, block_bytes
        )
        totals_df, (unigrams_df, *ngram_dfs) = store(totals_df), map(store, count_dfs)
        with scratch(docs_df.sparkSession) as store_small:
            phrases_df = _drop_subsumed_phrases(
                unigrams_df, ngram_dfs, subsumption_percent, store_small
            )
            return stored(
                join_lookup(phrases_df, totals_df, ["stratum"]).select(
                    col("stratum").cast("string").alias("lang"),
                    array_join("words", " ").alias("phrase"),
                    "count",
                    inline(array(_min_split_score())),
                    "n_words",
                )
            )


def top_collocations_per_language(collocations_df: DataFrame, limit: int) -> DataFrame:
    """Return each language's top collocations with a ``rank`` by score, count and then phrase."""
    order_by = [col("score").desc(), col("count").desc(), col("phrase")]
    return top_per_group(collocations_df, ["lang"], order_by, limit)


def _drop_subsumed_phrases(
    unigrams_df: DataFrame, ngram_dfs: list[DataFrame], percent: int, store: Store
) -> DataFrame:
    """Expand phrases of all lengths to words, dropping those mostly found within a longer one.

    A phrase is at least as frequent as any phrase that contains it, so only phrases one word
    longer need to be checked.
    """
    expanded_df = unigrams_df.select(
        "id",
        col("left").alias("stratum"),
        array(col("right").cast("string")).alias("words"),
        array("count").alias("heads"),
        array("count").alias("tails"),
    )
    retained_dfs = []
    for pairs_df, longer_df in zip(ngram_dfs, [*ngram_dfs[1:], ngram_dfs[-1].limit(0)]):
        expanded_df = store(_expand_pairs_to_words(pairs_df, expanded_df))
        subphrases_df = longer_df.select(
            explode(array("left", "right")).alias("id"), "count"
        )
        max_counts_df = subphrases_df.groupBy("id").agg(
            F.max("count").cast(_EXACT_DECIMAL_TYPE).alias("held")
        )
        not_subsumed = (
            col("held") * 100 < col("count").cast(_EXACT_DECIMAL_TYPE) * percent
        )
        retained_dfs.append(
            expanded_df.join(max_counts_df, "id", "left").filter(
                coalesce(not_subsumed, lit(True))
            )
        )
    return reduce(DataFrame.unionByName, retained_dfs)


def _expand_pairs_to_words(pairs_df: DataFrame, shorter_df: DataFrame) -> DataFrame:
    """Resolve each pair to its ``words`` and its prefix and suffix counts.

    The counts are returned in ``heads`` and ``tails``, ordered by split position.
    """
    prefixes_df = shorter_df.select(
        col("id").alias("left"), "stratum", "words", "heads"
    )
    suffixes_df = shorter_df.select("id", F.slice("words", -1, 1), "tails").toDF(
        "right", "end", "tails"
    )
    return join_lookup(
        join_lookup(pairs_df, prefixes_df, ["left"]), suffixes_df, ["right"]
    ).select(
        "id",
        "stratum",
        "count",
        concat("words", "end").alias("words"),
        concat("heads", array("count")).alias("heads"),
        concat(array("count"), "tails").alias("tails"),
    )


def _min_split_score() -> Column:
    def score_split(split: Column) -> Column:
        head = col("heads")[split - 1]
        tail = col("tails")[split]
        numerator = col("count").cast(_EXACT_DECIMAL_TYPE) * (2 * _SCORE_SCALE)
        return struct(
            call_function(
                "div",
                numerator,
                head.cast(_EXACT_DECIMAL_TYPE) + tail.cast(_EXACT_DECIMAL_TYPE),
            ).alias("score"),
            split.alias("cut"),
            head.alias("head_count"),
            tail.alias("tail_count"),
        )

    return array_min(transform(sequence(lit(1), size("words") - 1), score_split))
