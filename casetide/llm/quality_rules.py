"""Quality rules with cutoffs calibrated to bound the false rejection rate. Runs entirely in the JVM.

Implements "Learn then Test" (Angelopoulos et al., 2021). Within each stratum (e.g. a language), a
rule's cutoff is certified if an exact binomial test on the good documents of a labelled holdout
set rules out a true false rejection rate above the rule's share of the overall limit. Stricter
cutoffs reject more documents, so the tests for one rule use fixed-sequence testing and need no
multiple testing correction. A Bonferroni correction is applied across rules and strata.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    exp,
    floor,
    get,
    inline,
    lag,
    least,
    length,
    lit,
    log,
    map_entries,
    map_from_arrays,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from casetide.llm.columns import (
    WORD_PATTERN,
    doc_id,
    let,
    with_lookup_columns,
    text_or_empty,
    get_valid_labels,
)
from casetide.llm.storage import scratch, stored

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Rule name -> (numerator, denominator). A document fails a rule if the ratio exceeds the cutoff.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
# Cutoffs are quantized to multiples of 1 / _GRID_STEPS.
_GRID_STEPS = 1000


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the metrics used by the rules, computed over the full text. Null text is treated as empty.

    - ``n_words``: number of words. ``word_chars``: number of code points in those words.
    - ``n_symbols``: characters matching ``SYMBOL_PATTERN``. ``n_capitals``: upper-case letters.
    - ``n_lines``: lines containing a word. ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once.
    """
    text = text_or_empty()
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column, lines: Column) -> dict[str, Column]:
        return {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
        }

    def to_metrics_struct(tokenized: Column) -> Column:
        metrics = build_metrics(tokenized["words"], tokenized["lines"])
        return struct(
            *(metric.cast("long").alias(name) for name, metric in metrics.items())
        )

    # Emit the metrics from a generator (inline) so they are evaluated once, regardless of later use.
    metrics_array = transform(
        array(struct(words.alias("words"), lines.alias("lines"))), to_metrics_struct
    )
    return docs.drop(*build_metrics(words, lines)).select("*", inline(metrics_array))


def _count_repeated_words(words: Column) -> Column:
    width = lit(REPEAT_WINDOW)
    starts = sequence(lit(1), size(words) - width + 1)
    ngrams = transform(starts, lambda i: array_join(F.slice(words, i, width), " "))

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["text"].isin(
                get(sorted_entries, i - 1)["text"], get(sorted_entries, i + 1)["text"]
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), width)
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeats(ngrams: Column) -> Column:
        entries = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("text"), i.alias("start"))
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates,
            let(let(sort_array(entries), find_duplicate_starts), count_covered_words),
        )

    return coalesce(when(size(words) > width, let(ngrams, count_repeats)), lit(0))


def _fails_base_checks() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _quantize_rule_ratios() -> Column:
    """Return a map from rule name to the document's ratio, rounded up to whole grid steps."""
    steps = (
        ceil(try_divide(col(numer) * _GRID_STEPS, denom))
        for numer, denom in RULES.values()
    )
    return map_from_arrays(lit(list(RULES)), array(*steps))


def max_allowed_rejections(n_good: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(n_good, rate) <= k) <= alpha, or -1 if there is none."""

    def make_state(log_pmf: Column, cdf: Column, max_k: Column) -> Column:
        return struct(log_pmf.alias("log_chance"), cdf.alias("total"), max_k.alias("k"))

    def add_term(acc: Column, k: Column) -> Column:
        cdf = acc["total"] + exp(acc["log_chance"])
        pmf_ratio = (n_good - k) / (k + 1) * (rate / (1 - rate))
        max_k = when(cdf <= alpha, k).otherwise(acc["k"])
        return make_state(acc["log_chance"] + log(pmf_ratio), cdf, max_k)

    k_values = sequence(lit(0).cast("long"), floor(n_good * rate))
    initial_state = make_state(
        n_good * math.log1p(-rate), lit(0.0), lit(-1).cast("long")
    )
    return aggregate(k_values, initial_state, add_term)["k"]


def calibrate_cutoffs(
    metrics_df: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    label_col: str = "quality",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return one row per ``stratum`` and ``rule`` with its ``cutoff`` and supporting holdout counts.

    With probability ``confidence``, simultaneously for all strata, the combined rules reject at
    most a ``max_false_rejection`` fraction of the good documents that pass the base checks. This
    assumes the labelled documents are a random sample of their stratum.

    Selects the certified cutoff with the fewest holdout errors, breaking ties by the most lenient,
    and places it midway to the next observed ratio. The cutoff is null if there are too few labels
    or no cutoff reduces the errors. Conflicting labels and labels other than 1 (good) and 0 are
    ignored. Duplicate rows are counted once. A null stratum is treated as its own group.
    """
    if not (0 < max_false_rejection < 1 and 0.5 < confidence < 1):
        raise ValueError("the limit must lie in (0, 1) and the confidence in (0.5, 1)")
    candidates = metrics_df.filter(~_fails_base_checks()).select(
        doc_id(),
        col(stratum_col).alias("stratum"),
        map_entries(_quantize_rule_ratios()).alias("steps"),
    )
    histogram = (
        candidates.distinct()
        .join(get_valid_labels(labels, label_col), "doc_id")
        .select("stratum", "is_good", inline("steps").alias("rule", "step"))
        .groupBy("stratum", "rule", "step")
        .agg(count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad"))
    )
    with scratch(metrics_df.sparkSession) as store:
        histogram = store(histogram)
        n_tests = histogram.select("stratum", "rule").distinct().count()
        alpha = (1 - confidence) / max(n_tests, 1)
        return stored(
            _choose_cutoffs(histogram, max_false_rejection / len(RULES), alpha)
        )


def _choose_cutoffs(histogram: DataFrame, rate: float, alpha: float) -> DataFrame:
    step_desc_window = Window.partitionBy("stratum", "rule").orderBy(desc("step"))
    good_above, bad_above = (
        F.sum(c).over(step_desc_window) - col(c) for c in ("good", "bad")
    )
    candidate = struct(
        (bad_above - good_above).alias("gain"),
        floor((col("step") + lag("step").over(step_desc_window)) / 2).alias("step"),
        good_above.alias("good"),
        bad_above.alias("bad"),
    )
    tests = (
        histogram.withColumn("option", candidate)
        .groupBy("stratum", "rule")
        .agg(F.sum("good").alias("n_good"), collect_list("option").alias("options"))
        .withColumn("n_allowed", max_allowed_rejections(col("n_good"), rate, alpha))
    )
    best = array_max(
        F.filter("options", lambda o: (o["good"] <= col("n_allowed")) & (o["gain"] > 0))
    )
    return tests.select(
        "stratum",
        "rule",
        (best["step"] / _GRID_STEPS).alias("cutoff"),
        "n_good",
        "n_allowed",
        best["good"].alias("n_good_rejected"),
        best["bad"].alias("n_bad_rejected"),
    )


def apply_quality_rules(
    metrics_df: DataFrame, cutoffs: DataFrame, stratum_col: str = "lang"
) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` (rules whose cutoff the row exceeds) and ``kept``.

    A text fails the base checks if it has fewer than 20 words or over 30% of its words are in
    repeated 8-grams. Only the base checks apply to strata without cutoffs. Duplicate rows are
    evaluated independently, and empty input returns an empty DataFrame.
    """
    limit = struct("rule", F.round(col("cutoff") * _GRID_STEPS).alias("step"))
    limits = cutoffs.groupBy("stratum").agg(
        sort_array(collect_list(limit)).alias("limits")
    )

    def evaluate_rules(lookup_row: Column) -> dict[str, Column]:
        exceeded = F.filter(
            lookup_row["limits"],
            lambda x: _quantize_rule_ratios()[x["rule"]] > x["step"],
        )
        failed_rules = coalesce(exceeded["rule"], array().cast("array<string>"))
        passes_all = ~_fails_base_checks() & (size(failed_rules) == 0)
        return {
            "base_failed": _fails_base_checks(),
            "kept": passes_all,
            "failed_rules": failed_rules,
        }

    return with_lookup_columns(
        metrics_df, {"stratum": col(stratum_col)}, limits, evaluate_rules
    )
