"""Tests for text metrics against a Python reference, and for the false rejection rate bound."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, takewhile

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from casetide.llm import jobs, quality_rules
from tests.llm import corpus
from tests.llm.corpus import create_df, generate_text, split_words
from tests.support import assert_same_rows

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LABELS_SCHEMA = "doc_id long, quality int"


def compute_expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def create_symbol_counts_df(spark, rows):
    """Build metrics for 1,000-character documents from (doc_id, lang, n_symbols) rows."""
    defaults = dict(
        n_words=200, word_chars=1000, n_lines=1, n_dup_lines=0, n_repeat_words=0
    )
    metrics_df = create_df(spark, rows, "doc_id long, lang string, n_symbols long")
    return metrics_df.withColumns(
        {name: lit(n) for name, n in (defaults | {"n_capitals": 0}).items()}
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(0)
    ngram = generate_text("eight", 8)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *("x " * n for n in (7, 8, 9, 30)),
        f"{ngram} {generate_text('long', 100_000)} {ngram}",
        f"{ngram}\n{ngram} \n{ngram.upper()}\n \n \n{ngram}",
        *("".join(rng.choices(["a ", "b ", "a\n", "<|>\t"], k=150)) for _ in range(40)),
    ]
    docs = corpus.add_conflicting_columns(
        create_df(spark, enumerate(texts)), "n_words", "words"
    )
    metrics_df = quality_rules.with_quality_metrics(docs)
    assert not corpus.uses_python_udf(metrics_df)
    expected = [
        (i, "mine", *compute_expected_counts(text)) for i, text in enumerate(texts)
    ]
    assert_same_rows(metrics_df.select("doc_id", "words", *COUNT_COLUMNS), expected)


def test_job_reports_counts_and_base_checks(spark, sample_dir):
    expected = []
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        counts = compute_expected_counts(doc["text"])
        base_failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        expected.append((doc["doc_id"], *counts, base_failed))
    result = jobs.rule_verdicts(spark, sample_dir, max_false_rejection=0.2)
    assert_same_rows(result.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected)
    assert result.filter("kept AND base_failed").isEmpty()
    labelled = result.join(jobs.read_table(spark, sample_dir, "labels"), "doc_id")
    assert {
        row.quality for row in labelled.filter("NOT kept AND NOT base_failed").collect()
    } == {0}


@pytest.mark.parametrize(("rate", "level"), [(0.0125, 0.003), (0.25, 0.05)])
def test_max_allowed_rejections_matches_exact_binomial_tail(spark, rate, level):
    def compute_expected(n: int) -> int:
        p = Fraction(str(rate))
        tails = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return len(list(takewhile(lambda tail: tail <= level, tails))) - 1

    sample_sizes = [0, 1, 10, 11, 461, 462, 1000, 3000]
    allowed = quality_rules.max_allowed_rejections(col("n"), rate, level).alias(
        "allowed"
    )
    result = create_df(spark, [(n,) for n in sample_sizes], "n long").select(
        "n", allowed
    )
    assert_same_rows(result, [(n, compute_expected(n)) for n in sample_sizes])


def test_true_false_rejection_rate_is_bounded_in_every_stratum(spark):
    # Good documents have 1 to 200 symbols and bad ones 150 to 250, so optimizing for accuracy
    # alone would set the cutoff at 150 and reject a quarter of the good documents.
    rng, rows, labels = random.Random(1), [], []
    for i in range(30_000):
        is_good = i // 20 % 2
        rows.append(
            (i, f"l{i % 20}", rng.randint(1, 200) if is_good else rng.randint(150, 250))
        )
        labels.append((i, is_good))
    cutoffs = quality_rules.calibrate_cutoffs(
        create_symbol_counts_df(spark, rows),
        create_df(spark, labels, LABELS_SCHEMA),
        max_false_rejection=0.4,
    ).collect()
    true_rates = [1 - row.cutoff / 0.2 for row in cutoffs if row.rule == "symbols"]
    assert len(true_rates) == 20 and all(0.02 < rate <= 0.1 for rate in true_rates)
    assert all(row.cutoff is None for row in cutoffs if row.rule != "symbols")


def test_applies_only_base_checks_to_strata_with_too_few_labels(spark):
    large_stratum = [(i, None, 10 if i < 500 else 300) for i in range(520)]
    small_stratum = [
        (i, "rare", 10 if i < 1020 else 300) for i in range(1000, 1030)
    ] * 50
    unlabelled = [
        (2000, None, 155),
        (2001, None, 156),
        (2002, "new", 900),
        (None, None, 300),
    ]
    labels = [(i, int(n < 100)) for i, _, n in large_stratum + small_stratum]
    labels += [(2000, 0), (2000, 1), (2001, None)]
    metrics_df = create_symbol_counts_df(
        spark, large_stratum + small_stratum + unlabelled
    )
    metrics_df = corpus.add_conflicting_columns(metrics_df, "kept", "rule")
    cutoffs = quality_rules.calibrate_cutoffs(
        metrics_df, create_df(spark, labels, LABELS_SCHEMA)
    )
    result = quality_rules.apply_quality_rules(metrics_df, cutoffs)
    assert result.count() == metrics_df.count() and not corpus.uses_python_udf(result)
    assert_same_rows(
        result.filter("NOT kept").select("doc_id", "failed_rules"),
        [(i, ["symbols"]) for i in [*range(500, 520), 2001, None]],
    )


@pytest.mark.parametrize(
    "texts", [[], [*corpus.EDGE_CASE_TEXTS, generate_text(1, 19), generate_text(1, 20)]]
)
def test_applies_only_base_checks_without_labels(spark, texts):
    docs = create_df(spark, enumerate(texts)).withColumn("lang", lit("en"))
    metrics_df = quality_rules.with_quality_metrics(docs)
    cutoffs = quality_rules.calibrate_cutoffs(
        metrics_df, create_df(spark, [], LABELS_SCHEMA)
    )
    assert_same_rows(
        quality_rules.apply_quality_rules(metrics_df, cutoffs).select("doc_id", "kept"),
        [(i, len(split_words(text)) >= 20) for i, text in enumerate(texts)],
    )
