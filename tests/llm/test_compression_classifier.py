"""Test the compression classifier, evaluating it on held-out documents."""

import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import col, when

from casetide.llm import compression_classifier, jobs
from tests.llm import corpus
from tests.llm.corpus import create_df, generate_words, generate_text
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(seed, n_words: int) -> str:
    """Generate synthetic, intentionally corrupted text."""
    return "### ".join(generate_words(seed, n_words)).upper()


@pytest.fixture(scope="module")
def scores(spark, sample_dir):
    return jobs.compression_scores(spark, sample_dir).cache()


def test_held_out_scores_are_accurate_and_calibrated(spark, sample_dir, scores):
    rows = scores.join(jobs.read_table(spark, sample_dir, "labels"), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    assert np.mean([row.predicted for row in held_out_rows if row.quality == 1]) > 0.97
    assert np.mean([row.predicted for row in held_out_rows if row.quality == 0]) < 0.25
    assert np.mean([(row.score - row.quality) ** 2 for row in held_out_rows]) < 0.04


def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, sample_dir, scores
):
    docs_df, labels_df = (
        jobs.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_label = when(jobs.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    rescored_df = jobs.with_quality_scores(
        docs_df.select("doc_id", "text").repartition(5),
        labels_df.withColumn("quality", flipped_label),
    )
    assert_same_rows(
        rescored_df.select("doc_id", "score"), scores.select("doc_id", "score")
    )


def test_scoring_uses_full_text_and_handles_edge_case_rows(spark):
    examples = [
        (i, generate_text(i, 300) if i % 4 else generate_corrupted_text(i, 300))
        for i in range(200)
    ]
    labels = [(i, int(i % 4 > 0)) for i in range(200)] + [
        (None, 1),
        (1, 0),
        (2, None),
        (999, 7),
    ]
    model = compression_classifier.fit(
        create_df(spark, examples * 2),
        create_df(spark, labels, LABELS_SCHEMA),
        max_sample=150,
    )
    texts = [
        generate_text("a", 400) + generate_corrupted_text("a", 50_000),
        generate_corrupted_text("b", 400) + generate_text("b", 50_000),
    ]
    rows = [*enumerate([*texts, *corpus.EDGE_CASE_TEXTS]), (None, texts[1])]
    docs_df = corpus.add_conflicting_columns(create_df(spark, rows), "score", "saved")
    scored_df = compression_classifier.score(docs_df, model)
    assert (
        scored_df.columns == docs_df.columns
        and "Exchange" not in corpus.get_executed_plan(scored_df)
    )
    score_by_id = {row.doc_id: row.score for row in scored_df.collect()}
    assert score_by_id[0] < 0.1 and score_by_id[1] == score_by_id[None] > 0.9
    assert (
        score_by_id[2]
        == score_by_id[3]
        == model.good_share
        == pytest.approx(0.75, abs=0.05)
    )
    assert all(0 <= value <= 1 for value in score_by_id.values())


@pytest.mark.parametrize(
    ("n_docs", "labels", "expected"),
    [(0, [(0, 1)], None), (3, [], 0.5), (3, [(0, 1), (1, 1)], 0.75)],
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    spark, n_docs, labels, expected
):
    docs_df = create_df(spark, [(i, generate_text(i, 30)) for i in range(n_docs)])
    model = compression_classifier.fit(docs_df, create_df(spark, labels, LABELS_SCHEMA))
    scored_df = compression_classifier.score(docs_df, model)
    assert_same_rows(scored_df.select("score"), [(expected,)] * n_docs)


def test_dictionaries_and_scores_match_zstandard_reference(spark):
    def split_blocks(text: str) -> list[bytes]:
        return [text.encode()[i : i + 1024] for i in range(0, len(text.encode()), 1024)]

    def get_compressed_size(text: str, dictionary: bytes) -> int:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(3, zstd_dict, write_dict_id=False)
        return sum(len(compressor.compress(block)) for block in split_blocks(text))

    def compute_logit(text: str, pair) -> float:
        bytes_saved = get_compressed_size(text, pair.bad) - get_compressed_size(
            text, pair.good
        )
        margin = (bytes_saved + 200 * pair.typical_margin) / (len(text.encode()) + 200)
        return pair.slope * margin + pair.intercept

    texts = [
        generate_text(i, 4000) if i % 2 else generate_corrupted_text(i, 4000)
        for i in range(12)
    ]
    docs_df = create_df(spark, enumerate(texts))
    labels_df = create_df(spark, enumerate([0, 1] * 6), LABELS_SCHEMA)
    model = compression_classifier.fit(docs_df, labels_df, dictionary_sample=1)
    label_by_dictionary = {
        zstandard.train_dictionary(
            2**16, split_blocks(text), k=256, d=8, level=3
        ).as_bytes(): i
        % 2
        for i, text in enumerate(texts)
    }
    assert [
        (label_by_dictionary[p.good], label_by_dictionary[p.bad]) for p in model.pairs
    ] == [(1, 0)] * 2
    logits = np.array(
        [[compute_logit(text, pair) for pair in model.pairs] for text in texts]
    ).mean(1)
    scored_df = compression_classifier.score(docs_df, model).select("doc_id", "score")
    assert_same_rows(scored_df, enumerate((1 / (1 + np.exp(-logits))).tolist()))
    with pytest.raises(ValueError, match="positive"):
        compression_classifier.fit(docs_df, labels_df, dictionary_sample=0)


def test_platt_scaling_recovers_logistic_parameters_and_handles_ties():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 0.1, 20_000)
    is_good = rng.random(len(margins)) < 1 / (1 + np.exp(-(30 * margins + 1)))
    assert compression_classifier.fit_platt_scaling(margins, is_good) == pytest.approx(
        (30, 1), rel=0.1
    )
    tied_params = compression_classifier.fit_platt_scaling(
        np.zeros(4), np.arange(4) < 2
    )
    assert tied_params == pytest.approx((0, 0))
