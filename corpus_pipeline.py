"""Convert raw documents to token ids: filter by quality, deduplicate, mix and tokenize.

Each stage takes a session, the previous stage's output and the data folder. All but the last
return only the columns of ``documents``. See the operators in ``casetide.llm`` for how nulls,
empty texts and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from casetide.llm import jobs, near_duplicates, passages
from casetide.llm.storage import passing_results, scratch, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a compression classifier trained on the labels in ``sf_dir``."""
    scored_df = jobs.with_quality_scores(docs, jobs.read_table(spark, sf_dir, "labels"))
    return scored_df.filter(col("score") >= jobs.MIN_SCORE).select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id per near-duplicate cluster (80% similarity on 5-word shingles)."""
    return near_duplicates.drop_near_duplicates(docs.select(*COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words found in an earlier document; drop documents this empties."""
    has_removed_words = col("n_removed_words") > 0
    n_chars = when(has_removed_words, length("text")).otherwise(col("n_chars"))
    return (
        passages.remove_repeated_passages(docs.select(*COLUMNS))
        .filter(~has_removed_words | (col("text") != ""))
        .withColumn("n_chars", n_chars)
        .select(*COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus to the same size using the default source mix, with one row per sample."""
    return jobs.mix_with_default_recipe(docs).select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with checksums of the ids and the decoded text."""
    return jobs.tokenize_documents(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch(spark) as materialize:
        for _, stage in intermediate_stages:
            with passing_results(spark):
                docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
