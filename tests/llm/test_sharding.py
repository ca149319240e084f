"""Tests for shuffling against a reference Fisher-Yates implementation, and for shard output."""

import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    array_repeat,
    col,
    lit,
    repeat,
    sequence,
    spark_partition_id,
    transform,
    xxhash64,
)

from casetide.llm import jobs
from casetide.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm import corpus
from tests.llm.corpus import create_df
from tests.support import assert_same_rows


def assert_shards_balanced_and_contiguous(rows, n_shards):
    shard_sizes = Counter(row.shard for row in rows)
    counts = [shard_sizes[shard] for shard in range(n_shards)]
    assert max(counts) - min(counts) <= 1
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot) for shard in range(n_shards) for slot in range(counts[shard])
    ]


def test_fisher_yates_expression_matches_reference_implementation(spark):
    def hash_step(step):
        return xxhash64("size", step)

    sizes = create_df(spark, [(n,) for n in [*range(1, 70), 30_000]], "size long")
    random_values_col = transform(sequence(lit(0), col("size") - 1), hash_step)
    # Swapping each item with its predecessor produces the longest possible swap chain.
    longest_chain = fisher_yates(col("size"), lambda step: step - 1)
    shuffles = sizes.select(
        random_values_col, fisher_yates(col("size"), hash_step), longest_chain
    )
    for random_values, positions, chain_positions in shuffles.collect():
        items = list(range(len(random_values)))
        for i, value in enumerate(random_values):
            j = value % (i + 1)
            items[i], items[j] = items[j], items[i]
        assert [items[pos] for pos in positions] == list(range(len(items)))
        assert chain_positions == [len(items) - 1, *range(len(items) - 1)]


def test_permutations_are_uniformly_distributed(spark):
    permutation = fisher_yates(lit(4), lambda step: xxhash64("id", step))
    counts = [n for _, n in spark.range(24_000).groupBy(permutation).count().collect()]
    assert len(counts) == 24 and 850 < min(counts) and max(counts) < 1150


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    docs = create_df(
        spark, [(i, "the same text" if i % 3 else f"text {i}") for i in range(2003)]
    )

    def collect_shuffled(df, seed):
        shuffled = shuffle_into_shards(df, 5, seed, bucket_bytes=30_000)
        assert not corpus.uses_python_udf(shuffled)
        return shuffled.withColumn("task", spark_partition_id()).collect()

    baseline = collect_shuffled(docs, 1)
    assert_shards_balanced_and_contiguous(baseline, 5)
    assert (
        baseline
        == collect_shuffled(docs.repartition(7), 1)
        != collect_shuffled(docs, 2)
    )
    assert max(Counter(row.task for row in baseline).values()) < 160
    assert 900 < sum(a.doc_id < b.doc_id for a, b in zip(baseline, baseline[1:])) < 1100


def test_bucket_size_accounts_for_wide_non_text_columns(spark):
    docs = spark.range(400).select(
        col("id").alias("doc_id"),
        lit("short").alias("text"),
        repeat(lit("x"), 5000).cast("binary").alias("page.body"),
        array_repeat(lit("eight by"), 500).alias("tags"),
    )
    shuffled = shuffle_into_shards(docs, 2, bucket_bytes=250_000)
    buckets = shuffled.groupBy(spark_partition_id()).count().collect()
    assert max(bucket["count"] for bucket in buckets) * 10_000 < 2 * 250_000


def test_heavily_duplicated_row_does_not_cause_skew(spark):
    rows = [(i // 2, "drawn twice") for i in range(2000)] + [(None, None)] * 1000

    def collect_shuffled(df):
        shuffled = shuffle_into_shards(df, 5, bucket_bytes=30_000)
        return shuffled.withColumn("task", spark_partition_id()).collect()

    shuffled_rows = collect_shuffled(create_df(spark, rows))
    assert_shards_balanced_and_contiguous(shuffled_rows, 5)
    assert_same_rows([(row.doc_id, row.text) for row in shuffled_rows], rows)
    assert shuffled_rows == collect_shuffled(create_df(spark, rows).repartition(7))
    assert max(Counter(row.task for row in shuffled_rows).values()) < 160
    assert (
        min(Counter(row.shard for row in shuffled_rows if row.text is None).values())
        > 160
    )
    assert len({(row.doc_id, row.task) for row in shuffled_rows if row.text}) > 1900


@pytest.mark.parametrize("n_rows", [0, 3, 11])
def test_writes_all_edge_case_rows(spark, output_dir, n_rows):
    rows = [
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
        (None, None),
        (8, "w " * 10**6),
    ]
    rows = [*rows, *enumerate(corpus.EDGE_CASE_TEXTS)][:n_rows]
    docs = corpus.add_conflicting_columns(
        create_df(spark, rows), "shard", "slot", "bucket", "count"
    )
    written = write_shards(shuffle_into_shards(docs, 4), output_dir)
    assert_shards_balanced_and_contiguous(written.collect(), 4)
    assert_same_rows(
        written.select("doc_id", "text", "bucket"), [(*row, "mine") for row in rows]
    )


def test_job_manifest_matches_shard_files_in_slot_order(spark, sample_dir, output_dir):
    manifest = (
        jobs.shuffled_shards(spark, sample_dir, output_dir)
        .orderBy("shard", "slot")
        .collect()
    )
    assert_shards_balanced_and_contiguous(manifest, 8)
    paths = sorted(Path(output_dir).glob("shard=*/*.parquet"))
    written_ids = [
        row["doc_id"] for path in paths for row in pq.read_table(path).to_pylist()
    ]
    assert written_ids == [row.doc_id for row in manifest]
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    assert {(row.doc_id, row.size, row.text_crc32) for row in manifest} == {
        (d["doc_id"], len(d["text"].encode()) + 1, zlib.crc32(d["text"].encode()))
        for d in docs
    }
