"""Jobs that run each operator on a full table of a data directory, with production settings.

The directory holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from casetide.llm import (
    bpe,
    collocations,
    compression_classifier,
    mixing,
    near_duplicates,
    packing,
    passages,
    periodic_runs,
    quality_rules,
    sharding,
    site_templates,
    vector_duplicates,
)
from casetide.llm.columns import text_or_empty
from casetide.llm.minhash import MinHash
from casetide.llm.nearest_neighbours import NeighbourIndex
from casetide.llm.storage import new_folder_path, stored

__all__ = [
    "rule_verdicts",
    "compression_scores",
    "texts_without_repeats",
    "near_duplicate_documents",
    "page_texts",
    "source_mixture",
    "packed_sequences",
    "near_duplicate_vectors",
    "token_digests",
    "shuffled_shards",
    "nearest_embeddings",
    "top_collocations",
    "texts_without_loops",
]

# Minimum score for a document to be classified as good.
MIN_SCORE = 0.3

# Default mixing recipe. Unlisted sources count as web text; a domain's sources have equal weight.
SOURCE_DOMAINS = {
    "src1": "books",
    "src2": "books",
    "src3": "books",
    "src4": "science",
    "src5": "science",
    "src6": "science",
}
DOMAIN_WEIGHTS = {"web": 0.7, "books": 0.15, "science": 0.15}
OTHER_DOMAIN_WEIGHT = 0.05
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.02


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the deterministic 20% of doc_ids whose labels are held out for classifier evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def with_quality_scores(
    docs: DataFrame, labels: DataFrame, max_sample: int = 20_000
) -> DataFrame:
    """Fit a classifier on the labels that are not held out, and score all documents."""
    model = compression_classifier.fit(
        docs, labels.filter(~is_held_out()), max_sample=max_sample
    )
    return compression_classifier.score(docs, model)


def mix_with_default_recipe(
    docs: DataFrame,
    total_tokens: int | None = None,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Mix the documents by domain, then language, then source, counting words as tokens.

    A missing or null ``domain`` defaults to the domain of the document's source.
    """
    level_weights = {
        "domain": mixing.map_column_values(
            "domain", DOMAIN_WEIGHTS, OTHER_DOMAIN_WEIGHT
        ),
        "lang": mixing.map_column_values(
            "lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT
        ),
        "source": lit(1.0),
    }
    explicit_domain = [col("domain").cast("string")] if "domain" in docs.columns else []
    domain = coalesce(
        *explicit_domain, mixing.map_column_values("source", SOURCE_DOMAINS, "web")
    )
    with_domains = docs.withColumn("domain", domain)
    return mixing.mix_documents(
        with_domains, mixing.Recipe(level_weights, total_tokens, max_epochs, seed)
    )


def tokenize_documents(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Return each row's doc_id, n_tokens, checksums of the ids and decoded text, and token_ids."""
    tokenizer = bpe.Tokenizer(bpe.read_ranks(ranks_file))
    token_ids = col("trip.token_ids")
    return docs.select("doc_id", tokenizer.round_trip("text").alias("trip")).select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
        token_ids,
    )


def rule_verdicts(
    spark: SparkSession,
    data_dir: str,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Apply quality rules calibrated to bound the false rejection rate in each stratum."""
    docs = read_table(spark, data_dir, "documents")
    texts = docs.select("doc_id", "text", col(stratum).alias("stratum"))
    metrics = stored(quality_rules.with_quality_metrics(texts).drop("text"))
    cutoffs = quality_rules.calibrate_cutoffs(
        metrics,
        read_table(spark, data_dir, "labels"),
        "stratum",
        max_false_rejection=max_false_rejection,
        confidence=confidence,
    )
    return quality_rules.apply_quality_rules(metrics, cutoffs, "stratum").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def compression_scores(
    spark: SparkSession, data_dir: str, max_sample: int = 20_000
) -> DataFrame:
    """Score every document's quality with the compression classifier.

    The classifier is trained on at most ``max_sample`` labelled documents, none of them held out.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return with_quality_scores(docs, labels, max_sample).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def texts_without_repeats(
    spark: SparkSession, data_dir: str, min_words: int = 50
) -> DataFrame:
    """Remove long passages that are exact or near duplicates of text in an earlier document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return passages.remove_repeated_passages(docs, min_words)


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Cluster near-duplicate documents by shingle similarity, keeping the first per cluster."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.cluster_documents(docs, MinHash(shingle_words, threshold))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, removing site templates and other boilerplate."""
    extracted = site_templates.extract_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    total_tokens: int | None = None,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Sample documents to match the target share of words per domain, language and source."""
    docs = read_table(spark, data_dir, "documents")
    return mix_with_default_recipe(docs, total_tokens, max_epochs, seed)


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    length: int = 2048,
    ranks_file: str | None = None,
) -> DataFrame:
    """Tokenize and pack all documents into training sequences, written to a new directory."""
    tokenizer = bpe.Tokenizer(bpe.read_ranks(ranks_file))
    sequences = packing.pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer, length
    )
    return packing.write_sequences(sequences, output_dir or new_folder_path(spark))


def near_duplicate_vectors(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity, keeping the first per cluster."""
    return vector_duplicates.cluster_vectors(
        read_table(spark, data_dir, "embeddings"), threshold
    )


def token_digests(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return checksums of its token ids and decoded text."""
    return tokenize_documents(
        read_table(spark, data_dir, "documents"), ranks_file
    ).drop("token_ids")


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Write all documents to a new directory as randomly shuffled shards, and return a manifest.

    Shards are balanced by row count, as recorded in ``law``. Changing the shard count reassigns
    all rows, so ``grown_shard``, a row's shard after one more is added, is null.
    """
    docs = read_table(spark, data_dir, "documents")
    shuffled = sharding.shuffle_into_shards(docs, n_shards, seed)
    return sharding.write_shards(shuffled, output_dir or new_folder_path(spark)).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Index all embeddings, and find each query's ``k`` nearest neighbours by inner product.

    Queries are the rows whose vec_id is divisible by ``query_every``. Self-matches are excluded.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % query_every == 0)
    return NeighbourIndex.build(embeddings).search(queries, k)


def top_collocations(
    spark: SparkSession,
    data_dir: str,
    min_count: int = 30,
    max_words: int = 4,
    limit: int = 2000,
) -> DataFrame:
    """Rank each language's frequent phrases by association strength.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its left and right parts at the
    lowest-scoring split, and ``n`` is the language's total word count.
    """
    docs = read_table(spark, data_dir, "documents")
    phrases = collocations.mine_collocations(docs, min_count, max_words)
    return collocations.top_collocations_per_language(phrases, limit).select(
        "lang",
        col("rank").cast("long").alias("rank"),
        "phrase",
        col("count").alias("a"),
        col("head_count").alias("l"),
        col("tail_count").alias("r"),
        col("n_words").alias("n"),
        "score",
    )


def texts_without_loops(
    spark: SparkSession, data_dir: str, min_length: int = 6, min_turns: int = 4
) -> DataFrame:
    """List each document's periodic runs of words, and collapse each run to a single period."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return periodic_runs.collapse_runs(docs, min_length, min_turns)
