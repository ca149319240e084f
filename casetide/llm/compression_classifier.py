"""Score text quality by comparing compression with dictionaries of good and bad examples.

One zstandard dictionary is trained per class. A dictionary helps most at the start of a frame, so
the full text is compressed in separate blocks to weight every part equally. A text's margin is
the bytes saved per input byte, which Platt scaling converts to a probability.

The labelled sample is split into two folds. Each fold trains a pair of dictionaries that is
calibrated on the other fold, and a text's log odds are averaged over both pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, length, lit, when, xxhash64

from casetide.llm.batches import map_batches, sliced_udf
from casetide.llm.columns import doc_id, seeded_sample, text_or_empty, get_valid_labels
from casetide.llm.storage import scratch

BLOCK_BYTES = 1024
DICTIONARY_BYTES = 2**16
_COMPRESSION_LEVEL = 3
# Smoothing prior: this many extra bytes at the median margin stabilize the scores of short texts.
_PRIOR_BYTES = 200


@dataclass(frozen=True)
class DictionaryPair:
    """One dictionary per class, and the linear calibration that maps margins to log odds."""

    good: bytes
    bad: bytes
    typical_margin: float
    slope: float
    intercept: float

    def log_odds(self, contents: list[bytes]) -> np.ndarray:
        saved = _bytes_saved(contents, self.good, self.bad)
        sizes = np.array([*map(len, contents)])
        margin = _smoothed_margin(saved, sizes, self.typical_margin)
        return self.slope * margin + self.intercept


@dataclass(frozen=True)
class CompressionClassifier:
    """A fitted model, under 300 kB regardless of corpus size."""

    pairs: tuple[DictionaryPair, ...]
    good_share: float


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_sample: int = 20_000,
    seed: int = 0,
    dictionary_sample: int = 2000,
) -> CompressionClassifier:
    """Fit a classifier on a seeded sample of at most ``max_sample`` labelled documents.

    Each dictionary is trained in a single task on the full text of at most ``dictionary_sample``
    of those documents. Calibration uses the full text of the entire sample.

    Labels other than 1 (good) and 0, conflicting labels and empty texts are ignored, and rows are
    deduplicated by doc_id. With fewer than two examples of either class, every text scores the
    smoothed fraction of good labels, which is 0.5 if there are no labels.
    """
    if min(max_sample, dictionary_sample) < 1:
        raise ValueError("the bounds of the sample must be positive")
    texts = docs.select(doc_id(), "text")
    train_fn = partial(_train_dictionary, n_rows=dictionary_sample)
    with scratch(docs.sparkSession) as store:
        labelled = get_valid_labels(labels, label_col).join(
            texts.select("doc_id").distinct(), "doc_id"
        )
        sampled_labels = seeded_sample(
            store(labelled), "doc_id", max_sample, seed
        ).toArrow()
        sampled_labels = sampled_labels.sort_by("is_good").append_column(
            "half", [np.arange(len(sampled_labels)) % 2]
        )
        sample = store(
            texts.join(
                broadcast(docs.sparkSession.createDataFrame(sampled_labels)), "doc_id"
            )
            .filter(col("text") != "")
            .groupBy(*sampled_labels.column_names)
            .agg(F.min("text").alias("text"))
        )
        fold_0 = sample.filter("half = 0")
        fold_1 = sample.filter("half = 1")
        pairs = _fit_dictionary_pair(fold_0, fold_1, train_fn), _fit_dictionary_pair(
            fold_1, fold_0, train_fn
        )
    good_share = (sum(sampled_labels["is_good"].to_pylist()) + 1) / (
        len(sampled_labels) + 2
    )
    return CompressionClassifier(tuple(filter(None, pairs)), good_share)


def score(docs: DataFrame, model: CompressionClassifier) -> DataFrame:
    """Add a ``score`` column with the probability that each document's full text is good.

    Null or empty texts fall back to the prior, the fraction of good labels. Duplicate rows get
    the same score, and empty input gives empty output. No shuffle is required.
    """
    if not model.pairs:
        return docs.withColumn("score", lit(model.good_share))

    def log_odds(texts: pa.Array) -> pa.Array:
        contents = texts.to_pylist()
        return pa.array(
            np.mean([pair.log_odds(contents) for pair in model.pairs], axis=0)
        )

    probability = 1 / (1 + exp(-sliced_udf(log_odds, "double")(_text_as_binary())))
    has_text = col("text") != ""
    return docs.withColumn(
        "score", when(has_text, probability).otherwise(model.good_share)
    )


def _fit_dictionary_pair(
    examples: DataFrame, held_out: DataFrame, train_fn: Callable[[DataFrame], bytes]
) -> DictionaryPair | None:
    good_dict = train_fn(examples.filter("is_good"))
    bad_dict = train_fn(examples.filter("NOT is_good"))
    bytes_saved_udf = sliced_udf(
        lambda texts: pa.array(_bytes_saved(texts.to_pylist(), good_dict, bad_dict)),
        "long",
    )
    metrics = held_out.select(
        "doc_id",
        "is_good",
        bytes_saved_udf(_text_as_binary()).alias("saved"),
        length(_text_as_binary()).alias("size"),
    )
    metrics = metrics.toArrow().sort_by("doc_id")
    is_good, saved, size = (
        metrics[name].to_numpy() for name in ("is_good", "saved", "size")
    )
    if not (good_dict and bad_dict and is_good.any() and not is_good.all()):
        return None
    median_margin = float(np.median(saved / size))
    slope, intercept = fit_platt_scaling(
        _smoothed_margin(saved, size, median_margin), is_good
    )
    return DictionaryPair(good_dict, bad_dict, median_margin, slope, intercept)


def fit_platt_scaling(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit a logistic curve's slope and intercept by Newton's method with step halving.

    Targets are smoothed away from 0 and 1 so that the weights stay finite for separable classes.
    """
    targets = (len(is_good) * is_good + 1) / (len(is_good) + 2)
    design = np.column_stack([margins, np.ones(len(margins))])

    def loss(weights: np.ndarray) -> float:
        return np.mean(np.logaddexp(0, design @ weights) - targets * (design @ weights))

    weights = np.zeros(2)
    while True:
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T * (probabilities * (1 - probabilities)) @ design
        step = np.linalg.lstsq(
            hessian, design.T @ (targets - probabilities), rcond=None
        )[0]
        while loss(weights + step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights + step) < 1e-12:
            return float(weights[0]), float(weights[1])
        weights += step


def _smoothed_margin(
    saved: np.ndarray, n_bytes: np.ndarray, prior_margin: float
) -> np.ndarray:
    return (saved + _PRIOR_BYTES * prior_margin) / (n_bytes + _PRIOR_BYTES)


def _text_as_binary() -> Column:
    return text_or_empty().cast("binary")


def _split_into_blocks(content: bytes) -> list[bytes]:
    return [content[i : i + BLOCK_BYTES] for i in range(0, len(content), BLOCK_BYTES)]


def _train_dictionary(examples: DataFrame, n_rows: int) -> bytes:
    """Train a dictionary on sampled examples, or use their raw text if it is too short to train."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = sorted(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        blocks = [block for _, content in rows for block in _split_into_blocks(content)]
        try:
            dictionary = zstandard.train_dictionary(
                DICTIONARY_BYTES, blocks, k=256, d=8, level=_COMPRESSION_LEVEL
            )
            yield {"dictionary": [dictionary.as_bytes()]}
        except zstandard.ZstdError:
            if sum(map(len, blocks)) > DICTIONARY_BYTES:
                raise
            yield {"dictionary": [b"".join(blocks)]}

    sample = seeded_sample(examples, "doc_id", n_rows, 1).select(
        xxhash64("doc_id"), _text_as_binary()
    )
    result = map_batches(
        sample.toDF("draw", "content").coalesce(1), train_partition, "dictionary binary"
    )
    return b"".join(row.dictionary for row in result.collect())


def _bytes_saved(
    contents: list[bytes], good_dict: bytes, bad_dict: bytes
) -> np.ndarray:
    """Return each text's compressed size with ``bad_dict`` minus its size with ``good_dict``."""
    return _compressed_sizes(contents, bad_dict) - _compressed_sizes(
        contents, good_dict
    )


def _compressed_sizes(contents: list[bytes], dictionary: bytes) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )

    def compressed_size(content: bytes) -> int:
        return sum(
            len(compressor.compress(block)) for block in _split_into_blocks(content)
        )

    return np.fromiter(map(compressed_size, contents), np.int64, len(contents))
