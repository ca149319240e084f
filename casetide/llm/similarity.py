"""Cluster similar text spans (documents or paragraphs) without materializing all candidate pairs.

1. Sketch every span, and deduplicate spans with identical words into a single node.
2. Bucket the nodes by MinHash band. Compute full shingle sets only for nodes that share a bucket.
3. Compare each node with its bucket's leader, and group the verified edges by connected component.
   This resolves a bucket of close duplicates in linear time, regardless of its size.
4. Split buckets that still contain several groups into blocks. Each task compares two blocks,
   skips members that are already connected, and returns only the edges that merge two groups.

Any two nodes in a bucket are therefore compared unless they are known to be connected. The cost of
the last step is proportional to the bucket size times the number of members outside its largest
group.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from casetide.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    map_slices,
    concat_ranges,
    matrix_to_list_array,
)
from casetide.llm.columns import doc_id, join_texts
from casetide.llm.components import connected_components, union_labels
from casetide.llm.minhash import MinHash
from casetide.llm.storage import Store
from casetide.llm.words import Spans, TokenizedTexts
from casetide.operators.joins import join_lookup

# Target block size in shingles. Each member adds a fixed overhead of _MEMBER_SHINGLES.
BLOCK_SHINGLES = 2**19
_MEMBER_SHINGLES = 512

SKETCH = "first int, size int, digest binary, n_shingles long, buckets array<long>"

SpanFinder = Callable[[TokenizedTexts], Spans]


def text_key() -> Column:
    """Return a hash of the text, used to distinguish different texts with the same doc_id."""
    return F.hash("text").alias("text_key")


def sketch_spans(words: TokenizedTexts, spans: Spans, minhash: MinHash) -> dict:
    """Return each span's position, word digest, shingle count and LSH buckets."""
    shingles, offsets = minhash.shingle_sets(words, spans)
    return {
        "first": spans.first - words.bounds[spans.row],
        "size": spans.size,
        "digest": words.digests(spans),
        "n_shingles": np.diff(offsets),
        "buckets": matrix_to_list_array(
            minhash.buckets(minhash.signatures(shingles, offsets))
        ),
    }


def sketch_documents(
    docs: DataFrame, find_spans: SpanFinder, minhash: MinHash
) -> DataFrame:
    """Return one row per span with its document keys and sketch."""

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        words = TokenizedTexts(batch["text"])
        spans = find_spans(words)
        doc_keys = {
            name: batch[name].take(spans.row) for name in ("doc_id", "text_key")
        }
        return doc_keys | sketch_spans(words, spans, minhash)

    texts = docs.select(doc_id(), text_key(), "text")
    return map_slices(
        texts, "text", sketch_batch, f"doc_id long, text_key int, {SKETCH}"
    )


def find_first_documents(
    docs: DataFrame,
    sketches: DataFrame,
    find_spans: SpanFinder,
    minhash: MinHash,
    store: Store,
) -> DataFrame:
    """Return each ``digest`` with ``first_doc``, the smallest doc_id in its group of similar spans.

    ``sketches`` is the materialized output of ``sketch_documents``. Digests that occur only in
    ``first_doc`` are omitted. Spans with no words or a null doc_id are ignored.
    """
    nodes = store(
        sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("digest", "buckets")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_doc"))
        .withColumn("node", monotonically_increasing_id())
    )
    followers = store(_get_bucket_followers(nodes))
    candidate_nodes = followers.select(
        explode(array("node", "leader")).alias("node")
    ).distinct()
    nodes_by_doc = nodes.join(candidate_nodes, "node").groupBy("doc_id")
    nodes_by_doc = store(
        nodes_by_doc.agg(collect_list(struct("digest", "node")).alias("nodes"))
    )
    shingle_sets = store(
        _compute_shingle_sets(join_texts(nodes_by_doc, docs), find_spans, minhash)
    )

    groups = connected_components(
        _link_to_leaders(followers, shingle_sets, minhash), store
    )
    cross_group_edges = store(
        _link_between_groups(followers, groups, shingle_sets, minhash)
    )
    if not cross_group_edges.isEmpty():
        groups = connected_components(groups.union(cross_group_edges), store)

    grouped_nodes = nodes.join(groups, "node", "left").select(
        "digest", "doc_id", "last_doc", coalesce("component", "node").alias("group")
    )
    doc_ranges = grouped_nodes.groupBy("group").agg(
        F.min("doc_id").alias("first_doc"), F.max("last_doc").alias("latest")
    )
    cross_doc_nodes = join_lookup(
        grouped_nodes, doc_ranges.filter("first_doc < latest"), ["group"]
    )
    return cross_doc_nodes.filter("first_doc < last_doc").select("digest", "first_doc")


def _get_bucket_followers(nodes: DataFrame) -> DataFrame:
    """Return one row per ``bucket`` and non-leader ``node``, with the ``leader`` (smallest node)."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    leaders = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("n")
    )
    multi_node_buckets = leaders.filter("n > 1").drop("n")
    return join_lookup(entries, multi_node_buckets, ["bucket"]).filter("node != leader")


def _compute_shingle_sets(
    texts: DataFrame, find_spans: SpanFinder, minhash: MinHash
) -> DataFrame:
    """Return the MinHash signature and full shingle set of each node in the ``nodes`` column."""

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        node_by_digest = {
            item["digest"]: item["node"]
            for item in batch["nodes"].flatten().to_pylist()
        }
        words = TokenizedTexts(batch["text"])
        spans = find_spans(words)
        nodes = np.array(
            [node_by_digest.pop(digest, -1) for digest in words.digests(spans)],
            np.int64,
        )
        shingles, offsets = minhash.shingle_sets(
            words, Spans(*(x[nodes >= 0] for x in spans))
        )
        return {
            "node": nodes[nodes >= 0],
            "n_shingles": np.diff(offsets),
            "signature": matrix_to_list_array(
                minhash.signatures(shingles, offsets).view(np.int32)
            ),
            "shingles": to_list_array(shingles.view(np.int64), offsets),
        }

    schema = "node long, n_shingles long, signature array<int>, shingles array<long>"
    return map_slices(texts, "text", shingle_batch, schema).dropDuplicates(["node"])


def _link_to_leaders(
    followers: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    leaders = shingle_sets.toDF(
        "leader", "leader_size", "leader_signature", "leader_shingles"
    )
    pairs = (
        followers.select("node", "leader")
        .distinct()
        .join(shingle_sets, "node")
        .join(leaders, "leader")
    )
    signature_matches = zip_with("signature", "leader_signature", lambda a, b: a == b)
    passes_prefilter = (
        size(array_remove(signature_matches, False)) >= minhash.least_agreement
    )
    n_shared = size(array_intersect("shingles", "leader_shingles")).cast("long")
    is_similar = minhash.is_similar(n_shared, col("n_shingles"), col("leader_size"))
    return pairs.filter(passes_prefilter & is_similar).select("node", "leader")


def _link_between_groups(
    followers: DataFrame, groups: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges that merge the groups of any two similar followers in the same bucket."""
    weighted_nodes = shingle_sets.join(groups, "node", "left").select(
        "node",
        coalesce("component", "node").alias("group"),
        (col("n_shingles") + _MEMBER_SHINGLES).alias("weight"),
    )
    members = followers.join(weighted_nodes, "node")

    # The largest group's blocks are numbered last and are never paired with each other.
    in_largest = col("group") == col("largest")
    n_outer = col("n_outer")
    n_inner = col("n_inner")
    node_hash = xxhash64("node")
    block = when(in_largest, n_outer + pmod(node_hash, n_inner)).otherwise(
        pmod(node_hash, n_outer)
    )
    n_paired_blocks = when(in_largest, n_outer).otherwise(n_outer + n_inner)
    block_pairs = (
        join_lookup(members, _find_unresolved_buckets(members), ["bucket"])
        .join(shingle_sets, "node")
        .withColumn("partner", explode(sequence(lit(0), n_paired_blocks - 1)))
        .select(
            "bucket",
            least(block, col("partner")).alias("low"),
            greatest(block, col("partner")).alias("high"),
            block.alias("block"),
            "group",
            "signature",
            "shingles",
        )
    )
    return block_pairs.groupBy("bucket", "low", "high").applyInArrow(
        lambda block_pair: _compare_blocks(block_pair, minhash),
        "node long, component long",
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return multi-group buckets with their largest group and the block counts inside and outside it.

    Buckets with identical members are deduplicated.
    """
    group_stats = members.groupBy("bucket", "group").agg(
        F.sum("weight").alias("weight"), bit_xor(xxhash64("node")).alias("roster")
    )
    bucket_stats = group_stats.groupBy("bucket").agg(
        F.max(struct("weight", "group")).alias("top"),
        F.sum("weight").alias("weight"),
        bit_xor("roster").alias("roster"),
    )
    return (
        bucket_stats.filter("weight > top.weight")
        .groupBy(
            "roster",
            col("top.group").alias("largest"),
            ceil(col("top.weight") / BLOCK_SHINGLES).alias("n_inner"),
            ceil((col("weight") - col("top.weight")) / BLOCK_SHINGLES).alias("n_outer"),
        )
        .agg(F.min("bucket").alias("bucket"))
    )


def _compare_blocks(block_pair: pa.Table, minhash: MinHash) -> pa.Table:
    """Compare the low and high blocks, and map each merged group to the smaller group ID it joins."""
    block = block_pair["block"].to_numpy()
    groups = block_pair["group"].to_numpy()
    signatures = (
        block_pair["signature"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(block_pair), -1)
    )
    shingle_sets = block_pair["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    offsets = sizes_to_offsets(sizes)
    codes = shingle_sets.flatten().dictionary_encode().indices.to_numpy()

    labels = groups.copy()
    is_pending = block == block_pair["high"][0].as_py()
    for i in np.flatnonzero(block == block_pair["low"][0].as_py()):
        is_pending[i] = False
        candidates = np.flatnonzero(is_pending & (labels != labels[i]))
        n_matching_hashes = np.count_nonzero(
            signatures[candidates] == signatures[i], axis=1
        )
        candidates = candidates[n_matching_hashes >= minhash.least_agreement]
        if len(candidates):
            in_current_set = np.zeros(len(codes), bool)
            in_current_set[codes[offsets[i] : offsets[i + 1]]] = True
            is_shared = in_current_set[
                codes[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            n_shared = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                minhash.is_similar(n_shared, sizes[i], sizes[candidates])
            ]
            union_labels(labels, np.append(matches, i))
    is_relabelled = labels != groups
    return pa.table({"node": groups[is_relabelled], "component": labels[is_relabelled]})
