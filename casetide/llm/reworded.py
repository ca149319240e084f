"""Detect near-duplicate passages that wrap across short lines or are embedded in a longer line.

Every sliding window of words is treated as a paragraph. Two windows that differ at one position
still match in one half, so the LSH bands are half-windows, each keyed by its minimum shingle hash.
When a band collides, the surrounding words are aligned with earlier occurrences, and a span is
removed if the exact Jaccard similarity of the two sides is high enough. Only aligned spans are
removed: each starts and ends with a shingle common to both sides, so adjacent words are preserved.

Excerpts that collide with the same earliest excerpt (the leader) form a group. Each member is
compared with the leader first, and with other earlier members only while it has shared words left.
A large group (a ``crowd``) is hash-partitioned into blocks, with the leader replicated to each.
Across blocks, members are joined on their novel shingles: those absent from the leader, which make
members more similar to each other than to the leader. A prefix filter selects the rarest of these,
with no cap on shingle frequency. A length filter prunes candidates that are too long to match,
which in a large group of near-duplicates covers almost all that do not match immediately.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    arrays_zip,
    bit_xor,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    inline,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from casetide.llm.alignment import (
    Excerpt,
    prefix_filter_length,
    align_to_leader,
    find_repeated_spans,
    shortening,
)
from casetide.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    items,
    map_batches,
    map_slices,
    concat_ranges,
)
from casetide.llm.columns import filter_cross_document_keys, top_per_group, join_texts
from casetide.llm.minhash import MinHash
from casetide.llm.similarity import text_key
from casetide.llm.storage import Store, scratch
from casetide.llm.words import TokenizedTexts, sliding_minimum
from casetide.operators.joins import join_lookup

# Collisions are aligned together if they share a segment of this many window widths on both sides.
_WINDOWS_PER_EXCERPT = 6
BLOCK_MEMBERS = 128
BAND = "place int, bucket long, around int"
_EXCERPT = ["doc_id", "text_key", "first", "end"]
_MEMBER = [*_EXCERPT, "crowd"]
_FOUND = "doc_id long, text_key int, first int, end int, crowd long, stretches array<array<int>>"
_COMPARED = f"{_FOUND}, novel array<int>, novel_places array<int>, places array<int>"
_ON_SCALE = f"{_FOUND}, shingles binary, novel array<int>, drifts array<int>"
_KIND = (
    "struct<slack: int, n_holders: long, shingle: int, first_doc: long, circle: long>"
)
_ASKING = f"{_ON_SCALE}, borrowed array<{_KIND}>, decisive array<{_KIND}>"
# Each cross-block iteration scans this many times deeper into a shingle's posting list.
_HOLDERS_GROWTH = 32
_ROWS_PER_BATCH = 4096
_PLACE_MASK = np.uint64(2**32 - 1)


def find_reworded_passages(
    docs: DataFrame, bands: DataFrame, width: int, minhash: MinHash, store: Store
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``first`` and ``size`` of each span to remove, given all bands."""
    with scratch(docs.sparkSession) as temp_store:
        pairs = store(_find_candidate_excerpts(bands, width, temp_store))
    ranges = pairs.select(inline(array("later", "earlier"))).distinct()
    ranges_by_doc = ranges.groupBy("doc_id", "text_key").agg(
        collect_list(struct("first", "end"))
    )
    texts = join_texts(
        store(ranges_by_doc.toDF("doc_id", "text_key", "excerpts")), docs
    )
    excerpts = map_slices(
        texts.filter(col("text_key") == text_key()),
        "text",
        partial(_shingle_excerpts, shingle_words=minhash.shingle_words),
        "doc_id long, text_key int, first int, end int, shingles binary",
    )
    excerpts = store(excerpts)
    extra_words = minhash.shingle_words - 1
    min_shingles = max(width - extra_words, 1)
    members = join_lookup(_assign_comparison_blocks(pairs), excerpts, _EXCERPT)
    members = members.repartition("block").sortWithinPartitions("block", *_EXCERPT)
    compare = partial(_compare_within_blocks, least=min_shingles, minhash=minhash)
    block_results = store(_map_rows(members, compare, _COMPARED))
    large_groups = block_results.filter(col("crowd").isNotNull())
    cross_block_dfs = (
        []
        if large_groups.isEmpty()
        else _compare_across_blocks(
            large_groups, excerpts, min_shingles, minhash, store
        )
    )
    matches = reduce(
        DataFrame.union, cross_block_dfs, block_results.select(*_MEMBER, "stretches")
    )
    start = col("stretch")[0]
    end = col("stretch")[1]
    return matches.withColumn("stretch", explode("stretches")).select(
        "doc_id",
        "text_key",
        (col("first") + start).alias("first"),
        (end - start + extra_words).alias("size"),
    )


def _assign_comparison_blocks(pairs: DataFrame) -> DataFrame:
    """Return one row per excerpt and comparison ``block``, with ``crowd`` set for multi-block groups."""
    block_counts = pairs.groupBy("earlier").agg(
        ceil(count("*") / BLOCK_MEMBERS).alias("n_blocks")
    )
    block = xxhash64("earlier", pmod(xxhash64("later"), "n_blocks")).alias("block")
    large_group_id = when(col("n_blocks") > 1, xxhash64("earlier")).alias("crowd")
    pairs_with_counts = join_lookup(pairs, block_counts, ["earlier"])
    return pairs_with_counts.select(
        block, large_group_id, inline(array("later", "earlier"))
    ).distinct()


def _find_candidate_excerpts(bands: DataFrame, width: int, store: Store) -> DataFrame:
    """Return ``later`` and ``earlier`` word ranges around colliding bands whose contexts differ.

    Bucket members are paired only with the earliest member, so a passage that appears in many
    documents produces just one pair per document.
    """
    shared_bands = store(filter_cross_document_keys(bands, ["bucket"], store))
    leaders = (
        shared_bands.filter("doc_id = first_doc")
        .groupBy("bucket")
        .agg(F.min(struct("doc_id", "text_key", "place", "around")).alias("leader"))
    )
    followers = join_lookup(
        shared_bands.filter("doc_id > first_doc"), leaders, ["bucket"]
    )

    def get_grouping_keys(prefix: str) -> list[Column]:
        segment = expr(f"{prefix}place div {_WINDOWS_PER_EXCERPT * width}")
        return [col(f"{prefix}doc_id"), col(f"{prefix}text_key"), segment]

    def build_excerpt(prefix: str) -> Column:
        # Round the bounds outwards so that all matches of a passage share the same few ranges.
        first = expr(
            f"int(greatest(min({prefix}place) div {width} - 1, 0) * {width}) AS first"
        )
        end = expr(f"int((max({prefix}place) div {width} + 2) * {width}) AS end")
        doc_cols = (
            col(f"{prefix}{name}").alias(name) for name in ("doc_id", "text_key")
        )
        return struct(*doc_cols, first, end)

    return (
        followers.filter("around != leader.around")
        .withColumns(
            {f"leader_{n}": col("leader")[n] for n in ("doc_id", "text_key", "place")}
        )
        .groupBy(*get_grouping_keys(""), *get_grouping_keys("leader_"))
        .agg(
            build_excerpt("").alias("later"), build_excerpt("leader_").alias("earlier")
        )
        .select("later", "earlier")
    )


def compute_bands(words: TokenizedTexts, width: int) -> tuple[np.ndarray, dict]:
    """Return the minimum shingle of each half-window, with a hash of its context (``around``)."""
    half_width = max(1, width // 2)
    shingle_words = max(1, width // 6)
    sizes = np.diff(words.bounds)
    shingles = words.hash_of(
        np.arange(len(words.hashes) - shingle_words + 1), shingle_words
    )
    packed = shingles & ~_PLACE_MASK | np.arange(len(shingles), dtype=np.uint64)
    starts = concat_ranges(
        words.bounds[:-1], np.where(sizes >= width, sizes - half_width + 1, 0)
    )
    positions = (
        sliding_minimum(packed, half_width - shingle_words + 1)[starts] & _PLACE_MASK
    ).astype(int)
    positions = positions[np.diff(positions, prepend=-1) > 0]
    row_idx = np.searchsorted(words.bounds, positions, "right") - 1
    first = np.maximum(positions + shingle_words - width, words.bounds[row_idx])
    end = np.minimum(positions + width, words.bounds[row_idx + 1])
    return row_idx, {
        "place": positions - words.bounds[row_idx],
        "bucket": shingles[positions].view(np.int64),
        "around": words.hash_of(first, end - first).astype(np.int32),
    }


def _shingle_excerpts(rows: pa.RecordBatch, shingle_words: int) -> dict:
    """Return each excerpt's shingle hashes in order. 32 bits suffice for a few hundred shingles."""
    words = TokenizedTexts(rows["text"])
    row_idx = np.arange(len(rows)).repeat(rows["excerpts"].value_lengths().to_numpy())
    first, end = (field.to_numpy() for field in items(rows["excerpts"]).flatten())
    counts = np.maximum(
        np.minimum(end, np.diff(words.bounds)[row_idx]) - first - shingle_words + 1, 0
    )
    shingles = words.hash_of(
        concat_ranges(words.bounds[row_idx] + first, counts), shingle_words
    )
    return {
        "doc_id": rows["doc_id"].take(row_idx),
        "text_key": rows["text_key"].take(row_idx),
        "first": first,
        "end": end,
        "shingles": to_binary_array(
            shingles.astype(np.uint32), 4 * sizes_to_offsets(counts)
        ),
    }


def _map_rows(
    rows: DataFrame, function: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    field_names = StructType.fromDDL(schema).fieldNames()

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        results = function(row for batch in batches for row in batch.to_pylist())
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield {name: [row[name] for row in chunk] for name in field_names}

    return map_batches(rows, process_batches, schema)


def _compare_within_blocks(
    rows: Iterator[dict], least: int, minhash: MinHash
) -> Iterator[dict]:
    """Yield members with their duplicate spans (``stretches``) and, in large groups, ``novel`` shingles.

    ``places`` and ``novel_places`` hold shingle positions in the leader's coordinates.
    """
    for _, block in groupby(rows, lambda row: row["block"]):
        leader_row = next(block)
        leader = Excerpt(leader_row["shingles"])
        members, seen = [(leader_row["doc_id"], leader)], set(leader.distinct)
        for row in block:
            excerpt = Excerpt(row["shingles"])
            earlier = (other for doc_id, other in members if doc_id < row["doc_id"])
            spans = list(find_repeated_spans(excerpt, earlier, seen, least, minhash))
            novel = (
                [] if row["crowd"] is None else list(excerpt.distinct - leader.distinct)
            )
            if spans or novel:
                positions = align_to_leader(excerpt, leader) if novel else []
                novel_positions = [
                    positions[excerpt.places[shingle]] for shingle in novel
                ]
                alignment = {
                    "novel": novel,
                    "novel_places": novel_positions,
                    "places": positions,
                }
                yield row | alignment | {"stretches": spans}
            members.append((row["doc_id"], excerpt))
            seen |= excerpt.distinct


def _compare_across_blocks(
    large_groups: DataFrame,
    excerpts: DataFrame,
    least: int,
    minhash: MinHash,
    store: Store,
) -> Iterator[DataFrame]:
    """Yield, per iteration, additional spans (``stretches``) to remove from members of large groups.

    Each member is compared with the earliest excerpt in the posting list of each of its prefix
    shingles (``decisive``), then with progressively more excerpts while any remain that could
    match more of it. Posting lists are split by ``slack``, and each slack value has its own prefix,
    which is usually empty.
    """
    members = _align_shared_shingles(large_groups, excerpts, store)
    postings = members.select(*_MEMBER, "slack", explode("shared").alias("shingle"))
    join_keys = ["crowd", "shingle", "slack"]
    posting_stats = postings.groupBy(*join_keys).agg(
        count("*").alias("n_holders"),
        F.min("doc_id").alias("first_doc"),
        bit_xor(xxhash64(*_EXCERPT)).alias("circle"),
    )
    stats_struct = struct("slack", "n_holders", "shingle", "first_doc", "circle")
    posting_stats = posting_stats.groupBy("crowd", "shingle").agg(
        collect_list(stats_struct).alias("kinds")
    )
    earlier_stats = F.filter("kinds", lambda stats: stats["first_doc"] < col("doc_id"))
    rarest_first = sort_array(flatten(collect_list(earlier_stats))).alias("borrowed")
    member_stats = (
        join_lookup(postings, posting_stats, ["crowd", "shingle"])
        .groupBy(*_MEMBER)
        .agg(rarest_first)
    )
    pending = members.join(member_stats.filter(size("borrowed") > 0), _MEMBER)
    other_key = struct(*_EXCERPT).alias("other")
    other_excerpts = excerpts.select(other_key, col("shingles").alias("other_shingles"))
    select_candidates, align = (
        partial(fn, least=least, minhash=minhash)
        for fn in (_select_candidate_members, _align_pairs)
    )
    prev_max_rank, max_rank = 0, 1
    while not (
        pending := store(_map_rows(pending, select_candidates, _ASKING))
    ).isEmpty():
        probes = pending.select(*_MEMBER, inline("decisive"))
        candidates = join_lookup(
            postings, probes.select(*join_keys).distinct(), join_keys
        )
        candidates = top_per_group(candidates, join_keys, _EXCERPT, max_rank).filter(
            col("rank") > prev_max_rank
        )
        pairs = join_lookup(probes, candidates.select(*join_keys, other_key), join_keys)
        pairs = (
            pairs.filter("other.doc_id < doc_id").select(*_MEMBER, "other").distinct()
        )
        pairs = join_lookup(
            join_lookup(pairs, excerpts, _EXCERPT), other_excerpts, ["other"]
        )
        new_spans = flatten(collect_set("stretches")).alias("more")
        matches = store(
            _map_rows(pairs, align, _FOUND).groupBy(*_MEMBER).agg(new_spans)
        )
        yield matches.withColumnRenamed("more", "stretches")
        prev_max_rank = max_rank
        max_rank = _HOLDERS_GROWTH * max_rank
        pending = pending.filter(array_max("decisive.n_holders") > prev_max_rank).join(
            matches, _MEMBER
        )
        pending = pending.withColumn("stretches", array_union("stretches", "more"))


def _align_shared_shingles(
    large_groups: DataFrame, excerpts: DataFrame, store: Store
) -> DataFrame:
    """Return the members that have ``shared`` novel shingles, with their ``drifts`` and ``slack``.

    Within a group, a shared shingle's canonical position comes from the earliest document with it.
    """
    novel = inline(arrays_zip("novel", "novel_places")).alias("shingle", "place")
    canonical_position = min_by("place", "doc_id")
    postings = large_groups.select(*_MEMBER, novel)
    postings = filter_cross_document_keys(
        postings, ["crowd", "shingle"], store, agreed=canonical_position
    )
    shingle_positions = collect_list(array("shingle", "agreed")).alias("agreed")
    shared_shingles = postings.groupBy(*_MEMBER).agg(shingle_positions)
    members = (
        large_groups.drop("novel_places")
        .join(shared_shingles, _MEMBER)
        .join(excerpts, _EXCERPT)
    )
    return store(
        _map_rows(members, _with_drifts, f"{_ON_SCALE}, shared array<int>, slack int")
    )


def _with_drifts(rows: Iterator[dict]) -> Iterator[dict]:
    """Add ``drifts``, ``shared`` and ``slack`` (``shortening`` rounded up to keep cardinality low)."""
    for row in rows:
        shingles, canonical_positions = Excerpt(row["shingles"]).shingles, dict(
            row["agreed"]
        )
        drifts = np.arange(len(shingles)) - list(
            map(canonical_positions.get, shingles, row["places"])
        )
        unshared = set(row["novel"]).difference(canonical_positions)
        slack = (
            2 ** shortening(drifts[[s not in unshared for s in shingles]]).bit_length()
            - 1
        )
        yield row | {
            "drifts": drifts.tolist(),
            "shared": list(canonical_positions),
            "slack": slack,
        }


def _select_candidate_members(
    rows: Iterator[dict], least: int, minhash: MinHash
) -> Iterator[dict]:
    """Yield the members that may have further matches, with the prefix shingles to probe (``decisive``).

    Shingles with identical posting lists (the same ``circle`` fingerprint) are deduplicated.
    """
    for row in rows:
        excerpt, drifts, prefix = Excerpt(row["shingles"]), np.array(row["drifts"]), {}
        unmatched = excerpt.distinct.difference(
            *(excerpt.shingles[slice(*span)] for span in row["stretches"])
        )
        common_with_leader = excerpt.distinct.difference(row["novel"])
        for slack, slack_group in groupby(
            row["borrowed"], lambda entry: entry["slack"]
        ):
            entries = list(slack_group)
            shingles = [entry["shingle"] for entry in entries]
            prefix_length = prefix_filter_length(
                excerpt,
                common_with_leader,
                shingles,
                unmatched,
                least,
                minhash,
                drifts,
                slack,
            )
            prefix |= {entry["circle"]: entry for entry in entries[:prefix_length]}
        if prefix:
            yield row | {"decisive": list(prefix.values())}


def _align_pairs(pairs: Iterator[dict], least: int, minhash: MinHash) -> Iterator[dict]:
    for pair in pairs:
        excerpt = Excerpt(pair["shingles"])
        other = Excerpt(pair["other_shingles"])
        yield pair | {
            "stretches": list(
                find_repeated_spans(excerpt, [other], other.distinct, least, minhash)
            )
        }
