"""Tests for repeated passage removal against brute-force scans of all lines and windows."""

import random
from array import array
from difflib import SequenceMatcher
from itertools import combinations, combinations_with_replacement
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq

from casetide.llm import alignment, jobs, reworded
from casetide.llm.alignment import Excerpt, prefix_filter_length, find_repeated_spans
from casetide.llm.minhash import MinHash
from casetide.llm.passages import remove_repeated_passages
from tests.llm import corpus
from tests.llm.corpus import replace_random_words, create_df, generate_text, split_words
from tests.support import assert_same_rows, settings


def find_near_duplicate_word_positions(
    docs: dict[int, str | None], width: int = 50
) -> set[tuple[int, int]]:
    """Return (doc_id, word index) for spans similar to one in an earlier document, by brute force."""
    shingles = {}
    for doc_id, words in zip(docs, map(corpus.folded_words, docs.values())):
        shingles[doc_id] = [
            hash(tuple(words[i : i + 5])) for i in range(len(words) - 4)
        ]
    shingle_sets = {doc_id: set(hashes) for doc_id, hashes in shingles.items()}
    positions = set()
    for earlier, later in combinations(sorted(docs), 2):
        if len(shingle_sets[earlier] & shingle_sets[later]) >= width // 2:
            target = shingles[later]
            source = shingles[earlier]
            blocks = SequenceMatcher(
                None, target, source, autojunk=False
            ).get_matching_blocks()[:-1]
            for first, last in combinations_with_replacement(blocks, 2):
                a, b = (
                    target[first.a : last.a + last.size],
                    source[first.b : last.b + last.size],
                )
                long_enough = min(len(a), len(b)) + 4 >= width
                if long_enough and corpus.find_similar_pairs(
                    {0: set(a), 1: set(b)}, 80
                ):
                    positions.update(
                        (later, k) for k in range(first.a, first.a + len(a) + 4)
                    )
    return positions


def wrap_words(words: list[str], per_line: int) -> str:
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, len(words), per_line)
    )


def find_repeated_word_positions(
    docs: dict[int, str | None], width: int = 50
) -> set[tuple]:
    positions = set()
    first_seen = {}
    line_shingles = {}
    for doc_id, text in sorted(docs.items()):
        words, start = corpus.folded_words(text), 0
        for i in range(len(words) - width + 1):
            if first_seen.setdefault(tuple(words[i : i + width]), doc_id) < doc_id:
                positions.update((doc_id, k) for k in range(i, i + width))
        for line in (text or "").split("\n"):
            end = start + len(split_words(line))
            if end - start >= width:
                line_shingles[doc_id, start, end] = corpus.get_shingles(line, 5)
            start = end
    components = corpus.find_connected_components(
        line_shingles, corpus.find_similar_pairs(line_shingles, 80)
    )
    for (doc_id, start, end), (first_doc_id, _, _) in components.items():
        if first_doc_id < doc_id:
            positions.update((doc_id, k) for k in range(start, end))
    return positions


def assert_removal_matches_brute_force(result, docs):
    rows = result.collect()
    removed = {
        (row.doc_id, k)
        for row in rows
        for span in row.removed_spans
        for k in range(
            *(len(split_words(docs[row.doc_id][:offset])) for offset in span)
        )
    }
    required = find_repeated_word_positions(docs)
    near_duplicates = find_near_duplicate_word_positions(docs) - required
    assert (
        required and not required - removed and not removed - required - near_duplicates
    )
    assert len(removed & near_duplicates) >= 0.9 * len(near_duplicates)
    assert len(rows) == len(docs)
    for row in rows:
        text = docs[row.doc_id]
        remaining = [
            word
            for k, word in enumerate(split_words(text))
            if (row.doc_id, k) not in removed
        ]
        assert split_words(row.text) == remaining
        assert row.n_removed_words == len(split_words(text)) - len(remaining)
        for start, end in reversed(row.removed_spans):
            text = text[:start] + text[end:]
        assert text == row.text


def test_job_matches_brute_force(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    docs = dict(zip(table["doc_id"], table["text"]))
    assert_removal_matches_brute_force(
        jobs.texts_without_repeats(spark, small_dir), docs
    )


def test_removes_high_frequency_exact_and_near_duplicate_passages(spark):
    passage = generate_text("pasted", 64)
    line = generate_text("line", 120)
    long_text = generate_text("long", 60_000)
    texts = [
        *(
            f"{generate_text(i, i)} {passage} 😀 {generate_text(-i, 40 - i)}"
            for i in range(40)
        ),
        *(
            f"{generate_text(i, 9)}\n{replace_random_words(line, i, 1 + i % 4)}\nend {i}"
            for i in range(40, 80)
        ),
        passage.upper().replace(" ", "\n"),
        "again " * 300,
        "again " * 70 + "and more",
        long_text,
        f"{generate_text('start', 30_000)} {long_text[-900:]}",
        *corpus.EDGE_CASE_TEXTS,
        *corpus.EDGE_CASE_TEXTS,
    ]
    docs = dict(enumerate(texts))
    with settings(spark, corpus.NO_BROADCAST_CONF):
        assert_removal_matches_brute_force(
            remove_repeated_passages(create_df(spark, docs.items())), docs
        )


def test_removes_near_duplicates_across_short_lines_and_keeps_surrounding_text(spark):
    # All texts and word substitutions are synthetic.
    def wrap_three_lines(words: list[str]) -> str:
        return "\n".join(
            " ".join(part) for part in (words[:49], words[49:52], words[52:])
        )

    def replace_at(words: list[str], *positions: int) -> list[str]:
        return [
            f"changed{i}" if i in positions else word for i, word in enumerate(words)
        ]

    short_passage = corpus.generate_words("sixty", 60)
    long_passage = corpus.generate_words("long", 144)
    table = [f"| row{i} |" for i in range(200)]
    originals = [
        wrap_three_lines(short_passage),
        wrap_words(long_passage, 12),
        "\n".join(table[:20]),
    ]
    below_threshold = wrap_three_lines(replace_at(short_passage, 10, 20, 40))
    cases = [
        *((text, text) for text in [*originals, below_threshold]),
        (
            f"mine\n{wrap_three_lines(replace_at(short_passage, 30))}\nalso mine",
            "mine\nalso mine",
        ),
        (wrap_three_lines(replace_at(short_passage, 49)), ""),
        (wrap_words(replace_at(short_passage, 0, 31), 30), "changed0"),
        (
            f"my words {' '.join(replace_at(long_passage[20:110], 45))} go on",
            "my words go on",
        ),
        (f"top\n{wrap_words(replace_at(long_passage, 47, 96), 12)}\nend", "top\nend"),
        (
            f"title\n\n{wrap_words([*long_passage[:45], 'new', *long_passage[45:94], *long_passage[95:]], 7)}",
            "title",
        ),
        ("\n".join(table), "\n".join(table[20:])),
    ]
    result = remove_repeated_passages(
        create_df(spark, enumerate(text for text, _ in cases))
    )
    assert_same_rows(
        result.select("doc_id", "text"),
        list(enumerate(expected for _, expected in cases)),
    )


def test_matches_candidate_group_members_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("casetide.llm.reworded.BLOCK_MEMBERS", 2)
    # Every text starts with the same synthetic header. Endings come in pairs that differ by one
    # word, and each of their shingles also occurs in earlier texts below the similarity threshold.
    header, texts = generate_text("notice", 40), []
    endings = [corpus.generate_words(f"ending {i}", 14) for i in range(12)]
    for i, ending in enumerate(endings):
        for k in range(40 if i == 0 else 2):
            parts = [
                header,
                *ending[:7],
                generate_text(f"between {i} {k}", 30),
                *ending[8:],
            ]
            texts.append(" ".join(parts))
    for word in ("one", "other"):
        texts += [
            " ".join([header, *ending[:7], word, *ending[8:]]) for ending in endings
        ]
    earliest = f"{header} {generate_text('earliest', 20)}"
    docs = {
        i: wrap_words(text.split(), 9)
        for i, text in enumerate([earliest, earliest, *texts])
    }
    with settings(spark, corpus.NO_BROADCAST_CONF):
        result = remove_repeated_passages(create_df(spark, docs.items()))
    assert_removal_matches_brute_force(result, docs)
    assert [row.text for row in result.orderBy("doc_id").tail(12)] == [""] * 12


def test_prefix_filter_has_no_false_negatives():
    rng = random.Random(0)
    minhash = MinHash()
    n_matches = 0

    def make_variant() -> Excerpt:
        words = [str(i) for i in range(90)]
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                "ab", k=rng.randint(0, 2)
            )
        shingles = (" ".join(words[i : i + 5]).encode() for i in range(len(words) - 4))
        return Excerpt(array("I", map(crc32, shingles)).tobytes())

    candidates = [make_variant() for _ in range(60)]
    for target in (make_variant() for _ in range(60)):
        ranked = rng.sample(sorted(target.distinct), len(target.distinct))
        prefix_length = prefix_filter_length(
            target, frozenset(), ranked, target.distinct, 46, minhash
        )
        matches = [
            other
            for other in candidates
            if any(find_repeated_spans(target, [other], other.distinct, 46, minhash))
        ]
        assert prefix_length < len(ranked) / 2
        assert all(
            other.distinct.intersection(ranked[:prefix_length]) for other in matches
        )
        assert (
            prefix_filter_length(target, frozenset(), ranked, frozenset(), 46, minhash)
            == 0
        )
        n_matches += len(matches)
    assert n_matches > 500


def test_prefix_filter_with_candidate_slack_has_no_false_negatives():
    rng = random.Random(1)
    minhash = MinHash()
    n_matches = 0
    n_shorter_prefixes = 0

    def make_variant(n_edits: int) -> Excerpt:
        words = [str(i) for i in range(80)]
        for _ in range(n_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 4)] = rng.choices(
                "ab", k=rng.randint(0, 3)
            )
        shingles = (" ".join(words[i : i + 5]).encode() for i in range(len(words) - 4))
        return Excerpt(array("I", map(crc32, shingles)).tobytes())

    leader, members, aligned_positions = (
        make_variant(1),
        [make_variant(rng.randint(1, 4)) for _ in range(70)],
        {},
    )
    for member in members:
        aligned_positions = (
            dict(zip(member.shingles, alignment.align_to_leader(member, leader)))
            | aligned_positions
        )
    offsets = [
        np.arange(len(member.shingles))
        - [aligned_positions[s] for s in member.shingles]
        for member in members
    ]
    for target, target_offsets in zip(members, offsets):
        ranked = rng.sample(sorted(target.distinct), len(target.distinct))
        filter_args = target, frozenset(), ranked, target.distinct, 46, minhash
        for other, slack in zip(members, map(alignment.shortening, offsets)):
            if any(find_repeated_spans(target, [other], other.distinct, 46, minhash)):
                prefix_length = prefix_filter_length(
                    *filter_args, target_offsets, slack
                )
                assert other.distinct.intersection(ranked[:prefix_length])
                n_matches = n_matches + 1
                n_shorter_prefixes = n_shorter_prefixes + (
                    prefix_length < prefix_filter_length(*filter_args)
                )
    assert n_matches > 300 and n_shorter_prefixes > 100


def test_avoids_all_pairs_comparison_for_texts_just_below_threshold(spark, monkeypatch):
    # Synthetic texts. Each has two unique words, and the first has a third in the middle.
    words = corpus.generate_words("crowd", 64)
    comparison_counts = []
    original_map_rows = reworded._map_rows

    def make_text(doc_id: int) -> str:
        positions = (24, 32, 40) if doc_id == 0 else (24, 40)
        return wrap_words(
            [f"own{doc_id}x{i}" if i in positions else w for i, w in enumerate(words)],
            9,
        )

    def map_rows_spy(df, func, schema):
        if "other_shingles" in df.columns:
            comparison_counts.append(df.count())
        return original_map_rows(df, func, schema)

    monkeypatch.setattr(reworded, "_map_rows", map_rows_spy)
    docs = {doc_id: make_text(doc_id) for doc_id in range(200)}
    result = remove_repeated_passages(create_df(spark, docs.items()))
    assert_same_rows(result.select("doc_id", "text"), docs.items())
    assert sum(comparison_counts) <= len(docs)


def test_handles_length_boundaries_whitespace_and_edge_case_rows(spark):
    passage = f"{generate_text(0, 25)}\n{generate_text(1, 25)}"
    too_short = generate_text(2, 49)
    self_repeated = generate_text(3, 60)
    line_words = generate_text(4, 90).split()
    near_duplicate = " ".join([*line_words[:45], "changed", *line_words[46:]])
    unchanged = [
        (1, "\n".join([*passage.split(), too_short, " ".join(line_words)])),
        (2, f"x {too_short} y"),
        (3, f"{self_repeated}\n{self_repeated}"),
        (3, f"{self_repeated}\n{self_repeated}"),
        (4, "another text under a repeated id"),
        (None, passage),
        (9, None),
    ]
    changed = [
        (4, f"a b {passage} c", "a b c", 50),
        (5, f"d {passage}\ne", "d\ne", 50),
        (6, f" {passage}\n", "", 50),
        (7, f"f\n{near_duplicate}\ng", "f\ng", 90),
        (8, f"{passage} h {passage}", "h", 100),
    ]
    input_df = create_df(spark, [*unchanged, *(row[:2] for row in changed)])
    docs = corpus.add_conflicting_columns(
        input_df, "first", "cuts", "text_key", "n_removed_words"
    )
    result = remove_repeated_passages(docs)
    assert result.columns == [*docs.columns, "removed_spans"]
    assert_same_rows(
        result.select("doc_id", "text", "n_removed_words", "cuts"),
        [(*row, 0, "mine") for row in unchanged]
        + [(i, t, n, "mine") for i, _, t, n in changed],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_df(spark, [])).collect() == []
