"""Synthetic test documents and reference implementations of several operators."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCS_SCHEMA = "doc_id long, text string"
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï cödé 😀 #1\x0bx\x1cy",
    "a  b\n\na  b\r\n",
]


def generate_words(seed: Hashable, n_words: int) -> list[str]:
    """Generate random pseudo-words. Different seeds share no long word sequences."""
    rng = random.Random(str(seed))
    syllables = "ba ko ri then mu sa ling to er vi an ost".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(seed: Hashable, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def replace_random_words(text: str, seed: Hashable, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique placeholders."""
    words = text.split(" ")
    for position in random.Random(str(seed)).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(2).cache()


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add constant columns with the given names, plus one with a dot in its name."""
    return df.withColumns({name: lit("mine") for name in (*names, "odd.name")})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded_words(text: str | None) -> list[bytes]:
    return [word.encode().lower() for word in split_words(text)]


def get_shingles(text: str | None, width: int) -> frozenset:
    words = folded_words(text)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[i : i + width]) for i in starts)


def find_similar_pairs(sets: dict, min_jaccard_pct: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= min_jaccard_pct * len(sets[a] | sets[b])
    ]


def find_connected_components(nodes: Iterable, edges: list[tuple]) -> dict:
    component_ids = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if component_ids[a] != component_ids[b]:
                component_ids[a] = component_ids[b] = min(
                    component_ids[a], component_ids[b]
                )
                changed = True
    return component_ids


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_executed_plan(df)))
