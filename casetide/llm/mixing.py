"""Mix data sources to target weights using hierarchical token budgets, entirely in the JVM.

The budget tree has one level per column, such as domain, language and source. Each node splits
its tokens among its children by weight. A child's shortfall is redistributed to its siblings, and
only what they cannot cover together goes to the parent's siblings. Each leaf then repeats its
documents, with a new seeded shuffle per epoch, until its budget is reached.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from casetide.llm.columns import (
    WORD_PATTERN,
    doc_id,
    with_lookup_columns,
    text_or_empty,
    unused_name,
)
from casetide.llm.storage import Store, scratch, stored
from casetide.operators.frames import with_global_row_index
from casetide.operators.joins import join_lookup


@dataclass(frozen=True)
class Recipe:
    """Configuration of a data mixture.

    ``levels`` maps the tree's columns, top down, to each node's weight among its siblings: an
    expression over that column and those above it. A node whose weight is null or not positive
    is excluded. ``total_tokens`` defaults to the size of the corpus. Each leaf is capped at
    ``max_epochs`` times its token count, so the mixture is smaller if every leaf hits its cap.
    """

    levels: Mapping[str, Column]
    total_tokens: int | None = None
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        if not self.levels or self.max_epochs <= 0 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "a recipe needs a level, positive epochs and no negative budget"
            )


def map_column_values(
    column: str, mapping: Mapping[str, object], default: object
) -> Column:
    """Look up the column's value in ``mapping``, using ``default`` for null or unmapped values."""
    cases = (when(col(column) == key, lit(value)) for key, value in mapping.items())
    return coalesce(*cases, lit(default))


def plan_budgets(
    docs: DataFrame, recipe: Recipe, n_tokens: Column | None = None
) -> DataFrame:
    """Return one row per leaf with its ``path``, ``n_docs``, ``n_tokens`` and ``budget``."""
    return _compute_leaf_budgets(
        _get_document_sizes(docs, recipe, n_tokens), recipe, stored
    )


def mix_documents(
    docs: DataFrame, recipe: Recipe, n_tokens: Column | None = None
) -> DataFrame:
    """Return the mixture, with one row per document and ``epoch`` in which it is sampled.

    ``n_tokens`` is the document length, by default its word count, and is added as a column. So
    is ``draw``, the sort key of a leaf's documents within an epoch. Documents are never split, so
    a leaf can exceed its budget by less than the length of its last document.

    Null is treated as a regular value at every level. Documents without tokens are never sampled.
    Duplicate rows all count and are adjacent within an epoch, so the cutoff may fall between
    them. Empty input returns an empty DataFrame.
    """
    with scratch(docs.sparkSession) as store:
        doc_sizes = store(_get_document_sizes(docs, recipe, n_tokens))
        leaves = store(
            _compute_leaf_budgets(doc_sizes, recipe, store).select(
                "path",
                "n_docs",
                expr("budget div n_tokens").alias("full_epochs"),
                (col("budget") % col("n_tokens")).alias("rest"),
            )
        )
        cutoffs = _find_last_epoch_cutoffs(
            doc_sizes, leaves.filter("rest > 0"), recipe.seed
        )
        plan = stored(leaves.join(cutoffs, "path", "left").drop("n_docs", "rest"))

    n_epochs_col = unused_name("times")
    leaf_col = unused_name("leaf")
    df = with_lookup_columns(
        docs, {"path": _leaf_path(recipe)}, plan, lambda match: {leaf_col: match}
    )
    full_epochs = col(leaf_col)["full_epochs"]
    last_draw = col(leaf_col)["last_draw"]
    draw = _draw(recipe.seed, full_epochs, _document_hash())
    extra_epoch = when(draw <= last_draw, 1).otherwise(0)
    df = df.withColumn(n_epochs_col, (full_epochs + extra_epoch).cast("int"))
    if not plan.filter("n_surplus > 0").isEmpty():
        is_tied = coalesce(
            (draw == last_draw) & (col(leaf_col)["n_surplus"] > 0), lit(False)
        )
        df = df.filter(~is_tied).union(
            _drop_surplus_copies(df.filter(is_tied), leaf_col, n_epochs_col)
        )

    epochs = when(col("n_tokens") > 0, sequence(lit(0), col(n_epochs_col) - 1))
    return (
        df.filter(col(n_epochs_col) > 0)
        .withColumn("n_tokens", _token_count(n_tokens))
        .withColumn("epoch", explode(epochs))
        .withColumn("draw", _draw(recipe.seed, col("epoch"), _document_hash()))
        .drop(n_epochs_col, leaf_col)
    )


def _drop_surplus_copies(
    duplicates: DataFrame, leaf_col: str, n_epochs_col: str
) -> DataFrame:
    """Index the duplicates tied at each leaf's cutoff and give the surplus one epoch fewer."""
    path_col, row_id_col, index_col = (
        unused_name(stem) for stem in ("path", "row", "place")
    )
    sort_keys = {
        path_col: col(leaf_col)["path"],
        row_id_col: monotonically_increasing_id(),
    }
    indexed = with_global_row_index(
        stored(duplicates.withColumns(sort_keys)), [path_col, row_id_col], index_col
    )
    leaf_starts = indexed.groupBy(path_col).agg(F.min(index_col).alias("start"))

    def decrement_surplus(match: Column) -> dict[str, Column]:
        is_surplus = col(index_col) - match["start"] < col(leaf_col)["n_surplus"]
        return {n_epochs_col: col(n_epochs_col) - is_surplus.cast("int")}

    return with_lookup_columns(
        indexed, {path_col: col(path_col)}, leaf_starts, decrement_surplus
    ).drop(path_col, row_id_col, index_col)


def _token_count(n_tokens: Column | None) -> Column:
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN))
    return (word_count if n_tokens is None else n_tokens).cast("long")


def _leaf_path(recipe: Recipe) -> Column:
    return array(*(col(level).cast("string") for level in recipe.levels))


def _document_hash() -> Column:
    return xxhash64(doc_id(), text_or_empty())


def _draw(seed: int, epoch: Column, doc_hash: Column) -> Column:
    """Return a document's pseudorandom sort key for an epoch, in the range [0, 2^63)."""
    return shiftrightunsigned(xxhash64(lit(seed), epoch.cast("long"), doc_hash), 1)


def _get_document_sizes(
    docs: DataFrame, recipe: Recipe, n_tokens: Column | None
) -> DataFrame:
    weights = (
        nanvl(weight.cast("double"), lit(0.0)) for weight in recipe.levels.values()
    )
    return docs.select(
        _leaf_path(recipe).alias("path"),
        array(*weights).alias("weights"),
        _document_hash().alias("identity"),
        greatest(_token_count(n_tokens), lit(0)).alias("n_tokens"),
    )


def _compute_leaf_budgets(
    doc_sizes: DataFrame, recipe: Recipe, store: Store
) -> DataFrame:
    is_included = forall("weights", lambda weight: weight > 0)
    supply = when(is_included, floor(col("n_tokens") * recipe.max_epochs)).otherwise(0)
    leaves = store(
        doc_sizes.groupBy("path", "weights")
        .agg(count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        .filter("n_tokens > 0")
        .withColumn("supply", supply)
    )
    target_tokens = (
        F.sum("n_tokens") if recipe.total_tokens is None else lit(recipe.total_tokens)
    )
    budgets = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        least(target_tokens, F.sum("supply")).alias("budget")
    )
    for level in range(len(recipe.levels)):
        children = (
            leaves.filter("supply > 0")
            .groupBy(F.slice("path", 1, level + 1).alias("child"))
            .agg(
                F.sum("supply").alias("supply"),
                F.max(col("weights")[level]).alias("weight"),
            )
            .withColumn("path", F.slice("child", 1, level))
        )
        budgets = _allocate_sibling_budgets(children.join(budgets, "path"))
    return leaves.join(budgets, "path", "left").select(
        "path", "n_docs", "n_tokens", coalesce("budget", lit(0)).alias("budget")
    )


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's budget by weight into whole tokens, capping each child at its supply.

    Uses water-filling: with children sorted by supply per weight, assume that all those before a
    given child are exhausted and compute the tokens per weight left for the rest. The highest
    such rate is the one that uses up the budget.
    """
    sibling_window = Window.partitionBy("path")
    supply = col("supply")
    weight = col("weight")
    budget = col("budget")
    preceding_supply = (
        F.sum(supply).over(sibling_window.orderBy(supply / weight, "child")) - supply
    )
    remaining_weight = F.sum(weight).over(
        sibling_window.orderBy(desc(supply / weight), desc("child"))
    )
    share = least(supply, weight * F.max("per_weight").over(sibling_window))
    shares = children.withColumn(
        "per_weight", (budget - preceding_supply) / remaining_weight
    )
    shares = shares.withColumn("share", share).withColumn("whole", floor("share"))

    floor_share = col("whole")
    largest_remainder_window = sibling_window.orderBy(
        floor_share >= supply, floor_share - col("share"), "child"
    )
    is_rounded_up = row_number().over(largest_remainder_window) <= budget - F.sum(
        floor_share
    ).over(sibling_window)
    return shares.select(
        col("child").alias("path"),
        (floor_share + is_rounded_up.cast("long")).alias("budget"),
    )


def _find_last_epoch_cutoffs(
    doc_sizes: DataFrame, leaves: DataFrame, seed: int
) -> DataFrame:
    """Return the ``last_draw`` at which each leaf's partial final epoch reaches ``rest`` tokens.

    A leaf of n documents is bucketed into sqrt(n) ranges of ``draw``. One running total finds the
    cutoff range and another finds the document within it, so that no task sorts a whole leaf.
    ``n_surplus`` is the number of that document's copies that are not needed.
    """
    draw = _draw(seed, col("full_epochs"), col("identity"))
    bucketed = join_lookup(doc_sizes, leaves, ["path"]).withColumns(
        {"draw": draw, "range": floor(draw / 2.0**63 * ceil(sqrt("n_docs")))}
    )
    cutoff_ranges = _find_cutoff_step(bucketed, "range").select("path", "range", "rest")
    docs_in_range = join_lookup(bucketed.drop("rest"), cutoff_ranges, ["path", "range"])
    surplus = expr("(n_tokens - rest) div ceil(n_tokens / n_rows) AS n_surplus")
    return _find_cutoff_step(docs_in_range, "draw").select(
        "path", expr("draw AS last_draw"), surplus
    )


def _find_cutoff_step(df: DataFrame, step_col: str) -> DataFrame:
    """Find the ``step_col`` value at which each leaf's running token total reaches ``rest``.

    In the result, ``rest`` is the number of tokens still needed from that step.
    """
    aggregations = F.sum("n_tokens").alias("n_tokens"), count("*").alias("n_rows")
    totals = df.groupBy("path", "rest", step_col).agg(*aggregations)
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy("path").orderBy(step_col)
    ) - col("n_tokens")
    remaining = totals.withColumn("rest", col("rest") - preceding_tokens)
    return remaining.filter("rest BETWEEN 1 AND n_tokens")
