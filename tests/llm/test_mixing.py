"""Test token budgets against hand-computed values and sampling against a running total."""

import random
from collections import Counter, defaultdict

import pytest

from casetide.llm import jobs
from casetide.llm.mixing import Recipe, map_column_values, mix_documents, plan_budgets
from tests.llm import corpus
from tests.llm.corpus import create_df
from tests.support import assert_same_rows, settings

SCHEMA = "doc_id long, text string, lang string, source string"


def levels():
    return {
        "lang": map_column_values("lang", {"en": 3.0, "xx": 0.0}, 1.0),
        "source": map_column_values("source", {"b": 2.0}, 1.0),
    }


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        (80, [15, 30, 15, 10, 10]),
        # en/a is exhausted. Its shortfall is split 2:1 between its siblings; de is unaffected.
        (400, [30, 180, 90, 50, 50]),
        (401, [30, 181, 90, 50, 50]),
        # The shortfall propagates up a level only once every en source is exhausted.
        (1600, [30, 400, 500, 100, 570]),
        (10**12, [30, 400, 500, 100, 2000]),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, total, expected):
    capacities = {("en", "a"): 30, ("en", "b"): 400, ("en", "c"): 500, ("de", "a"): 100}
    capacities |= {("de", None): 2000, ("xx", "a"): 900}
    docs_df = create_df(
        spark, [(1, "w " * (n // 2), *path) for path, n in capacities.items()], SCHEMA
    )
    plan = plan_budgets(docs_df, Recipe(levels(), total, max_epochs=2)).collect()
    assert {tuple(row.path): row.budget for row in plan} == dict(
        zip(capacities, [*expected, 0])
    )


def test_samples_prefix_of_seeded_epoch_order_per_leaf(spark):
    rng = random.Random(0)
    leaves = [("en", "a")] * 30 + [("en", "b")] * 3 + [("de", "a")] * 9 + [(None, None)]
    rows = [(i, "w " * rng.randint(1, 40), *rng.choice(leaves)) for i in range(3000)]
    docs_df = create_df(spark, rows, SCHEMA)
    recipe = Recipe(levels(), 40_000, max_epochs=4, seed=7)
    remaining_budget = {
        tuple(row.path): row.budget for row in plan_budgets(docs_df, recipe).collect()
    }
    assert sum(remaining_budget.values()) == 40_000

    all_epochs_df = mix_documents(
        docs_df, Recipe(levels(), 10**9, max_epochs=4, seed=7)
    )
    expected, ids_by_epoch = [], defaultdict(list)
    for row in all_epochs_df.orderBy("epoch", "draw").collect():
        ids_by_epoch[row.epoch].append(row.doc_id)
        if remaining_budget[row.lang, row.source] > 0:
            remaining_budget[row.lang, row.source] -= row.n_tokens
            expected.append((row.doc_id, row.epoch))
    assert ids_by_epoch[0] != ids_by_epoch[1] and sorted(ids_by_epoch[0]) == sorted(
        ids_by_epoch[3]
    ) == list(range(3000))
    with settings(spark, corpus.NO_BROADCAST_CONF):
        mixture_df = mix_documents(docs_df.repartition(7), recipe)
        assert not corpus.uses_python_udf(mixture_df)
        assert_same_rows(mixture_df.select("doc_id", "epoch"), expected)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    valid_rows = [(1, "a b"), (1, "a b"), (None, "c"), (2, "w " * 300_000)]
    rows = [(*row, None, "a") for row in [*valid_rows, (3, None), (4, " ")]] + [
        (5, "", "en", "a")
    ]
    docs_df = corpus.add_conflicting_columns(
        create_df(spark, rows, SCHEMA), "epoch", "path", "budget"
    )
    mixture_df = mix_documents(docs_df, Recipe(levels()))
    assert mixture_df.columns == [*docs_df.columns, "n_tokens", "draw"]
    assert_same_rows(
        mixture_df.select("doc_id", "epoch", "n_tokens", "path"),
        [(doc_id, 0, len(text.split()), "mine") for doc_id, text in valid_rows],
    )
    assert (
        mix_documents(create_df(spark, [], SCHEMA), Recipe(levels(), 100)).collect()
        == []
    )


def test_budget_cutoff_can_fall_between_duplicate_rows(spark):
    rows = [(1, "a b c d e", "en", "a")] * 1000 + [(2, "a b c", "de", "a")] * 500
    docs_df = corpus.add_conflicting_columns(
        create_df(spark, rows, SCHEMA), "path", "start"
    )
    mixture_df = mix_documents(docs_df, Recipe(levels(), 100))
    assert_same_rows(
        mixture_df.groupBy("lang").sum("n_tokens"), [("en", 75), ("de", 27)]
    )
    assert not corpus.uses_python_udf(mixture_df)


def test_uses_existing_domain_when_present(spark):
    rows = [(1, "a", "en", "src9", "books"), (2, "b", "en", "src4", None)]
    mixture_df = jobs.mix_with_default_recipe(
        create_df(spark, rows, f"{SCHEMA}, domain string")
    )
    assert_same_rows(
        mixture_df.select("doc_id", "domain"), [(1, "books"), (2, "science")]
    )


def test_job_approximates_default_domain_weights(spark, sample_dir):
    tokens_by_domain = Counter()
    for row in jobs.source_mixture(spark, sample_dir).collect():
        tokens_by_domain[row.domain] += row.n_tokens
    shares = {
        domain: n / tokens_by_domain.total() for domain, n in tokens_by_domain.items()
    }
    assert shares == pytest.approx(jobs.DOMAIN_WEIGHTS, abs=0.03)
