"""Tests for hierarchical token budget allocation and per-leaf prefix sampling."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, explode, length, lit

from tests.builders import make_df, rows
from tests.llm.corpus import DOCUMENT_SCHEMA, make_edge_case_rows, with_extra_columns
from ticklake.llm import mixing, queries
from ticklake.llm.mixing import Level, Recipe

pytestmark = pytest.mark.usefixtures("spark")

TOKEN_COUNT_SCHEMA = "doc_id bigint, lang string, source string, n_tokens bigint"


def collect_budgets(
    supplies: dict[tuple, int], recipe: Recipe, budget: int
) -> dict[tuple, int]:
    supply_df = make_df(
        "leaf array<string>, supply bigint",
        [(list(leaf), supply) for leaf, supply in supplies.items()],
    )
    return {
        tuple(row.leaf): row.budget
        for row in mixing.allocate_leaf_budgets(supply_df, recipe, budget).collect()
    }


def reference_budgets(
    capacities: dict[tuple, int],
    weights: dict[tuple, float],
    budget: float,
    node: tuple = (),
) -> dict:
    """Recursively allocate the budget by weight, capping each child at its capacity and redistributing the excess."""
    if node in capacities:
        return {node: budget}
    child_capacities = Counter()
    for leaf in (leaf for leaf in capacities if leaf[: len(node)] == node):
        child_capacities[leaf[: len(node) + 1]] += capacities[leaf]
    allocations = {}
    while child_capacities:
        weighted_shares = {
            child: (budget - sum(allocations.values()))
            * weights[child]
            / sum(map(weights.get, child_capacities))
            for child in child_capacities
        }
        allocations |= {
            child: child_capacities[child]
            for child in child_capacities
            if child_capacities[child] <= weighted_shares[child]
        } or weighted_shares
        child_capacities = {
            child: capacity
            for child, capacity in child_capacities.items()
            if child not in allocations
        }
    return {
        leaf: leaf_budget
        for child in allocations
        for leaf, leaf_budget in reference_budgets(
            capacities, weights, allocations[child], child
        ).items()
    }


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        pytest.param(40, [10, 10, 20], id="no shortage"),
        pytest.param(100, [10, 40, 50], id="a sibling makes up for it"),
        pytest.param(200, [10, 60, 130], id="then the other branch"),
        pytest.param(9_999, [10, 60, 1_000], id="all there is"),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(budget, expected):
    supplies = {
        ("en", "a"): 10,
        ("en", "b"): 60,
        ("de", "a"): 1_000,
        ("de", "unwanted"): 1_000,
    }
    recipe = Recipe([Level("lang"), Level("source", {"unwanted": 0})])
    assert collect_budgets(supplies, recipe, budget) == dict(zip(supplies, expected))


def test_random_tree_budgets_match_reference_and_sum_to_total():
    rng = random.Random(6)
    supplies = {
        tuple(rng.choices("abcd", k=3)): rng.choice([1, 10**3, 10**9, 10**13])
        for _ in range(45)
    }
    weights = {
        leaf[:depth]: rng.uniform(0.1, 5)
        for leaf in sorted(supplies)
        for depth in (1, 2, 3)
    }
    levels = [
        Level(
            "lang", {"a": 99, **{n: w for n, w in weights.items() if len(n) == depth}}
        )
        for depth in (1, 2, 3)
    ]
    budget = 3 * sum(supplies.values()) // 2
    actual = collect_budgets(supplies, Recipe(levels, max_epochs=2), budget)
    assert sum(actual.values()) == budget
    assert actual == pytest.approx(
        reference_budgets(
            {leaf: 2 * n for leaf, n in supplies.items()}, weights, budget
        ),
        abs=4,
    )


def test_each_leaf_samples_seeded_epoch_prefix_closest_to_budget(
    monkeypatch, as_if_large
):
    monkeypatch.setattr(mixing, "RANGE_BITS", (2, 4))
    rng = random.Random(7)
    corpus_df = make_df(
        TOKEN_COUNT_SCHEMA,
        [
            (n, rng.choice(["en"] * 5 + [None]), rng.choice("aaab"), rng.randrange(99))
            for n in range(600)
        ],
    )
    recipe = Recipe(
        [Level("lang", {"en": 2}), Level("source")], max_epochs=3.5, seed=11
    )
    plan = mixing.build_mix_plan(corpus_df, col("n_tokens"), recipe, budget=1.0)

    candidates_by_leaf = defaultdict(list)
    epochs_df = corpus_df.withColumn("epoch", explode(lit([0, 1, 2, 3])))
    for *candidate, lang, source in rows(
        epochs_df.select(
            "epoch", recipe.rank(col("epoch")), "doc_id", "n_tokens", "lang", "source"
        )
    ):
        candidates_by_leaf[lang, source].append(candidate)
    expected = []
    for leaf, remaining_budget in plan.select("leaf", "budget").collect():
        for epoch, _, doc_id, n_tokens in candidates_by_leaf[tuple(leaf)]:
            if remaining_budget <= 0 or 2 * remaining_budget < n_tokens:
                break
            expected.append((doc_id, epoch))
            remaining_budget -= n_tokens
    assert {epoch for _, epoch in expected} == {0, 1, 2, 3}
    assert rows(
        mixing.sample_mix(corpus_df.repartition(3), plan, recipe), "doc_id", "epoch"
    ) == sorted(expected)


def test_shuffle_order_varies_by_seed_and_epoch():
    corpus_df = make_df(TOKEN_COUNT_SCHEMA, [(n, "en", "a", 1) for n in range(20)])
    orderings = (
        corpus_df.orderBy(Recipe([], seed=seed).rank(lit(epoch))).collect()
        for seed, epoch in [(0, 0), (0, 1), (1, 0)]
    )
    assert len(set(map(tuple, orderings))) == 3


def test_every_full_epoch_includes_all_edge_case_rows():
    input_df = with_extra_columns(
        make_df(DOCUMENT_SCHEMA, make_edge_case_rows()),
        "epoch",
        "leaf",
        "uses",
        "n_tokens",
    )
    recipe = Recipe([Level("lang"), Level("source")], max_epochs=2)
    mixed_df = mixing.sample_mix(
        input_df,
        mixing.build_mix_plan(input_df, length("text"), recipe, budget=5.0),
        recipe,
    )
    assert mixed_df.columns == input_df.columns
    assert Counter(rows(mixed_df, "doc_id", "epoch")) == Counter(
        (row[0], epoch) for row in make_edge_case_rows() for epoch in (0, 1)
    )


@pytest.mark.parametrize(
    ("values", "budget"), [([], 1.0), ([(1, "en", "a", None), (2, "de", "a", 5)], 0)]
)
def test_empty_input_or_zero_budget_returns_empty_mix(values, budget):
    corpus_df = make_df(TOKEN_COUNT_SCHEMA, values)
    recipe = Recipe([Level("lang")])
    assert (
        rows(
            mixing.sample_mix(
                corpus_df,
                mixing.build_mix_plan(corpus_df, col("n_tokens"), recipe, budget),
                recipe,
            )
        )
        == []
    )


def test_sample_dataset_mix_matches_domain_weights(spark, snapshots):
    tokens_by_domain = dict(
        rows(
            queries.mixed_sources(spark, str(snapshots / "sf0.01"))
            .groupBy("domain")
            .sum("n_tokens")
        )
    )
    assert {
        domain: 100 * n / sum(tokens_by_domain.values())
        for domain, n in tokens_by_domain.items()
    } == pytest.approx(queries.DOMAIN_WEIGHTS, abs=1.5)
