"""Mix sources to target weights using hierarchical token budgets.

Documents are grouped into the leaves of a hierarchy such as domain > language > source, and a token budget is
allocated top-down by weight. A node's shortfall is redistributed to its siblings, and to other branches only if
all siblings are exhausted too. Each leaf then orders its documents epoch by epoch, with a different seeded order
per epoch, and selects the prefix whose token count is closest to its budget.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    try_subtract,
    when,
    xxhash64,
)

from ticklake.folders import materialize
from ticklake.llm.columns import unpack_row
from ticklake.operators.lookup import join_lookup

# Leading rank bits to bucket by in each pass of the cutoff search, so that only the final bucket is sorted.
RANGE_BITS = (8, 16)


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy: its key column, and each node's weight relative to its siblings.

    Weights are keyed by node name or by a tuple with the full path from the root, which takes precedence. Other
    nodes, including the null key, use `default`. A node with weight 0 gets no budget.
    """

    key: Column | str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("weights must be finite and not negative")

    def weight_of(self, node_path: Column) -> Column:
        """Return the weight of a node at this level, given its path."""
        name = element_at(node_path, -1)
        weight_items = self.weights.items()
        by_path = (
            when(node_path == lit(list(key)), weight)
            for key, weight in weight_items
            if isinstance(key, tuple)
        )
        by_name = (
            when(name == key, weight)
            for key, weight in weight_items
            if isinstance(key, str)
        )
        return coalesce(*by_path, *by_name, lit(float(self.default)))


@dataclass(frozen=True)
class Recipe:
    """Mix configuration: the hierarchy levels (top-down), the maximum epochs per document, and the ordering seed."""

    levels: Sequence[Level]
    max_epochs: float = 1
    seed: int = 0

    def leaf(self) -> Column:
        """Return the path of a document's leaf node."""
        keys = (
            col(level.key) if isinstance(level.key, str) else level.key
            for level in self.levels
        )
        return array(*(key.cast("string") for key in keys))

    def rank(self, epoch: Column) -> Column:
        """Return a document's pseudorandom sort key for an epoch. Rows with the same id, including null, tie."""
        return xxhash64(lit(self.seed).cast("long"), epoch.cast("long"), "doc_id")


def build_mix_plan(
    documents: DataFrame, n_tokens: Column, recipe: Recipe, budget: int | float
) -> DataFrame:
    """Materialize one row per leaf: `supply` and `budget` in tokens, `whole_epochs`, and the partial epoch's cutoff.

    An int `budget` is a token count; a float is a multiple of the total input tokens. If the budget cannot be
    met, each leaf contributes its maximum. Null or negative `n_tokens` counts as 0, and leaves without tokens are
    excluded. Text is never shuffled, and each task processes only a small fraction of a leaf.
    """
    token_count = greatest(n_tokens.cast("long"), lit(0))
    doc_sizes = materialize(
        documents.select(
            recipe.leaf().alias("leaf"), "doc_id", token_count.alias("n_tokens")
        )
    )
    leaf_totals = materialize(
        doc_sizes.groupBy("leaf")
        .agg(F.sum("n_tokens").alias("supply"))
        .filter("supply > 0")
    )
    if isinstance(budget, float):
        budget = round(budget * (leaf_totals.agg(F.sum("supply")).first()[0] or 0))
    epoch_exprs = ("budget div supply AS whole_epochs", "budget % supply AS rest")
    budgets = materialize(
        allocate_leaf_budgets(leaf_totals, recipe, budget).selectExpr("*", *epoch_exprs)
    )
    return materialize(
        budgets.join(
            _compute_cutoff_ranks(doc_sizes, budgets.filter("rest > 0"), recipe),
            "leaf",
            "left",
        ).drop("rest")
    )


def sample_mix(documents: DataFrame, plan: DataFrame, recipe: Recipe) -> DataFrame:
    """Return the documents selected by `plan`, with all columns, once per zero-based `epoch` that includes them.

    A null key is treated as a regular node. Rows with the same id, including null, are selected or dropped
    together. An existing `epoch` column is overwritten. Empty input or a zero budget returns no rows.
    """
    keyed_df = documents.select(
        recipe.leaf().alias("leaf"), "doc_id", struct("*").alias("given")
    )
    in_partial_epoch = recipe.rank(col("whole_epochs")) <= col("last_rank")
    sampled_df = (
        join_lookup(
            keyed_df,
            plan.select("leaf", "whole_epochs", "last_rank"),
            ["leaf"],
            spread_by=["doc_id"],
        )
        .select(
            "given",
            (col("whole_epochs") + when(in_partial_epoch, 1).otherwise(0)).alias(
                "uses"
            ),
        )
        .filter("uses > 0")
        .select("given", explode(sequence(lit(0), col("uses") - 1)).alias("epoch"))
    )
    return unpack_row(sampled_df, epoch=col("epoch"))


def allocate_leaf_budgets(
    leaf_totals: DataFrame, recipe: Recipe, budget: int
) -> DataFrame:
    """Add an integer token `budget` to `leaf, supply` rows. They sum to the total budget, capped at total capacity."""
    if budget < 0 or recipe.max_epochs < 0:
        raise ValueError("the budget and max_epochs must not be negative")
    levels = [
        (F.slice("leaf", 1, depth), level)
        for depth, level in enumerate(recipe.levels, 1)
    ]
    eligible_leaves = leaf_totals
    for node_path, level in levels:
        eligible_leaves = eligible_leaves.filter(level.weight_of(node_path) > 0)
    capacity = F.sum(floor(col("supply") * recipe.max_epochs)).alias("capacity")
    allocations = None
    for depth, (node_path, level) in enumerate(levels):
        nodes = eligible_leaves.groupBy(node_path.alias("node")).agg(capacity)
        nodes = nodes.withColumns(
            {
                "parent": F.slice("node", 1, depth),
                "weight": level.weight_of(col("node")),
            }
        )
        if allocations is None:
            nodes_with_parent_budget = nodes.withColumn("offer", lit(budget))
        else:
            nodes_with_parent_budget = nodes.join(
                allocations.toDF("parent", "offer"), "parent"
            )
        allocations = _allocate_sibling_budgets(nodes_with_parent_budget)
    return eligible_leaves.join(allocations.toDF("leaf", "budget"), "leaf")


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget (`offer`) by weighted water-filling: any excess over capacity goes to siblings."""
    sibling_window = Window.partitionBy("parent")
    saturation_window = sibling_window.orderBy(col("capacity") / col("weight"), "node")
    capacity, weight, parent_budget, is_full = map(
        col, ("capacity", "weight", "offer", "is_full")
    )

    def sum_preceding(value: Column) -> Column:
        return coalesce(
            F.sum(value).over(
                saturation_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            lit(0),
        )

    reaches_capacity = (
        capacity * (F.sum(weight).over(sibling_window) - sum_preceding(weight))
        <= (parent_budget - sum_preceding(capacity)) * weight
    )
    cumulative_open_weight = F.sum(when(~is_full, weight)).over(
        saturation_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    remaining_budget = parent_budget - F.sum(when(is_full, capacity).otherwise(0)).over(
        sibling_window
    )
    # Round the running total rather than each share to keep the sum exact.
    cumulative_allocation = F.round(
        remaining_budget
        * (col("open_weight") / F.max("open_weight").over(sibling_window))
    ).cast("long")
    share = col("dealt") - coalesce(lag("dealt").over(saturation_window), lit(0))
    return (
        nodes.withColumn("is_full", reaches_capacity)
        .withColumn("open_weight", cumulative_open_weight)
        .withColumn("dealt", cumulative_allocation)
        .select(
            "node",
            when(is_full, capacity).otherwise(least(capacity, share)).alias("budget"),
        )
    )


def _compute_cutoff_ranks(
    doc_sizes: DataFrame, budgets: DataFrame, recipe: Recipe
) -> DataFrame:
    """Compute the `last_rank` of each leaf's partial epoch. A document is included if at least half of it fits."""
    ranked_df = join_lookup(
        doc_sizes, budgets.select("leaf", "whole_epochs", "rest"), ["leaf"]
    )
    ranked_df = ranked_df.withColumn("rank", recipe.rank(col("whole_epochs")))
    for bits in RANGE_BITS:
        ranked_df = ranked_df.withColumn("range", shiftright("rank", 64 - bits))
        cutoff_ranges = _find_budget_cutoff(ranked_df, "range").select(
            "leaf", "range", "rest"
        )
        ranked_df = materialize(
            join_lookup(ranked_df.drop("rest"), cutoff_ranges, ["leaf", "range"])
        )
    cutoffs = _find_budget_cutoff(ranked_df, "rank")
    is_excluded = 2 * col("rest") < col("n_tokens")
    return cutoffs.select(
        "leaf", try_subtract("rank", is_excluded.cast("long")).alias("last_rank")
    )


def _find_budget_cutoff(ranked_df: DataFrame, order_col: str) -> DataFrame:
    """Find each leaf's `order_col` value where cumulative tokens reach `rest`, and the budget remaining before it."""
    running_window = (
        Window.partitionBy("leaf")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranked_df.groupBy("leaf", "rest", order_col)
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn(
            "rest",
            col("rest") - F.sum("n_tokens").over(running_window) + col("n_tokens"),
        )
        .filter("rest BETWEEN 1 AND n_tokens")
    )
