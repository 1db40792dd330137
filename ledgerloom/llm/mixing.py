"""Weighted data mixing that allocates token budgets over a hierarchy such as domain, language,
source.

A node's capacity is its token count times ``max_epochs``. Each parent splits its budget among its
children by weight, and any excess over a child's capacity is redistributed to its siblings. Excess
moves to the parent's siblings only when all of its children are at capacity. Each leaf then samples
documents epoch by epoch, using a separate seeded order per epoch, until its budget is reached.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.steps import saved, saved_result

# Bucket each epoch into 2 ** 12 hash ranges, so only the range with the budget cutoff is sorted.
RANGE_BITS = 12


@dataclass(frozen=True)
class MixLevel:
    """One level of the mixing hierarchy and the sampling weights of its nodes.

    Values of ``column`` that are null or missing from ``weights`` use the ``default`` weight. Each
    weight is multiplied by the node's token count raised to ``size_exponent``: 0 ignores size, and
    1 keeps the natural proportions. Weights are normalized over the siblings present in the data.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0
    size_exponent: float = 0.0

    def __post_init__(self):
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError(f"The weights of {self.column} can't be negative")

    def weight(self, value: Column) -> Column:
        cases = [
            F.when(value == name, float(weight))
            for name, weight in self.weights.items()
        ]
        return F.coalesce(*cases, F.lit(float(self.default)))


@dataclass(frozen=True)
class MixRecipe:
    """Mix settings. The budget is ``total_tokens``, or ``share`` times the corpus tokens if None."""

    levels: Sequence[MixLevel]
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 4
    seed: int = 0


def mix(docs: DataFrame, token_count: Column, recipe: MixRecipe) -> DataFrame:
    """Return the sampled documents with all columns, one row per document and zero-based ``epoch``.

    Null and negative values of ``token_count`` are treated as 0. Documents are never truncated: one
    is selected if it starts within the budget, so a leaf overshoots by less than one document. Rows
    in a leaf with the same ``doc_id``, including null, are sampled together as one document. Leaves
    with zero tokens or weight are skipped. If the budget exceeds the corpus's capacity, the corpus
    is used in full. An existing ``epoch`` column is overwritten.
    """
    rows = _leaf_rows(docs, token_count, recipe)

    def compute_cutoffs() -> DataFrame:
        doc_sizes = saved(rows.drop("row"))
        return _leaf_cutoffs(
            doc_sizes, saved(_allocate_budgets(doc_sizes, recipe)), recipe.seed
        )

    cutoffs = saved_result(docs.sparkSession, compute_cutoffs)
    in_last_epoch = F.coalesce(
        _shuffle_position(recipe.seed) <= F.col("last_position"), F.lit(False)
    )
    num_epochs = F.col("full_epochs") + in_last_epoch.cast("int")
    return (
        rows.join(cutoffs, "path")
        .where(num_epochs > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), num_epochs - 1)))
        .select(F.col("row").withField("epoch", F.col("epoch")).alias("row"))
        .select("row.*")
    )


def leaf_budgets(docs: DataFrame, token_count: Column, recipe: MixRecipe) -> DataFrame:
    """Return the ``path``, ``tokens`` and ``budget`` that ``mix`` uses for each eligible leaf."""
    return _allocate_budgets(_leaf_rows(docs, token_count, recipe), recipe)


def _leaf_rows(docs: DataFrame, token_count: Column, recipe: MixRecipe) -> DataFrame:
    return docs.select(
        F.array(*[F.col(level.column).cast("string") for level in recipe.levels]).alias(
            "path"
        ),
        "doc_id",
        F.greatest(token_count.cast("long"), F.lit(0)).alias("tokens"),
        F.struct("*").alias("row"),
    )


def _allocate_budgets(doc_sizes: DataFrame, recipe: MixRecipe) -> DataFrame:
    leaves = saved(doc_sizes.groupBy("path").agg(F.sum("tokens").alias("tokens")))
    total_budget = F.coalesce(
        F.lit(recipe.total_tokens), F.floor(F.sum("tokens") * recipe.share)
    )
    nodes = leaves.agg(
        F.array().cast("array<string>").alias("path"), total_budget.alias("budget")
    )
    eligible_leaves = leaves.where(F.col("tokens") > 0)
    for depth, level in enumerate(recipe.levels):
        eligible_leaves = eligible_leaves.where(level.weight(F.col("path")[depth]) > 0)

    for depth, level in enumerate(recipe.levels):
        size_factor = F.pow("tokens", F.lit(level.size_exponent))
        children = (
            eligible_leaves.groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg(F.sum("tokens").alias("tokens"))
            .withColumn("parent", F.slice("path", 1, depth))
            .withColumn("weight", level.weight(F.col("path")[depth]) * size_factor)
            .withColumn("supply", F.col("tokens") * recipe.max_epochs)
        )
        parents = nodes.select(
            F.col("path").alias("parent"), F.col("budget").alias("to_split")
        )
        nodes = _split_parent_budget(children.join(parents, "parent")).select(
            "path", "tokens", "budget"
        )
    return nodes


def _split_parent_budget(children: DataFrame) -> DataFrame:
    """Split each parent's budget by water-filling into integer allocations that sum to it.

    Every child gets the same number of tokens per unit of weight, capped at its capacity
    (``supply``). With children sorted by capacity per unit of weight, that rate is the maximum
    obtained by filling the first k children to capacity and sharing the remainder among the rest.
    """
    capacity = F.col("supply")
    weight = F.col("weight")
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(capacity / weight, "path")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    reverse_window = sibling_window.orderBy((capacity / weight).desc(), F.desc("path"))
    remaining_budget = F.col("to_split") - F.zeroifnull(
        F.sum(capacity).over(preceding_window)
    )
    base_allocation = F.floor(
        F.least(capacity, weight * F.max("rate").over(sibling_window))
    )
    remainder = F.col("to_split") - F.sum("whole").over(sibling_window)
    has_capacity = F.col("whole") < capacity
    should_round_up = has_capacity & (
        F.count_if(has_capacity).over(cumulative_window) <= remainder
    )
    return (
        children.withColumn(
            "rate", remaining_budget / F.sum(weight).over(reverse_window)
        )
        .withColumn("whole", base_allocation)
        .withColumn("budget", F.col("whole") + should_round_up.cast("long"))
    )


def _shuffle_position(seed: int) -> Column:
    """Return a document's seeded sort key for the partial epoch after its leaf's full epochs."""
    return F.xxhash64(F.lit(seed), "full_epochs", "doc_id")


def _leaf_cutoffs(doc_sizes: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Return each leaf's ``full_epochs`` and the ``last_position`` sampled in its partial epoch."""
    leaves = budgets.select(
        "path",
        F.expr("budget div tokens").cast("int").alias("full_epochs"),
        (F.col("budget") % F.col("tokens")).alias("wanted"),
    )
    bucketed_docs = (
        doc_sizes.join(leaves, "path")
        .withColumn("position", _shuffle_position(seed))
        .withColumn("range", F.shiftright("position", 64 - RANGE_BITS))
    )
    cutoff_ranges = saved(_find_budget_cutoff(bucketed_docs, "range"))
    boundary_docs = bucketed_docs.drop("wanted").join(cutoff_ranges, ["path", "range"])
    cutoffs = _find_budget_cutoff(boundary_docs, "position")
    return leaves.select("path", "full_epochs").join(
        cutoffs.select("path", F.col("position").alias("last_position")), "path", "left"
    )


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value at which each leaf's cumulative tokens reach ``wanted``.

    In the result, ``wanted`` is the number of tokens still needed from rows with that value.
    """
    preceding_window = (
        Window.partitionBy("path")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.groupBy("path", "wanted", order_col)
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn(
            "wanted",
            F.col("wanted") - F.zeroifnull(F.sum("tokens").over(preceding_window)),
        )
        .where(F.col("wanted").between(1, F.col("tokens")))
        .select("path", order_col, "wanted")
    )
