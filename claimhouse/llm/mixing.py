"""Sample a corpus to target mixture weights under a token budget. No Python runs on the executors.

Documents are grouped into a hierarchy, such as domain, language, source, and the budget is allocated top-down in
proportion to the weights. If a node cannot fill its allocation even at the maximum number of epochs, the shortfall is
redistributed to its siblings; only what they cannot cover together goes to the parent's siblings. Each leaf then
samples its documents in a seeded order, one epoch at a time, until its budget is exhausted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    least,
    lit,
    posexplode,
    shiftrightunsigned,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from claimhouse.llm.rows import unwrap_rows, wrap_rows
from claimhouse.llm.words import word_count
from claimhouse.operators.skew import join_lookup
from claimhouse.storage import materialise, drop_scratch_tables


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy. Its nodes are the values of ``column``, or the ``groups`` that those values map to.

    If groups are given, ungrouped values map to 'other'. Weights are relative to the siblings present in the data.
    Unlisted or null nodes get ``default_weight``, and a weight of 0 excludes a node.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0
    groups: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def node(self) -> Column:
        """Return the node that a document belongs to at this level."""
        value = col(self.column).cast("string")
        group_cases = [
            when(value.isin(list(members)), name)
            for name, members in self.groups.items()
        ]
        return coalesce(*group_cases, lit("other")) if group_cases else value

    def weight(self, node: Column) -> Column:
        """Return the weight of a node at this level."""
        weight_cases = [
            when(node == name, float(weight)) for name, weight in self.weights.items()
        ]
        return coalesce(*weight_cases, lit(float(self.default_weight)))


@dataclass(frozen=True)
class Recipe:
    """Mixture configuration: levels from root to leaf, a token budget (default: the corpus size) and an epoch limit."""

    levels: Sequence[Level]
    token_budget: int | None = None
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [
            weight
            for level in self.levels
            for weight in (level.default_weight, *level.weights.values())
        ]
        if not weights or min(*weights, self.max_epochs, self.token_budget or 0) < 0:
            raise ValueError(
                "A recipe needs a level, and none of its numbers may be negative."
            )

    @property
    def path(self) -> list[str]:
        """The names of the columns that hold a row's node at each level."""
        return [f"node_{depth}" for depth in range(len(self.levels))]


def mix_corpus(
    docs: DataFrame, recipe: Recipe, token_count: Column | None = None
) -> DataFrame:
    """Return each selected row once per zero-based ``epoch`` it is sampled in, with ``n_tokens`` and ``shuffle_key``.

    ``token_count`` gives a document's length and defaults to its word count. Each leaf orders its documents by epoch
    and shuffle key, then takes the longest prefix of whole documents that fits its budget; the selection does not
    depend on the physical data layout. Rows without tokens, such as null and empty texts, are never selected. Null
    nodes and null ids are treated as ordinary values. Rows with the same id and text are selected or dropped together.
    Existing columns with output names are overwritten and others pass through. Empty input returns an empty result.
    """
    doc_length = (
        word_count(col("text")) if token_count is None else token_count.cast("long")
    )
    node_cols = {name: level.node() for name, level in zip(recipe.path, recipe.levels)}
    wrapped_docs = wrap_rows(
        docs, **node_cols, n_tokens=doc_length, identity=xxhash64("doc_id", "text")
    )
    doc_lengths = materialise(wrapped_docs.drop("row"))
    non_empty_docs = doc_lengths.filter(col("n_tokens") > 0)
    leaf_aggs = F.sum("n_tokens").alias("stock"), count("*").alias("documents")
    leaves = materialise(non_empty_docs.groupBy(*recipe.path).agg(*leaf_aggs))
    budgets = allocate_leaf_budgets(leaves, recipe)
    cutoffs = _find_epoch_cutoffs(non_empty_docs, budgets, recipe)
    drop_scratch_tables(doc_lengths, leaves, budgets)

    in_last_epoch = _shuffle_key(recipe, "last_epoch") < col("stop_key")
    num_epochs = when(
        col("n_tokens") > 0, col("last_epoch") + in_last_epoch.cast("int")
    )
    docs_with_cutoffs = join_lookup(
        wrapped_docs, cutoffs, recipe.path, rows_per_key="documents"
    )
    sampled_docs = docs_with_cutoffs.select(
        "*", posexplode(array_repeat(lit(0), num_epochs)).alias("epoch", "filler")
    )
    return unwrap_rows(
        sampled_docs,
        n_tokens=col("n_tokens"),
        epoch=col("epoch"),
        shuffle_key=_shuffle_key(recipe, "epoch"),
    )


def allocate_leaf_budgets(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """Add a ``budget`` to rows with the recipe's ``path``, available tokens (``stock``) and a ``documents`` count.

    Budgets are integers that sum to the recipe's token budget, or to the leaves' total capacity if that is smaller.
    """
    weights = [
        level.weight(col(name)) for name, level in zip(recipe.path, recipe.levels)
    ]
    capacity = when(array_min(array(*weights)) > 0, col("stock") * recipe.max_epochs)
    eligible_leaves = leaves.withColumn("capacity", capacity).filter(
        col("capacity") > 0
    )
    total_budget = (
        leaves.select(F.sum("stock")).first()[0]
        if recipe.token_budget is None
        else recipe.token_budget
    )
    sum_aggs = [F.sum(name).alias(name) for name in ("capacity", "stock", "documents")]
    parent_budgets = None
    for depth, weight in enumerate(weights):
        parent_cols = recipe.path[:depth]
        nodes = (
            eligible_leaves.groupBy(*parent_cols, recipe.path[depth])
            .agg(*sum_aggs)
            .withColumn("weight", weight)
        )
        if parent_budgets is None:
            nodes = nodes.withColumn("pool", lit(total_budget).cast("long"))
        else:
            nodes = join_lookup(
                nodes,
                parent_budgets.select(*parent_cols, col("budget").alias("pool")),
                parent_cols,
            )
        level_budgets = materialise(
            _allocate_sibling_budgets(nodes, parent_cols, recipe.path[depth])
        )
        if parent_budgets is not None:
            drop_scratch_tables(parent_budgets)
        parent_budgets = level_budgets
    return parent_budgets


def _allocate_sibling_budgets(
    nodes: DataFrame, parent_cols: Sequence[str], node_col: str
) -> DataFrame:
    """Split each parent's ``pool`` by ``weight``, redistributing any excess over a node's capacity (water-filling).

    Each window partition holds one row per child node, never one per document.
    """
    sibling_window = Window.partitionBy(*parent_cols)
    ordered_window = sibling_window.orderBy(col("capacity") / col("weight"), node_col)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reverse_window = sibling_window.orderBy(
        desc(col("capacity") / col("weight")), desc(node_col)
    )
    # Tokens per unit of weight if exactly the preceding nodes are at capacity. The actual rate is the maximum of these.
    rate = (col("pool") - zeroifnull(F.sum("capacity").over(preceding_window))) / F.sum(
        "weight"
    ).over(reverse_window)
    is_saturated = col("capacity") <= F.max("rate").over(sibling_window) * col("weight")
    remaining_budget = col("pool") - zeroifnull(
        F.sum(when(col("full"), col("capacity"))).over(sibling_window)
    )
    # Round the running total instead of each share so that no tokens are lost to rounding.
    cumulative_budget = zeroifnull(
        F.round(
            remaining_budget
            * try_divide("claimed", F.max("claimed").over(sibling_window))
        ).cast("long")
    )
    allocation = least(
        "capacity", col("dealt") - lag("dealt", 1, 0).over(ordered_window)
    )
    return (
        nodes.withColumn("rate", rate)
        .withColumn("full", is_saturated)
        .withColumn(
            "claimed", F.sum(when(~col("full"), col("weight"))).over(cumulative_window)
        )
        .withColumn("dealt", cumulative_budget)
        .withColumn("budget", when(col("full"), col("capacity")).otherwise(allocation))
        .select(*parent_cols, node_col, "stock", "documents", "budget")
    )


def _shuffle_key(recipe: Recipe, epoch_col: str) -> Column:
    return shiftrightunsigned(xxhash64(lit(recipe.seed), col(epoch_col), "identity"), 1)


def _find_epoch_cutoffs(
    doc_lengths: DataFrame, budgets: DataFrame, recipe: Recipe
) -> DataFrame:
    """Return each leaf's partial ``last_epoch`` and ``stop_key``, the shuffle key of its first excluded document.

    The keys of a leaf with n documents are range-partitioned into about sqrt(n) bands. Tokens are summed per band, and
    only the band in which the budget runs out is sorted, so a task sees only about sqrt(n) rows of even the largest leaf.
    """
    epoch_cols = {
        "last_epoch": expr("CAST(budget DIV stock AS INT)"),
        "left": col("budget") % col("stock"),
        "band_width": call_function("div", lit((1 << 63) - 1), ceil(sqrt("documents"))),
    }
    keyed_docs = (
        join_lookup(
            doc_lengths,
            budgets.withColumns(epoch_cols),
            recipe.path,
            rows_per_key="documents",
        )
        .withColumn("key", _shuffle_key(recipe, "last_epoch"))
        .withColumn("band", expr("key DIV band_width"))
    )
    leaf_window = Window.partitionBy(*recipe.path)
    cutoff_bands = materialise(
        keyed_docs.groupBy(*recipe.path, "band", "left")
        .agg(F.sum("n_tokens").alias("in_band"))
        .withColumn(
            "left",
            col("left")
            - F.sum("in_band").over(leaf_window.orderBy("band"))
            + col("in_band"),
        )
        .filter((col("left") >= 0) & (col("left") < col("in_band")))
    )
    cutoffs = materialise(
        join_lookup(keyed_docs.drop("left"), cutoff_bands, [*recipe.path, "band"])
        .withColumn("through", F.sum("n_tokens").over(leaf_window.orderBy("key")))
        .filter(col("through") > col("left"))
        .groupBy(*recipe.path, "documents", "last_epoch")
        .agg(F.min("key").alias("stop_key"))
    )
    drop_scratch_tables(cutoff_bands)
    return cutoffs
