"""Mix sources to target weights by allocating a token budget across a hierarchy of groups.

Each level of the hierarchy is a column, such as domain, language or source. Every node splits its
budget among its children by weight. A child's shortfall is redistributed to its siblings, and only
propagates upward if they cannot cover it. Each leaf then samples its documents in a seeded order,
over as many epochs as needed to fill its budget.

Only DataFrame operations are used. The texts are scanned twice, and are never shuffled as long as
the leaf table is small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmast.operators.joins import Lookup, lookup_join
from lexmast.session import materialize, materialize_as_parquet

_WORD = r"[^ \t-\r]+"
_OUTPUT_COLUMNS = ("epoch", "order_key", "n_tokens", "tokens_taken")


@dataclass(frozen=True)
class MixtureConfig:
    """Target size and composition of a data mixture.

    Attributes:
        weights: Maps each level's column, top level first, to the weights of its values relative
            to their siblings. A key is either a value or a full path such as ("web", "en"); paths
            take precedence. A weight of 0 excludes the group.
        default_weight: Weight of any unlisted value, including null.
        total_tokens: Target size of the mixture. Defaults to ``share`` times the corpus size.
        max_epochs: Maximum number of passes over a leaf. May be fractional.
    """

    weights: Mapping[str, Mapping[str | tuple[str, ...], float]]
    default_weight: float = 1.0
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        settings = [
            self.default_weight,
            self.total_tokens or 0,
            self.share,
            self.max_epochs,
        ]
        if not self.weights or not all(
            0 <= value < float("inf") for value in weights + settings
        ):
            raise ValueError(
                "a recipe needs a level, and finite numbers that are not negative"
            )

    def path(self) -> Column:
        """Return an array column with the path to each document's leaf group."""
        return F.array(*(F.col(level).cast("string") for level in self.weights))

    def weight(self, path: Column, depth: int) -> Column:
        """Look up the weight of the node at ``path``, which has length ``depth``."""
        weight = F.lit(float(self.default_weight))
        level_weights = list(self.weights.values())[depth - 1]
        for key_type, lookup_key in ((str, path[depth - 1]), (tuple, path)):
            entries = [
                F.lit(item)
                for key, value in level_weights.items()
                if isinstance(key, key_type)
                for item in (key if key_type is str else list(key), float(value))
            ]
            if entries:
                weight = F.coalesce(
                    F.try_element_at(F.create_map(*entries), lookup_key), weight
                )
        return weight


def mix_sources(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Sample the mixture, returning one row per document per epoch with four added columns.

    Each leaf's sampling order is given by ``epoch`` (zero-based) and ``order_key``.
    ``tokens_taken`` equals the document's ``n_tokens`` unless the budget runs out partway through
    it. The text itself is never truncated.

    Null is treated as a separate group at every level. Documents with no tokens, such as null or
    empty texts, are excluded. Rows with the same id and text have the same order key, and at the
    budget cutoff they split the remaining tokens evenly, rounded up. Empty input yields an empty
    result. Input columns named like the four added columns are overwritten.

    Args:
        token_count: Length of each document. Defaults to the number of words in ``text``.
    """
    doc_length = (
        F.regexp_count("text", F.lit(_WORD)) if token_count is None else token_count
    )
    annotated_docs = docs.select(
        F.struct("*").alias("row"),
        config.path().alias("path"),
        F.xxhash64("doc_id", "text").alias("identity"),
        doc_length.cast("long").alias("n_tokens"),
    )
    doc_sizes = materialize_as_parquet(annotated_docs.drop("row")).where(
        F.col("n_tokens") > 0
    )
    docs_with_cutoffs = Lookup(_stream_cutoffs(doc_sizes, config)).join(
        annotated_docs, ["path"]
    )

    epoch = F.col("epoch")
    full_epochs = F.col("full_epochs")
    n_tokens = F.col("n_tokens")
    is_within_cutoff = _order_key(config, full_epochs) <= F.col("last_key")
    n_epochs = full_epochs + F.coalesce(is_within_cutoff.cast("int"), F.lit(0))
    epochs = F.when((n_epochs > 0) & (n_tokens > 0), F.sequence(F.lit(0), n_epochs - 1))
    is_at_cutoff = (epoch == full_epochs) & (
        _order_key(config, epoch) == F.col("last_key")
    )
    return docs_with_cutoffs.withColumn("epoch", F.explode(epochs)).select(
        *(
            F.col("row")[name].alias(name)
            for name in docs.columns
            if name.lower() not in _OUTPUT_COLUMNS
        ),
        "epoch",
        _order_key(config, epoch).alias("order_key"),
        "n_tokens",
        F.when(is_at_cutoff, F.col("last_tokens"))
        .otherwise(n_tokens)
        .alias("tokens_taken"),
    )


def leaf_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add an integer token ``budget`` to each leaf row (``path``, ``n_tokens``).

    The budgets sum to the configured total, capped at the number of tokens the leaves can supply.
    """
    depth, path = len(config.weights), F.col("path")
    nodes = leaves.withColumn("supply", F.floor(F.col("n_tokens") * config.max_epochs))
    levels = []
    for level in range(depth, 0, -1):
        weight = config.weight(path, level)
        supply = F.when(weight > 0, F.col("supply")).otherwise(0)
        parent = F.slice(path, 1, level - 1)
        levels.append(
            nodes.withColumns({"weight": weight, "supply": supply, "parent": parent})
        )
        totals = (F.sum(name).alias(name) for name in ("n_tokens", "supply"))
        nodes = levels[-1].groupBy(F.col("parent").alias("path")).agg(*totals)

    target = config.total_tokens
    total_budget = (
        F.floor(F.col("n_tokens") * config.share) if target is None else F.lit(target)
    )
    budgets = nodes.withColumn("budget", total_budget)
    for children in reversed(levels):
        parent_budgets = budgets.select(
            path.alias("parent"), F.col("budget").alias("funds")
        )
        budgets = _allocate_budgets(children.join(parent_budgets, "parent"))
    return budgets.select(*leaves.columns, "budget")


def _allocate_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's budget by water-filling: proportional to weight, capped at supply."""
    supply, weight = F.col("supply"), F.col("weight")
    parent_window = Window.partitionBy("parent")
    ordered_window = parent_window.orderBy(F.try_divide(supply, weight), "path")
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    # Tokens per unit weight if only the preceding siblings are capped. The true rate is the max.
    remaining = F.col("funds") - F.sum(supply).over(running_window) + supply
    rate = F.try_divide(
        remaining,
        F.sum(weight).over(parent_window) - F.sum(weight).over(running_window) + weight,
    )
    exact_budget = F.least(supply, weight * F.max("rate").over(parent_window))
    # Round the running total rather than each allocation so that no tokens are lost.
    rounded_budget = F.col("running") - F.lag("running", 1, 0).over(ordered_window)
    return (
        children.withColumn("rate", rate)
        .withColumn("exact", exact_budget)
        .withColumn("running", F.floor(F.sum("exact").over(running_window) + 0.5))
        .withColumn("budget", F.least(supply, rounded_budget))
    )


def _stream_cutoffs(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each leaf's ``full_epochs`` and its partial epoch's ``last_key`` and ``last_tokens``.

    The order keys of a leaf with n documents are bucketed into about sqrt(n) ranges. Per-range
    token totals identify the range containing the cutoff, so only that range needs sorting.
    """
    leaves = doc_sizes.groupBy("path").agg(
        F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n")
    )
    sampling_plan = Lookup(
        leaf_budgets(materialize(leaves), config).select(
            "path",
            F.expr("budget div n_tokens").cast("int").alias("full_epochs"),
            (F.col("budget") % F.col("n_tokens")).alias("rest"),
            (63 - F.floor(F.log2("n") / 2)).cast("int").alias("range_bits"),
        )
    )
    keyed_docs = (
        sampling_plan.join(doc_sizes, ["path"])
        .withColumn("key", _order_key(config, F.col("full_epochs")))
        .withColumn("range", F.expr("shiftright(key, range_bits)"))
    )
    cutoff_ranges = _find_budget_cutoff(keyed_docs, "range").drop("n")
    cutoff_keys = _find_budget_cutoff(
        lookup_join(keyed_docs.drop("rest"), cutoff_ranges, ["path", "range"]), "key"
    )
    cutoffs = cutoff_keys.select(
        "path",
        F.col("key").alias("last_key"),
        F.expr("(rest + n - 1) div n").alias("last_tokens"),
    )
    return sampling_plan.table.select("path", "full_epochs").join(
        cutoffs, "path", "left"
    )


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value at which each leaf's remaining budget (``rest``) runs out.

    The result includes the row count for that value and the budget remaining on reaching it.
    """
    totals = df.groupBy("path", "rest", order_col).agg(
        F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n")
    )
    running_window = (
        Window.partitionBy("path")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    remaining = (
        F.col("rest") - F.sum("n_tokens").over(running_window) + F.col("n_tokens")
    )
    cutoffs = totals.withColumn("rest", remaining).where(
        F.col("rest").between(1, F.col("n_tokens"))
    )
    return cutoffs.drop("n_tokens")


def _order_key(config: MixtureConfig, epoch: Column) -> Column:
    return F.xxhash64(F.lit(config.seed), epoch, "identity")
