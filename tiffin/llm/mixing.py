"""Sample a corpus to target mixture weights over a hierarchy, such as domain, then language, then source.

The token budget is allocated top-down in proportion to the weights. A node's capacity is capped by the epoch limit. Any
excess is redistributed to its siblings first, and to its ancestors' siblings only once those are at capacity too.

Each leaf then reads its documents epoch by epoch, in a seeded random order, and takes the longest prefix within its
budget. The cutoff is found from histograms of the sampling keys, so no leaf is ever sorted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.measures import zero_if_null
from tiffin.llm.corpus import sanitize_text, wrap_in_struct
from tiffin.operators.joins import salted_join
from tiffin.sources.scratch import materialize

# Weights are scaled to integers so that budgets are computed exactly. Each level's largest weight maps to this value.
# It is a multiple of every integer up to 16, which keeps simple ratios exact.
_WEIGHT_UNITS = 720_720_000

# Low bits of the sampling key that each histogram pass drops. Each pass refines the bin found by the previous one.
_HISTOGRAM_SHIFTS = (56, 48, 0)


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture hierarchy.

    Attributes:
        label: Column name or expression that gives a document's node label. Null is a valid label.
        weights: Weight of each label relative to its siblings. Nodes with weight 0 are excluded.
        default_weight: Weight of labels not listed in ``weights``.
    """

    label: str | Column
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self):
        if min([self.default_weight, *self.weights.values()]) < 0:
            raise ValueError("weights must not be negative")

    def name(self) -> Column:
        """Return a document's node label as a string."""
        return (F.col(self.label) if isinstance(self.label, str) else self.label).cast(
            "string"
        )

    def weight_of(self, name: Column) -> Column:
        """Return a node's weight, scaled to an integer."""
        unit = (max([self.default_weight, *self.weights.values()]) or 1) / _WEIGHT_UNITS
        cases = (
            F.when(name == label, round(weight / unit))
            for label, weight in self.weights.items()
        )
        return F.coalesce(*cases, F.lit(round(self.default_weight / unit))).cast(
            "decimal(18, 0)"
        )


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for a data mixture.

    Attributes:
        levels: Levels of the hierarchy, from top to bottom.
        tokens: Token budget, or None to use the corpus's total token count.
        max_epochs: Maximum number of passes over a leaf's documents. May be fractional.
        seed: Random seed for the document order in each epoch.
    """

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if not self.levels or min(self.tokens or 0, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs a level, and neither tokens nor max_epochs may be negative"
            )


class Mixture:
    """A sampling plan for a corpus and a mixture config. The result is independent of row order and partitioning.

    Rows with the same id and text share a sampling key, so an epoch includes all of them or none. Null or negative
    token counts are treated as 0. A leaf with no tokens gets no budget. The total budget is capped at the corpus's
    capacity, so empty input gives empty output. Documents are never truncated, so a leaf's shortfall is smaller than
    the document at its cutoff. A null text is treated as empty, and other columns may have any name.

    Attributes:
        leaves: One row per leaf, with its label ``path``, available ``tokens`` and allocated ``budget``.
    """

    def __init__(self, docs: DataFrame, config: MixtureConfig, n_tokens: Column):
        self._docs, self._seed = docs, config.seed
        self._path = F.array(*(level.name() for level in config.levels))
        self._row_hash = F.xxhash64(F.col("doc_id").cast("long"), sanitize_text())
        size = F.greatest(n_tokens.cast("long"), F.lit(0))
        self._sizes = materialize(
            docs.select(
                "doc_id",
                self._path.alias("path"),
                self._row_hash.alias("row_hash"),
                size.alias("n_tokens"),
            )
        )
        leaf_tokens = materialize(
            self._sizes.groupBy("path").agg(F.sum("n_tokens").alias("tokens"))
        )
        self.leaves = materialize(_compute_leaf_budgets(leaf_tokens, config))
        self._ends = materialize(self._prefix_ends())

    def schedule(self) -> DataFrame:
        """Return a row per sampled document and epoch: ``doc_id``, leaf ``path``, ``n_tokens`` and ``epoch`` from 0."""
        return self._uses(self._sizes).select("doc_id", "path", "n_tokens", "epoch")

    def documents(self) -> DataFrame:
        """Return the mixed corpus with its input columns, repeating each row once per epoch that includes it."""
        return self._uses(
            wrap_in_struct(self._docs, path=self._path, row_hash=self._row_hash)
        ).select("row.*")

    def _uses(self, df: DataFrame) -> DataFrame:
        epoch_count = F.col("full_epochs") + F.when(
            self._draw() < F.col("first_left_out"), 1
        ).otherwise(0)
        with_counts = salted_join(df, self._ends, "path", "inner").withColumn(
            "uses", epoch_count
        )
        return with_counts.withColumn(
            "epoch", F.expr("explode(IF(uses > 0, sequence(0L, uses - 1), NULL))")
        )

    def _draw(self) -> Column:
        """Return the sampling key that orders documents in the final, partial epoch."""
        return F.xxhash64(F.lit(self._seed).cast("long"), "full_epochs", "row_hash")

    def _prefix_ends(self) -> DataFrame:
        """Compute ``full_epochs`` and any partial-epoch cutoff key (``first_left_out``) for each leaf with a budget."""
        epochs = self.leaves.filter("budget > 0").selectExpr(
            "path",
            "budget DIV greatest(tokens, 1) AS full_epochs",
            "budget % greatest(tokens, 1) AS wanted",
        )
        partial_epoch_docs = salted_join(
            self._sizes, epochs.filter("wanted > 0"), "path", "inner"
        )
        candidates = partial_epoch_docs.select(
            "path", "n_tokens", "wanted", self._draw().alias("draw")
        )
        preceding_bins = (
            Window.partitionBy("path")
            .orderBy("bar")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        for shift in _HISTOGRAM_SHIFTS:
            candidates = candidates.withColumn("bar", F.shiftright("draw", shift))
            cutoff_bins = materialize(
                candidates.groupBy("path", "wanted", "bar")
                .agg(F.sum("n_tokens").alias("tokens"))
                .withColumn(
                    "wanted",
                    F.col("wanted")
                    - zero_if_null(F.sum("tokens").over(preceding_bins)),
                )
                .filter("wanted >= 0 AND wanted < tokens")
                .drop("tokens")
            )
            if shift:
                candidates = materialize(
                    salted_join(
                        candidates.drop("wanted"), cutoff_bins, ["path", "bar"], "inner"
                    )
                )
        return epochs.drop("wanted").join(
            cutoff_bins.selectExpr("path", "bar AS first_left_out"), "path", "left"
        )


def _compute_leaf_budgets(leaf_tokens: DataFrame, config: MixtureConfig) -> DataFrame:
    weights = [
        level.weight_of(F.get("path", depth))
        for depth, level in enumerate(config.levels)
    ]
    max_tokens = F.floor(
        F.col("tokens") * F.lit(config.max_epochs).cast("decimal(15, 6)")
    ).cast("long")
    leaves = leaf_tokens.withColumn(
        "capacity", F.when(F.array_min(F.array(*weights)) > 0, max_tokens).otherwise(0)
    )

    def aggregate_to_depth(depth: int) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in ("tokens", "capacity"))
        return leaves.groupBy(F.slice("path", 1, depth).alias("path")).agg(*totals)

    target_tokens = F.col("tokens") if config.tokens is None else F.lit(config.tokens)
    budgets = aggregate_to_depth(0).withColumn(
        "budget", F.least(target_tokens, "capacity")
    )
    for depth, weight in enumerate(weights):
        children = aggregate_to_depth(depth + 1).withColumns(
            {"parent": F.slice("path", 1, depth), "weight": weight}
        )
        budgets = _allocate_budget(
            children.join(
                budgets.selectExpr("path AS parent", "budget AS to_share"), "parent"
            )
        )
    return budgets


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Allocate each parent's ``to_share`` in proportion to ``weight``, capping each child at its ``capacity``.

    Children reach their cap in order of capacity-to-weight ratio. Capped children get their full capacity, and the
    others split the remaining budget. Rounding the running total makes the shares sum exactly.
    """
    capacity = F.col("capacity")
    weight = F.col("weight")
    is_capped = F.col("is_short")
    siblings = Window.partitionBy("parent")
    cumulative = siblings.orderBy(F.try_divide(capacity, weight), "path").rowsBetween(
        Window.unboundedPreceding, 0
    )
    remaining_budget = F.col("to_share") - F.sum(capacity).over(cumulative) + capacity
    remaining_weight = (
        F.sum(weight).over(siblings) - F.sum(weight).over(cumulative) + weight
    )
    uncapped_weight = F.sum(F.when(is_capped, 0).otherwise(weight))
    residual = F.col("to_share") - F.sum(F.when(is_capped, capacity).otherwise(0)).over(
        siblings
    )
    share = F.expr("rest * reached DIV overall - rest * (reached - weight) DIV overall")
    return (
        children.withColumn(
            "is_short", capacity * remaining_weight <= remaining_budget * weight
        )
        .withColumns(
            {
                "rest": residual,
                "reached": uncapped_weight.over(cumulative),
                "overall": uncapped_weight.over(siblings),
            }
        )
        .select(
            "path",
            "tokens",
            F.when(is_capped, capacity).otherwise(share).alias("budget"),
        )
    )
