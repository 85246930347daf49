"""Gradient-boosted trees for binary classification, trained with DataFrame aggregates and scored as one SQL expression.

Trees follow the second-order method of Chen and Guestrin (2016) and are grown level-wise from histograms.
Only the histograms, whose size is bounded by the depth and the feature and bin counts, are collected to the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.sources.scratch import materialize, scratch_scope

NUM_TREES = 12
MAX_DEPTH = 3
LEARNING_RATE = 0.5

_LEAF_PENALTY = 1.0
_MIN_GAIN = 1e-3

# Fixed log-scale bins, each about 4% wide, cover feature values from 0 to 2^32 in 576 steps.
_BINS_PER_DOUBLING = 16
_BIN_SCALE = 16
_MAX_FEATURE_VALUE = 2**32

# (bin, sum of negative gradients, sum of Hessians) entries for one feature.
Histogram = list[tuple[int, float, float]]


class Split(NamedTuple):
    """A tree split. Rows go to the left child if the feature's bin is at most `last_bin`."""

    feature: str
    last_bin: int


@dataclass
class Tree:
    """A binary decision tree. Node 1 is the root, and the children of node n are 2n and 2n + 1."""

    splits: dict[int, Split] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def route(self, leaves: dict[int, str] | None = None, node: int = 1) -> str:
        """Return SQL that maps the `bins` struct to its leaf's entry in `leaves`, or to the leaf id by default."""
        if node not in self.splits:
            return leaves[node] if leaves else str(node)
        feature, last_bin = self.splits[node]
        return f"if(bins.`{feature}` <= {last_bin}, {self.route(leaves, 2 * node)}, {self.route(leaves, 2 * node + 1)})"

    def output(self) -> str:
        """Return SQL for a row's leaf value."""
        return self.route({node: f"{value!r}D" for node, value in self.values.items()})


@dataclass
class BoostedTrees:
    """Predicts log-odds as `base` plus the outputs of `trees`. `features` are non-negative; null is treated as 0."""

    features: Sequence[str]
    base: float
    trees: list[Tree] = field(default_factory=list)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        trees: int = NUM_TREES,
        depth: int = MAX_DEPTH,
        learning_rate: float = LEARNING_RATE,
    ) -> BoostedTrees:
        """Fit on all rows with a non-null boolean `label`. If there are none, the model always predicts 0.5.

        Rows are pre-aggregated by their binned features, and each tree level takes one pass over the counts.
        """
        counts_df = df.groupBy(_bin_features(features).alias("bins")).agg(
            F.count(label).alias("n"), F.count_if(label).alias("positives")
        )
        with scratch_scope(df.sparkSession):
            counts_df = materialize(counts_df.filter("n > 0"))
            n, positives = counts_df.selectExpr(
                "coalesce(sum(n), 0)", "coalesce(sum(positives), 0)"
            ).first()
            model = cls(features, math.log((positives + 1) / (n - positives + 1)))
            for _ in range(trees):
                tree = model._grow(counts_df, depth, learning_rate)
                if not tree.splits:
                    break
                model.trees.append(tree)
        return model

    def chance(self) -> Column:
        """Return the predicted probability of the positive class, computed from the feature columns."""
        bins = ", ".join(
            f"{_bin_sql(feature)} AS `{feature}`" for feature in self.features
        )
        return F.expr(
            f"transform(array(struct({bins})), bins -> {self._chance_from_bins()})[0]"
        )

    def _chance_from_bins(self) -> str:
        return f"1 / (1 + exp(-({' + '.join([f'{self.base!r}D', *(tree.output() for tree in self.trees)])})))"

    def _grow(self, counts_df: DataFrame, depth: int, learning_rate: float) -> Tree:
        tree = Tree()
        for level in range(depth):
            found_split = False
            for node, histograms in self._histograms(counts_df, tree, level).items():
                if best := _find_best_split(histograms):
                    tree.splits[node], *steps = best
                    for child, step in enumerate(steps, start=2 * node):
                        tree.values[child] = round(learning_rate * step, 9)
                    found_split = True
            if not found_split:
                break
        return tree

    def _histograms(
        self, counts_df: DataFrame, tree: Tree, level: int
    ) -> dict[int, dict[str, Histogram]]:
        scored_df = counts_df.selectExpr(
            "*", f"{self._chance_from_bins()} AS chance", f"{tree.route()} AS node"
        )
        gradients_df = scored_df.filter(f"node >= {2**level}").selectExpr(
            "node",
            "array(bins.*) AS bins",
            "positives - n * chance AS pull",
            "n * chance * (1 - chance) AS weight",
        )
        grouped = gradients_df.selectExpr(
            "*", "posexplode(bins) AS (feature, bin)"
        ).groupBy("node", "feature", "bin")
        histograms: dict[int, dict[str, Histogram]] = defaultdict(
            lambda: defaultdict(list)
        )
        for node, feature_idx, *entry in sorted(
            grouped.sum("pull", "weight").collect()
        ):
            histograms[node][self.features[feature_idx]].append(tuple(entry))
        return histograms


def _bin_sql(feature: str) -> str:
    return f"int({_BINS_PER_DOUBLING} * log2(1 + {_BIN_SCALE}D * least(greatest(`{feature}`, 0), {_MAX_FEATURE_VALUE})))"


def _bin_features(features: Iterable[str]) -> Column:
    return F.struct(*(F.expr(_bin_sql(feature)).alias(feature) for feature in features))


def _find_best_split(
    histograms: dict[str, Histogram],
) -> tuple[Split, float, float] | None:
    """Return the highest-gain split, placed midway between two non-empty bins, and each child's Newton step."""
    best, best_gain = None, _MIN_GAIN
    for feature, histogram in histograms.items():
        grad = sum(entry[1] for entry in histogram)
        hess = sum(entry[2] for entry in histogram)
        left_grad = left_hess = 0.0
        for (last_bin, bin_grad, bin_hess), (next_bin, _, _) in zip(
            histogram, histogram[1:]
        ):
            left_grad = left_grad + bin_grad
            left_hess = left_hess + bin_hess
            left_step = left_grad / (left_hess + _LEAF_PENALTY)
            right_step = (grad - left_grad) / (hess - left_hess + _LEAF_PENALTY)
            gain = (
                left_step * left_grad
                + right_step * (grad - left_grad)
                - grad**2 / (hess + _LEAF_PENALTY)
            )
            # The tolerance breaks ties in favor of the first split, regardless of floating-point summation order.
            if gain > best_gain * (1 + 1e-9):
                best = (
                    Split(feature, (last_bin + next_bin) // 2),
                    left_step,
                    right_step,
                )
                best_gain = gain
    return best
