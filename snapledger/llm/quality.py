"""Quality scores from a few readable rules, after Friedman and Popescu, "Predictive Learning via Rule Ensembles".

Shallow trees are grown on `text_statistics`. The path to each of their nodes is a candidate rule,
and a lasso keeps the few that matter. These are compiled into one column expression, so no tree
is walked when a corpus is scored.
"""

import operator
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit

from snapledger.llm.classifiers import (
    count_classes,
    sample_labelled_examples,
    prior_log_odds,
    probability,
)
from snapledger.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from snapledger.operators.arrow import map_batches
from snapledger.sources.scratch import scratch_scope, stage

# A branch in the description of a tree, indented by its depth.
_BRANCH_PATTERN = re.compile(
    r"^  ( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)
_NEWTON_STEPS = 60
_COORDINATE_STEPS = 500
_MIN_CURVATURE = 1e-9


class Condition(NamedTuple):
    """A statistic lies above a limit, or else at or below it."""

    statistic: str
    is_above: bool
    limit: float

    def holds(self, statistics: Column) -> Column:
        value = statistics[self.statistic]
        return value > self.limit if self.is_above else value <= self.limit

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.limit:.4g}"


Rule = tuple[Condition, ...]


def _rule_indicator(rule: Rule, statistics: Column) -> Column:
    return reduce(
        operator.and_, (condition.holds(statistics) for condition in rule)
    ).cast("double")


def _pairwise_sum(terms: list[Column]) -> Column:
    """Add by halves, which keeps the expression shallow however many rules there are."""
    middle = len(terms) // 2
    return (
        _pairwise_sum(terms[:middle]) + _pairwise_sum(terms[middle:])
        if middle
        else terms[0]
    )


@dataclass(frozen=True)
class QualityModel:
    """Rules with what each adds to the log odds of good quality. Printing the model lists them."""

    weights: dict[Rule, float]
    intercept: float

    def score_statistics(self, statistics: Column) -> Column:
        """The score for a struct of `text_statistics`, in built-in expressions only."""
        terms = [
            _rule_indicator(rule, statistics) * weight
            for rule, weight in self.weights.items()
        ]
        return probability(_pairwise_sum([lit(self.intercept), *terms]))

    def score(self, text: Column | str = "text") -> Column:
        """The probability that a text is good, from all of it. A null text scores as an empty one."""
        return self.score_statistics(compute_text_statistics(text))

    def __str__(self) -> str:
        strongest = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in strongest
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def extract_tree_rules(tree: DecisionTreeClassificationModel) -> Iterator[Rule]:
    """The path to each node below the root. A later limit on the same side of a statistic replaces the looser one."""
    path: list[Condition] = []
    for indent, feature, sign, limit in _BRANCH_PATTERN.findall(tree.toDebugString):
        path[len(indent) :] = [
            Condition(STATISTIC_NAMES[int(feature)], sign == ">", float(limit))
        ]
        yield tuple(
            sorted({(step.statistic, step.is_above): step for step in path}.values())
        )


def _coordinate_descent(
    weights: np.ndarray, slope: np.ndarray, hessian: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimize a quadratic around ``weights`` plus the lasso, always along the coordinate that gains most."""
    weights = weights.copy()
    diagonal = np.maximum(hessian.diagonal(), _MIN_CURVATURE)
    for _ in range(_COORDINATE_STEPS):
        pull = weights * diagonal - slope
        steps = (
            np.sign(pull) * np.maximum(np.abs(pull) - penalty, 0) / diagonal - weights
        )
        best = (steps**2 * diagonal).argmax()
        weights[best], slope = (
            weights[best] + steps[best],
            slope + hessian[best] * steps[best],
        )
    return weights


def fit_lasso_logistic(
    fired: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """The weights of rules and the intercept that minimize the summed logistic loss plus the lasso.

    Examples that fire the same rules count as one. Each Newton step takes an example's error for its curvature,
    which is never less than the true one, so the steps are cautious enough to need no line search.
    """
    patterns, counts = np.unique(
        np.column_stack([fired, labels]), axis=0, return_counts=True
    )
    features = patterns[:, :-1].astype(float)
    labels = patterns[:, -1]
    weights = np.zeros(features.shape[1])
    intercept = 0.0
    for _ in range(_NEWTON_STEPS):
        errors = counts * (
            (1 + np.tanh((features @ weights + intercept) / 2)) / 2 - labels
        )
        curvatures = np.abs(errors) + _MIN_CURVATURE
        means = curvatures @ features / curvatures.sum()
        scaled = (features - means) * np.sqrt(curvatures)[:, None]
        moved = _coordinate_descent(
            weights,
            errors @ features - errors.sum() * means,
            scaled.T @ scaled,
            penalty,
        )
        (
            weights,
            intercept,
        ) = moved, intercept - errors.sum() / curvatures.sum() - means @ (
            moved - weights
        )
    return weights, intercept


def _fit_rule_weights(
    rules: list[Rule], examples: DataFrame, penalty: float
) -> QualityModel:
    """Fit the lasso in the one task that holds the bounded sample's statistics, instead of in a job per step."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        tests = (
            [
                (table[name].to_numpy() > limit) == is_above
                for name, is_above, limit in rule
            ]
            for rule in rules
        )
        fired = np.column_stack([np.all(outcomes, axis=0) for outcomes in tests])
        weights, intercept = fit_lasso_logistic(
            fired, table["label"].to_numpy() == 1, penalty
        )
        yield pa.record_batch({"weights": [weights], "intercept": [intercept]})

    fitted = map_batches(
        examples.select("label", "statistics.*"),
        fit,
        "weights array<double>, intercept double",
    )
    weights, intercept = fitted.first()
    return QualityModel(
        {rule: weight for rule, weight in zip(rules, weights) if weight}, intercept
    )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = 20_000,
    trees: int = 30,
    depth: int = 3,
    penalty: float = 0.5,
    seed: int = 0,
) -> QualityModel:
    """Learn from the ``text`` of the documents that have a label under their ``doc_id``; 1 is good.

    Nothing else of a document enters a score. See `labelled_sample` for null and repeated labels.
    If nothing tells the classes apart, the model gives every text the smoothed share of good examples.

    Args:
        max_examples: The bound on the labelled documents that are used.
        trees: How many trees propose rules.
        depth: The most conditions in a rule.
        penalty: The strength of the lasso, against the loss summed over all examples.
    """
    with scratch_scope(documents.sparkSession):
        sample = sample_labelled_examples(documents, labels, label_column, max_examples)
        good, bad = count_classes(sample)
        uninformed = QualityModel({}, prior_log_odds(good, bad))
        if not good or not bad:
            return uninformed
        # In a fixed order, the bounded sample gives the same trees however the corpus is partitioned.
        measured = sample.select(
            "doc_id", "label", compute_text_statistics("text").alias("statistics")
        )
        examples = stage(
            stage(measured).coalesce(1).sortWithinPartitions("doc_id")
        ).coalesce(1)
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed)
        grown = forest.fit(
            examples.select(
                "label", array_to_vector(array("statistics.*")).alias("features")
            )
        )
        rules = sorted(
            {rule for tree in grown.trees for rule in extract_tree_rules(tree)}
        )
        return _fit_rule_weights(rules, examples, penalty) if rules else uninformed
