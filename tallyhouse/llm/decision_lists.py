"""Decision lists learned by sequential covering, based on Cohen, "Fast Effective Rule Induction" (1995).

Each rule is grown on two thirds of the uncovered examples by repeatedly adding the condition with the highest
FOIL gain, then pruned to the prefix that scores best on the held-out third.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``statistic > threshold`` if ``above``, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds[T: (np.ndarray, Column)](self, statistics: T) -> T:
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of threshold conditions that can be evaluated on a NumPy record array or a Spark struct."""

    conditions: tuple[Condition, ...]

    def covers[T: (np.ndarray, Column)](self, statistics: T) -> T:
        return reduce(
            operator.and_,
            (condition.holds(statistics) for condition in self.conditions),
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule], statistics: Column) -> Column:
    """Build a ``CASE WHEN`` that returns the text of the first rule matching the ``statistics`` struct, or null."""
    base_case = when(lit(False), lit(None).cast("string"))
    return reduce(
        lambda acc, rule: acc.when(rule.covers(statistics), str(rule)), rules, base_case
    )


def learn_rules(
    examples: np.ndarray, labels: np.ndarray, min_precision: float = 0.7
) -> list[Rule]:
    """Learn an ordered list of rules covering the positive examples. ``examples`` must be a shuffled record array.

    Training stops at the first rule whose Laplace-corrected precision is below ``min_precision``, or that covers
    too few positives to justify its description length, since such a rule only overfits label noise.
    """
    rules = []
    while labels.any():
        is_holdout = np.zeros(len(examples), bool)
        for class_mask in (labels, ~labels):
            is_holdout[np.flatnonzero(class_mask)[2::3]] = True
        conditions = _grow_rule(examples[~is_holdout], labels[~is_holdout])
        if not conditions:
            break
        rule = _prune_rule(conditions, examples[is_holdout], labels[is_holdout])
        covered = rule.covers(examples)
        true_positives = labels[covered].sum()
        saved_bits = -true_positives * np.log2(labels.mean())
        rule_bits = (
            len(rule.conditions) * np.log2(2 * len(examples.dtype) * len(examples)) / 2
        )
        if (true_positives + 1) / (
            covered.sum() + 2
        ) < min_precision or saved_bits < rule_bits:
            break
        rules.append(rule)
        examples = examples[~covered]
        labels = labels[~covered]
    return rules


def _grow_rule(examples: np.ndarray, labels: np.ndarray) -> list[Condition]:
    conditions = []
    while not labels.all():
        splits = [
            split
            for name in examples.dtype.names
            for split in _find_best_splits(name, examples[name], labels)
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(examples)
        examples, labels = examples[covered], labels[covered]
    return conditions


def _find_best_splits(
    name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return ``(gain, gap, condition)`` for the best threshold in each direction.

    ``gap`` is the normalized distance between the values on either side of the threshold, used as a tiebreaker.
    """
    order = np.argsort(values, kind="stable")
    values = values[order]
    positives = np.cumsum(labels[order])
    boundaries = np.flatnonzero(np.diff(values))
    if not len(boundaries):
        return []
    counts = {
        False: (positives[boundaries], boundaries + 1),
        True: (positives[-1] - positives[boundaries], len(values) - boundaries - 1),
    }
    splits = []
    for above, (true_positives, n_covered) in counts.items():
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) / n_covered / labels.mean()
        )
        low, high = values[boundaries[gains.argmax()] :][:2]
        gap = (high - low) / (values[-1] - values[0])
        splits.append(
            (
                round(float(gains.max()), 9),
                gap,
                Condition(name, above, float(low + high) / 2),
            )
        )
    return splits


def _prune_rule(
    conditions: list[Condition], examples: np.ndarray, labels: np.ndarray
) -> Rule:
    """Prune a rule to the shortest prefix of ``conditions`` that maximizes true positives minus false positives."""
    if not labels.any():
        return Rule(tuple(conditions))
    prefixes = (Rule(tuple(conditions[: last + 1])) for last in range(len(conditions)))
    return max(
        prefixes, key=lambda rule: np.where(labels[rule.covers(examples)], 1, -1).sum()
    )
