"""Decision lists learned by sequential covering with incremental reduced-error pruning (Cohen, 1995)."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = dict[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``feature > threshold`` if ``above`` is set, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values):
        """Evaluate the condition on an array or Spark column of feature values."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A rule that rejects documents meeting all of its ``conditions``."""

    conditions: tuple[Condition, ...]

    def covers(self, examples: Examples) -> np.ndarray:
        """Return a boolean mask of the examples that meet all conditions."""
        return reduce(
            and_,
            (
                condition.holds(examples[condition.feature])
                for condition in self.conditions
            ),
        )

    def applies(self) -> Column:
        """Return a boolean column that is true for rows whose statistics meet all conditions."""
        return reduce(
            and_,
            (
                condition.holds(F.col(condition.feature))
                for condition in self.conditions
            ),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rejection rules in evaluation order. Documents that match no rule are kept."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a ``CASE WHEN`` expression that returns the text of the first matching rule, or null."""
        cases = F.when(F.lit(False), F.lit(None).cast("string"))
        return reduce(
            lambda acc, rule: acc.when(rule.applies(), str(rule)), self.rules, cases
        )

    def __str__(self) -> str:
        return "\n".join([*(f"reject if {rule}" for rule in self.rules), "keep"])


def learn_decision_list(
    examples: Examples, is_bad: np.ndarray, min_precision: float, min_support: int
) -> DecisionList:
    """Greedily add rules that cover bad examples, removing covered examples, until no candidate qualifies.

    Each iteration grows candidate rules from every feature on two thirds of the remaining examples and prunes them
    on the other third. It selects the most precise candidate that rejects at least ``min_support`` bad examples
    with a precision of at least ``min_precision``.
    """
    rules = []
    while is_bad.any() and not is_bad.all():
        by_class = np.argsort(~is_bad, kind="stable")
        grow_set, prune_set = (
            _subset(examples, is_bad, rows)
            for rows in (np.delete(by_class, np.s_[2::3]), by_class[2::3])
        )
        candidates = []
        for _, _, first_condition in _rank_conditions(*grow_set):
            rule = _prune_rule(_grow_rule(first_condition, *grow_set), *prune_set)
            covered_labels = is_bad[rule.covers(examples)]
            if (
                covered_labels.sum() >= min_support
                and covered_labels.mean() >= min_precision
            ):
                # Count each condition as one error to penalise long or low-coverage rules.
                candidates.append(
                    (
                        covered_labels.sum()
                        / (len(covered_labels) + len(rule.conditions)),
                        rule,
                    )
                )
        if not candidates:
            break
        rules.append(max(candidates, key=lambda candidate: candidate[0])[1])
        examples, is_bad = _subset(examples, is_bad, ~rules[-1].covers(examples))
    return DecisionList(tuple(rules))


def _subset(
    examples: Examples, is_bad: np.ndarray, rows: np.ndarray
) -> tuple[Examples, np.ndarray]:
    return {name: values[rows] for name, values in examples.items()}, is_bad[rows]


def _grow_rule(
    first_condition: Condition, examples: Examples, is_bad: np.ndarray
) -> list[Condition]:
    """Repeatedly add the condition with the highest information gain until none has a positive gain."""
    conditions = [first_condition]
    while True:
        examples, is_bad = _subset(
            examples, is_bad, conditions[-1].holds(examples[conditions[-1].feature])
        )
        if not (splits := _rank_conditions(examples, is_bad)):
            return conditions
        conditions.append(splits[0][2])


def _rank_conditions(
    examples: Examples, is_bad: np.ndarray
) -> list[tuple[float, float, Condition]]:
    splits = (
        split
        for name, values in examples.items()
        for split in _find_best_splits(name, values, is_bad)
    )
    return sorted(
        (split for split in splits if split[0] > 1e-9),
        key=lambda split: split[:2],
        reverse=True,
    )


def _find_best_splits(
    feature: str, values: np.ndarray, is_bad: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the best split in each direction as ``(gain, gap, condition)``.

    ``gap`` is the normalised distance between the values on either side of the threshold, used to break ties.
    """
    order = np.argsort(values, kind="stable")
    sorted_values = values[order]
    cumulative_bad = np.cumsum(is_bad[order])
    split_indices = np.flatnonzero(np.diff(sorted_values) > 1e-9)
    if not len(split_indices):
        return []
    splits = []
    for above in (True, False):
        n_bad = (
            cumulative_bad[-1] - cumulative_bad[split_indices]
            if above
            else cumulative_bad[split_indices]
        )
        n_covered = len(values) - split_indices - 1 if above else split_indices + 1
        gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_covered / is_bad.mean())
        low, high = sorted_values[split_indices[gains.argmax()] :][:2]
        splits.append(
            (
                gains.max(),
                (high - low) / np.ptp(sorted_values),
                Condition(feature, above, float(low + high) / 2),
            )
        )
    return splits


def _prune_rule(
    conditions: Sequence[Condition], examples: Examples, is_bad: np.ndarray
) -> Rule:
    """Return the shortest prefix of the rule that minimises errors on the held-out examples."""
    prefixes = [
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    ]
    return min(prefixes, key=lambda rule: (rule.covers(examples) != is_bad).sum())
