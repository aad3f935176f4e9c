"""Decision lists learned by sequential covering with reduced-error pruning.

Implements IREP (Fürnkranz and Widmer, 1994) with the pruning metric from RIPPER (Cohen, 1995).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A predicate of the form `feature > threshold` or `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping):
        """Evaluate the rule on NumPy arrays or Spark columns."""
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a CASE expression returning the first matching rule's text, or null if none match."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    features: Features,
    is_target: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> list[Rule]:
    """Learn rules that predict the target class. The examples must already be shuffled.

    Each rule is grown on two thirds of the examples not covered by earlier rules, and pruned on the
    remaining third. Training stops at the first rule below `min_support` or `min_precision`.
    """
    rules = []
    while is_target.sum() >= min_support:
        rank_in_class = np.where(is_target, np.cumsum(is_target), np.cumsum(~is_target))
        held_out = rank_in_class % 3 == 0
        conditions = _grow_rule(_rows(features, ~held_out), is_target[~held_out])
        if not conditions:
            break
        rule = _prune_rule(conditions, _rows(features, held_out), is_target[held_out])
        covered = rule.holds(features)
        if is_target[covered].sum() < max(min_support, min_precision * covered.sum()):
            break
        rules.append(rule)
        features = _rows(features, ~covered)
        is_target = is_target[~covered]
    return rules


def _rows(features: Features, mask: np.ndarray) -> Features:
    return {name: values[mask] for name, values in features.items()}


def _grow_rule(features: Features, is_target: np.ndarray) -> list[Condition]:
    """Greedily add conditions until only targets are covered or no split has positive gain."""
    conditions = []
    while not is_target.all():
        candidates = [
            candidate
            for name, values in features.items()
            for above in (True, False)
            if (candidate := _find_best_split(name, above, values, is_target))
        ]
        if not candidates:
            break
        _, best = max(candidates, key=lambda candidate: candidate[0])
        conditions.append(best)
        covered = best.holds(features)
        features, is_target = _rows(features, covered), is_target[covered]
    return conditions


def _find_best_split(
    name: str, above: bool, values: np.ndarray, is_target: np.ndarray
) -> tuple[tuple[float, float], Condition] | None:
    """Return the split with the highest positive FOIL gain and its (gain, margin) sort key."""
    order = np.argsort(-values if above else values)
    values = values[order]
    positives = np.cumsum(is_target[order])
    splits = np.flatnonzero((values[:-1] != values[1:]) & (positives[:-1] > 0))
    gains = positives[splits] * np.log2(
        positives[splits] / (splits + 1) / is_target.mean()
    )
    if gains.max(initial=0) <= 0:
        return None
    included, excluded = values[splits[gains.argmax()] :][:2]
    margin = abs(included - excluded) / (abs(included) + abs(excluded))
    return (gains.max(), margin), Condition(name, above, float(included + excluded) / 2)


def _prune_rule(
    conditions: list[Condition], features: Features, is_target: np.ndarray
) -> Rule:
    """Return the shortest rule prefix with the highest precision on the held-out examples."""

    def score(rule: Rule) -> float:
        covered = is_target[rule.holds(features)]
        return 2 * covered.mean() - 1 if len(covered) else 0.0

    return max(
        (Rule(tuple(conditions[: n + 1])) for n in range(len(conditions))), key=score
    )
