"""Decision lists learned by sequential covering, based on IREP (Fuernkranz and Widmer, 1994) and RIPPER (Cohen, 1995)."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

Features = Mapping[str, np.ndarray]

# One candidate rule is built per fold: it is grown on the other folds and pruned on the held-out fold.
_NUM_FOLDS = 3


@dataclass(frozen=True)
class Condition:
    """A comparison of a feature against a threshold."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray:
        """Return a boolean mask of the rows that satisfy the condition."""
        return (features[self.feature] > self.threshold) == self.above

    def sql(self) -> str:
        """Render the condition as Spark SQL."""
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}D"


@dataclass(frozen=True)
class Rule:
    """A conjunction, its predicted label, and the numbers of training rows it classified correctly and incorrectly."""

    conditions: tuple[Condition, ...]
    verdict: bool
    right: int
    wrong: int

    def sql(self) -> str:
        """Render the conjunction as Spark SQL."""
        return " AND ".join(condition.sql() for condition in self.conditions)


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules where the first match determines the prediction. Unmatched rows get ``default``."""

    rules: tuple[Rule, ...] = ()
    default: bool = True

    def _case(self, outcomes: Sequence[object], otherwise: object) -> str:
        branches = "".join(
            f"\n  WHEN {rule.sql()} THEN {outcome}"
            for rule, outcome in zip(self.rules, outcomes)
        )
        return (
            f"CASE{branches}\n  ELSE {otherwise}\nEND" if self.rules else str(otherwise)
        )

    def sql(self) -> str:
        """Render the list as a single human-readable CASE expression that any Spark job can run."""
        return self._case([rule.verdict for rule in self.rules], self.default)

    def verdict(self) -> Column:
        """Return the predicted label for each row. The features must be available as columns."""
        return expr(self.sql())

    def deciding_rule(self) -> Column:
        """Return the 1-based index of the first matching rule, or null if none matches."""
        return expr(self._case(range(1, len(self.rules) + 1), "CAST(NULL AS INT)"))


def _pick_round_threshold(low: float, high: float) -> float:
    """Return the number with the fewest significant digits near the midpoint of ``low`` and ``high``."""
    midpoint = (low + high) / 2
    for digits in range(1, 17):
        rounded = float(f"{midpoint:.{digits}g}")
        if abs(rounded - midpoint) < (high - low) / 8 and rounded < high:
            return rounded
    return float(low)


def _best_condition(
    features: Features, targets: np.ndarray, mask: np.ndarray
) -> Condition | None:
    """Return the condition with the highest FOIL gain on the rows in ``mask``, breaking ties by the widest margin."""
    best, best_score = None, (0.0, math.inf)
    is_positive = targets[mask]
    for feature, column in features.items():
        order = np.argsort(column[mask], kind="stable")
        values = column[mask][order]
        splits = np.flatnonzero(np.diff(values) > 0)
        if not len(splits):
            continue
        positives_below = np.cumsum(is_positive[order])[splits]
        negatives_std = column[mask][~is_positive].std() + 1e-12
        sides = (
            (False, positives_below, splits + 1),
            (True, is_positive.sum() - positives_below, len(values) - splits - 1),
        )
        for above, positives, covered in sides:
            gains = positives * np.log2(
                np.maximum(positives, 1) / covered / is_positive.mean()
            )
            low, high = values[splits[gains.argmax()] :][:2]
            if (score := (gains.max(), (high - low) / negatives_std)) > best_score:
                best = Condition(feature, above, _pick_round_threshold(low, high))
                best_score = score
    return best


def _grow_rule(
    features: Features, targets: np.ndarray, mask: np.ndarray, max_conditions: int
) -> list[Condition]:
    conditions: list[Condition] = []
    while (
        len(conditions) < max_conditions
        and targets[mask].any()
        and not targets[mask].all()
    ):
        condition = _best_condition(features, targets, mask)
        if condition is None:
            break
        conditions.append(condition)
        mask = mask & condition.holds(features)
    return conditions


def _prune_rule(
    conditions: list[Condition],
    features: Features,
    targets: np.ndarray,
    mask: np.ndarray,
) -> list[Condition]:
    """Return the shortest prefix of ``conditions`` that minimizes errors on the held-out rows in ``mask``."""
    prefix_scores = []
    for condition in conditions:
        mask = mask & condition.holds(features)
        prefix_scores.append(2 * targets[mask].sum() - mask.sum())
    return conditions[: int(np.argmax(prefix_scores)) + 1] if conditions else []


def _label_description_length(targets: np.ndarray) -> float:
    """Return the minimum number of bits needed to encode the labels, given only their frequencies."""
    counts = [count for count in (int(targets.sum()), int((~targets).sum())) if count]
    return sum(count * math.log2(len(targets) / count) for count in counts)


def learn_decision_list(
    features: Features,
    labels: np.ndarray,
    *,
    default: bool = True,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn rules for the exceptions to ``default``. The rows must be in random order.

    Each iteration grows candidate rules by FOIL gain, prunes them on held-out rows, selects the best and removes the
    rows it covers. Training stops when no rule is both mostly correct and saves more bits than it costs to encode
    (minimum description length), which avoids fitting label noise.
    """
    targets = labels != default
    remaining = np.ones(len(labels), dtype=bool)
    rules = []
    while targets[remaining].any():
        folds = (
            np.where(
                targets, np.cumsum(targets & remaining), np.cumsum(~targets & remaining)
            )
            % _NUM_FOLDS
        )
        condition_bits = math.log2(2 * len(features) * remaining.sum()) / 2
        best_rule = None
        best_bits_saved = 0.0
        best_covered = remaining
        for fold in range(_NUM_FOLDS):
            unpruned = _grow_rule(
                features, targets, remaining & (folds != fold), max_conditions
            )
            conditions = _prune_rule(
                unpruned, features, targets, remaining & (folds == fold)
            )
            covered = np.logical_and.reduce(
                [remaining, *(condition.holds(features) for condition in conditions)]
            )
            rule = Rule(
                tuple(conditions),
                not default,
                int(targets[covered].sum()),
                int((~targets[covered]).sum()),
            )
            bits_after = _label_description_length(
                targets[covered]
            ) + _label_description_length(targets[remaining & ~covered])
            bits_saved = (
                _label_description_length(targets[remaining])
                - bits_after
                - condition_bits * len(conditions)
            )
            if rule.right > rule.wrong + 1 and bits_saved > best_bits_saved:
                best_rule = rule
                best_bits_saved = bits_saved
                best_covered = covered
        if best_rule is None:
            break
        rules.append(best_rule)
        remaining = remaining & ~best_covered
    return DecisionList(tuple(rules), default)
