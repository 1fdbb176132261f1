"""Column expressions over the `probability` array and `label` of a scored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epsilon used to clip probabilities away from 0 and 1 before taking a logarithm.
PROBABILITY_CLIP = 1e-7
# Minimum accuracy for use in screening (GOOD) and for research-only use (FAIR).
GOOD_ACCURACY, FAIR_ACCURACY = 0.85, 0.75


def is_valid_probability_array(n_classes: int) -> Column:
    """Check that the array has exactly one value in [0, 1] per class. It need not sum to 1."""
    range_checks = [f"get(probability, {i}) BETWEEN 0 AND 1" for i in range(n_classes)]
    return F.expr(" AND ".join([f"size(probability) = {n_classes}", *range_checks]))


def confidence() -> Column:
    """Return the highest class probability."""
    return F.array_max("probability")


def argmax_class(probability: Column | str = "probability") -> Column:
    """Return the class with the highest probability, breaking ties by lowest class index."""
    return (F.array_position(probability, F.array_max(probability)) - 1).cast("int")


def cross_entropy() -> Column:
    """Return the negative log of the true class probability, clipped to avoid log(0)."""
    lower_clipped = F.greatest(F.get("probability", "label"), F.lit(PROBABILITY_CLIP))
    return -F.ln(F.least(lower_clipped, F.lit(1 - PROBABILITY_CLIP)))


def grade(
    accuracy: Column, min_good: float = GOOD_ACCURACY, min_fair: float = FAIR_ACCURACY
) -> Column:
    """Grade the accuracy as GOOD, FAIR or POOR. Return null if the accuracy is null."""
    grade_expr = F.when(accuracy >= min_good, "GOOD").when(accuracy >= min_fair, "FAIR")
    return grade_expr.when(accuracy.isNotNull(), "POOR")


def class_probability_columns(names: Sequence[str]) -> list[Column]:
    """Expand the probability array into one named column per class."""
    return [F.get("probability", i).alias(name) for i, name in enumerate(names)]
