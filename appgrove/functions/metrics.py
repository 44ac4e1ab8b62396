"""Precision and recall of a recommended list against a set of relevant apps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hits(predicted: Column, relevant: Column) -> Column:
    """Distinct apps present in both lists."""
    return F.size(F.array_intersect(predicted, relevant)).cast("bigint")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, or 0.0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def precision(predicted: Column, relevant: Column) -> Column:
    """Hits divided by the number of apps actually returned (not a fixed list length)."""
    return safe_ratio(hits(predicted, relevant), F.size(predicted))


def recall(predicted: Column, relevant: Column) -> Column:
    """Hits divided by the number of relevant apps."""
    return safe_ratio(hits(predicted, relevant), F.size(relevant))
