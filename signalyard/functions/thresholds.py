"""Threshold-based colours for dashboard panels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalyard.functions.columns import ColumnOrName, to_column

# A value that equals a threshold to six decimal places counts as meeting it.
_ROUNDING_TOLERANCE = 5e-7


@dataclass(frozen=True)
class Thresholds:
    """A base colour and `(threshold, colour)` steps in ascending threshold order."""

    base: str
    steps: tuple[tuple[float, str], ...]


def threshold_status(value: ColumnOrName, thresholds: Thresholds) -> Column:
    """Return the colour of the highest threshold met, or the base colour if none is. Return null for null or NaN."""
    value = to_column(value)
    status = F.when(value.isNull() | F.isnan(value), None)
    for threshold, colour in reversed(thresholds.steps):
        status = status.when(value >= round(threshold - _ROUNDING_TOLERANCE, 7), colour)
    return status.otherwise(thresholds.base)
