"""Health bands and status labels for classifying a machine's condition.

The health band is derived from the predicted remaining useful life (RUL) and is shown in fleet views.
The status label comes from the failure classifier. They are independent and can disagree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exclusive upper RUL thresholds, in hours, for the critical and warning bands.
CRITICAL_HOURS = 50.0
WARNING_HOURS = 100.0

# The health bands, most severe first.
HEALTH_BANDS = ("critical", "warning", "normal")


def health_band(
    rul: Column, critical: float = CRITICAL_HOURS, warning: float = WARNING_HOURS
) -> Column:
    """Map an unrounded RUL to its health band. NaN is never below a threshold, so it maps to normal."""
    return (
        F.when(rul < critical, "critical")
        .when(rul < warning, "warning")
        .otherwise("normal")
    )


def severity(band: Column) -> Column:
    """Return the severity rank: 1 for critical, 2 for warning and 3 for normal."""
    return F.array_position(F.lit(list(HEALTH_BANDS)), band).cast("int")


def predicts_failure(failure_prob: Column) -> Column:
    """Return whether the failure probability exceeds 0.5."""
    return failure_prob > 0.5


def status_label(failure_prob: Column) -> Column:
    """Return 'broken' if failure is predicted, otherwise 'normal'."""
    return F.when(predicts_failure(failure_prob), "broken").otherwise("normal")
