"""Scoring formulas for a call's resolution, quality, promoter score and sentiment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import sqrt, when

# Normalizes a sum of word valences to (-1, 1), as in Hutto and Gilbert (2014).
_SENTIMENT_DAMPING = 15


def resolution_score(is_resolved: Column, promise_count: Column) -> Column:
    """Return a score from 0.01 to 0.99, raised by resolution and lowered per promised update."""
    points = 50 + 40 * is_resolved.cast("int") - 20 * promise_count.cast("bigint")
    return when(points < 1, 1).when(points > 99, 99).otherwise(points) / 100


def quality_rating(checks_passed: Column) -> Column:
    """Return ``Good`` if all four protocol checks pass, ``Average`` for three, else ``Poor``."""
    return (
        when(checks_passed == 4, "Good")
        .when(checks_passed == 3, "Average")
        .when(checks_passed < 3, "Poor")
    )


def promoter_score(
    checks_passed: Column, is_resolved: Column, is_timely: Column
) -> Column:
    """Return a score from 10 to 100 that weights skill, resolution and response time."""
    return (
        10
        + 10 * checks_passed
        + 30 * is_resolved.cast("int")
        + 20 * is_timely.cast("int")
    )


def sentiment_score(valence_sum: Column) -> Column:
    """Normalize a sum of word valences to the open interval (-1, 1)."""
    total = valence_sum.cast("double")
    return total / sqrt(total * total + _SENTIMENT_DAMPING)
