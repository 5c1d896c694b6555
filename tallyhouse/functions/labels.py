"""Classification expressions for score tiers and web traffic sources."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def classify_tier(
    score: Column, tiers: Sequence[tuple[float, str]], default: str
) -> Column:
    """Return the label of the highest threshold that ``score`` exceeds.

    Fall back to ``default`` if the score is null or exceeds no threshold.
    """
    labels = [
        F.when(score > threshold, label)
        for threshold, label in sorted(tiers, reverse=True)
    ]
    return F.coalesce(*labels, F.lit(default))


def classify_referrer(referrer: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Return the label of the first matching substring rule, or ``referrer`` if none matches."""
    labels = [F.when(referrer.contains(substring), label) for substring, label in rules]
    return F.coalesce(*labels, referrer)
