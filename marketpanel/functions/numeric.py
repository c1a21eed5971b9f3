"""Price and score arithmetic that returns null on invalid values instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketpanel.settings import POLARITY_THRESHOLD, RELIABLE_POSTS


def log_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ln(numerator / denominator), or null if the ratio is undefined or not positive."""
    return F.log(F.try_divide(numerator, denominator))


def log_return(end_price: Column, start_price: Column) -> Column:
    """Compute the log return between two prices, or null unless both are positive."""
    return F.when(start_price > 0, log_ratio(end_price, start_price))


def polarity(score: Column, threshold: float = POLARITY_THRESHOLD) -> Column:
    """Return 1 for a bullish score, -1 for a bearish one and 0 otherwise."""
    return F.when(score >= threshold, 1).when(score <= -threshold, -1).otherwise(0)


def sentiment_quality(
    post_count: Column, reliable_posts: int = RELIABLE_POSTS
) -> Column:
    """Classify a bar's sentiment reliability by post count: 'high', 'low' or 'missing'."""
    return (
        F.when(post_count >= reliable_posts, "high")
        .when(post_count > 0, "low")
        .otherwise("missing")
    )
