"""Manual review labels. An agent may be labelled several times; the latest label takes precedence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, struct, when

from devicebook.schema import AGENT


def latest_review(label: str) -> Column:
    """Aggregate to a struct of `reviewed_at`, `review_id` and the label from the latest review with a non-null label."""
    return F.max(when(isnotnull(label), struct("reviewed_at", "review_id", label)))


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return each reviewed agent's latest non-null `bot_label` and `category_label`, selected independently."""
    agg_exprs = [
        latest_review(label)[label].alias(label)
        for label in ("bot_label", "category_label")
    ]
    return reviews.groupBy(AGENT).agg(*agg_exprs)
