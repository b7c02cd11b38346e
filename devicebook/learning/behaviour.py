"""A bot classifier that uses only behavioural features, not the user agent text."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr

from devicebook.functions.clock import tumbling_window_start
from devicebook.learning.classifier import labels, with_probabilities, with_split
from devicebook.lookup.worklist import filter_usable_agents
from devicebook.schema import AGENT
from devicebook.sources.scratch import materialize

# Per-hit SQL conditions. Each yields one feature: the fraction of the agent's hits that match it.
_FEATURE_CONDITIONS = {
    "no_referrer": "referrer_host IS NULL",
    "no_cookie": "visitor_id IS NULL",
    "signed_in": "account_id IS NOT NULL",
    "at_night": "hour(received_at) < 6",
    "home_page": "page_path = '/'",
    "deep_page": "page_path LIKE '/%/_%'",
}


def build_behaviour_features(hits: DataFrame) -> DataFrame:
    """Build the `measures` feature array for each agent.

    It contains log hit rates, whether the agent ever signs in, and the fraction of hits matching
    each of `_FEATURE_CONDITIONS`.
    """
    minute_counts = (
        filter_usable_agents(hits)
        .groupBy(
            AGENT,
            "visitor_id",
            tumbling_window_start("received_at", timedelta(minutes=1)),
        )
        .agg(
            count("*").alias("hits"),
            *[
                expr(f"count_if({condition}) AS {name}")
                for name, condition in _FEATURE_CONDITIONS.items()
            ],
        )
    )
    feature_exprs = [
        "ln(avg(hits))",
        "ln(sum(double(hits) * hits) / sum(hits))",
        "double(max(signed_in) > 0)",
        *[f"sum({name}) / sum(hits)" for name in _FEATURE_CONDITIONS],
    ]
    return minute_counts.groupBy(AGENT).agg(
        array(*map(expr, feature_exprs)).alias("measures")
    )


def predict_bot_scores(
    hits: DataFrame, reviews: DataFrame, test_start: datetime
) -> DataFrame:
    """Predict each agent's bot probability with a model trained on labels assigned before `test_start`."""
    agents = materialize(build_behaviour_features(hits), "behaviour").withColumn(
        "features", array_to_vector("measures")
    )
    labelled = labels(reviews, "bot_label", (False, True), test_start)
    scored = with_probabilities(
        with_split(agents, labelled), agents.join(labelled, AGENT), 2, regParam=0.01
    )
    return scored.selectExpr(AGENT, "split", "probabilities[1] AS bot_score")
