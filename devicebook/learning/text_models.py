"""Classifiers that use only the user agent string as input."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, col, element_at, expr, lit

from devicebook.functions import text
from devicebook.learning.classifier import labels, with_probabilities, with_split
from devicebook.lookup.worklist import filter_usable_agents
from devicebook.schema import AGENT, CATEGORIES

_NUM_FEATURES = 1 << 14
# 'Unknown' comes first so that it is predicted when all classes are equally likely.
_CLASSES = CATEGORIES[::-1]


def bot_scores(hits: DataFrame, reviews: DataFrame, test_start: datetime) -> DataFrame:
    """Predict each agent's bot probability, training on labels assigned before `test_start`."""
    scored = _classify_agents(
        hits, labels(reviews, "bot_label", (False, True), test_start), 2
    )
    bot_score = col("probabilities")[1]
    return scored.select(
        AGENT,
        "split",
        bot_score.alias("bot_score"),
        (bot_score >= 0.5).alias("predicted_bot"),
    )


def categories(hits: DataFrame, reviews: DataFrame, test_start: datetime) -> DataFrame:
    """Predict each agent's most likely device category, with its probability as `confidence`."""
    scored = _classify_agents(
        hits, labels(reviews, "category_label", _CLASSES, test_start), len(_CLASSES)
    )
    confidence = array_max("probabilities")
    predicted = element_at(
        lit(list(_CLASSES)), array_position("probabilities", confidence).cast("int")
    )
    return scored.select(
        AGENT,
        "split",
        predicted.alias("predicted_category"),
        confidence.alias("confidence"),
    )


def _classify_agents(
    hits: DataFrame, labeled_agents: DataFrame, num_classes: int
) -> DataFrame:
    agents = _with_features(
        with_split(filter_usable_agents(hits).select(AGENT).distinct(), labeled_agents)
    )
    # Without standardization, regularization penalizes rare words most, which keeps them from overfitting noisy labels.
    return with_probabilities(
        agents,
        _with_features(labeled_agents),
        num_classes,
        regParam=0.002,
        standardization=False,
    )


def _with_features(agents: DataFrame) -> DataFrame:
    """Add hashed `features` from the agent's words and their suffixes, which help detect an unseen '...bot'."""
    terms = expr(
        "concat(words, transform(filter(words, word -> length(word) > 4), word -> '-' || right(word, 3)))"
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(
        agents.withColumn("words", text.words(AGENT)).withColumn("terms", terms)
    )
