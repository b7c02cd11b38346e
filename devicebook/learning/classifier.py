"""Shared classifier utilities: a time-based train/test split and logistic regression."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, count_if, lit, when

from devicebook.functions.clock import instant
from devicebook.lookup.reviews import latest_review
from devicebook.lookup.worklist import filter_usable_agents
from devicebook.schema import AGENT
from devicebook.sources.scratch import materialize_measured, new_scratch_path

_ITERATIONS = 15


def labels(
    reviews: DataFrame, label_col: str, classes: Sequence[object], test_start: datetime
) -> DataFrame:
    """Return each agent's latest valid label, encoded as an index into `classes`, and its `split`.

    Labels assigned at or after `test_start` are 'test', so models are evaluated on newer labels than they train on.
    """
    valid_reviews = filter_usable_agents(reviews).filter(col(label_col).isin(*classes))
    latest = valid_reviews.groupBy(AGENT).agg(latest_review(label_col).alias("last"))
    return latest.select(
        AGENT,
        (array_position(lit(list(classes)), col(f"last.{label_col}")) - 1).alias(
            "label"
        ),
        when(col("last.reviewed_at") < instant(test_start), "train")
        .otherwise("test")
        .alias("split"),
    )


def with_split(agents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Join the `split` column from `labels` onto distinct agents, defaulting to 'unlabelled'."""
    return agents.join(labelled.select(AGENT, "split"), AGENT, "left").fillna(
        "unlabelled", ["split"]
    )


def with_probabilities(
    df: DataFrame, examples: DataFrame, num_classes: int, **model_params: object
) -> DataFrame:
    """Fit a logistic regression on the training examples' `features` and `label`, and add `probabilities` to `df`.

    If the training set has fewer than two classes, every row gets the Laplace-smoothed class frequencies.
    """
    train = examples.filter("split = 'train'").select("features", "label")
    counts_expr = array(
        *[count_if(col("label") == label) for label in range(num_classes)]
    )
    train, counts = materialize_measured(train, "examples", counts_expr)
    if sum(count > 0 for count in counts) < 2:
        return df.withColumn(
            "probabilities",
            lit([(n + 1) / (sum(counts) + num_classes) for n in counts]),
        )
    train = train.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    )
    # A freshly fitted model references its session through its training summary, and Spark can't serialize a
    # session that has observed a write. Saving and reloading drops the summary so the model can go to executors.
    model_path = new_scratch_path(df.sparkSession, "model")
    LogisticRegression(maxIter=_ITERATIONS, tol=1e-4, **model_params).fit(train).save(
        model_path
    )
    model = LogisticRegressionModel.load(model_path)
    return model.transform(df).select(
        *df.columns, vector_to_array("probability").alias("probabilities")
    )
