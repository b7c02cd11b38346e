"""SCD Type 2 history of each agent's bot flag and category, for point-in-time reporting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, max_by, when

from devicebook.lookup.entries import entries
from devicebook.lookup.worklist import filter_usable_agents
from devicebook.operators import timeline
from devicebook.schema import AGENT
from devicebook.sources.writing import WriteMode, write_table

# Maps each manually correctable attribute to the review label that overrides it.
_LABEL_COLUMNS = {"is_bot": "bot_label", "device_category": "category_label"}


def build_label_versions(lookup: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build each stored agent's history: its entry as version 1, then a version for each time reviews changed a value.

    Reviews are aggregated to one row per agent and timestamp. Heavily reviewed agents are split by time to limit skew.
    """

    def get_last_non_null(label: str) -> Column:
        return max_by(label, when(isnotnull(label), col("review_id")))

    review_updates = reviews.groupBy(AGENT, col("reviewed_at").alias("valid_from"))
    review_updates = review_updates.agg(
        *[
            get_last_non_null(label).alias(name)
            for name, label in _LABEL_COLUMNS.items()
        ]
    )
    initial_versions = entries(filter_usable_agents(lookup)).select(
        AGENT, *_LABEL_COLUMNS
    )
    updates = initial_versions.unionByName(review_updates, allowMissingColumns=True)
    return timeline.versions(
        updates, AGENT, "valid_from", list(_LABEL_COLUMNS)
    ).withColumnRenamed("until", "valid_to")


def write_label_history(lookup: DataFrame, reviews: DataFrame, table: str) -> int:
    """Overwrite the table with the result of `build_label_versions` for the uncorrected lookup and all reviews."""
    return write_table(build_label_versions(lookup, reviews), table, WriteMode.TRUNCATE)
