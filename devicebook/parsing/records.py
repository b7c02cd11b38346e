"""Raw output fields shared by all user agent parsers, and their normalisation into lookup rows."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from devicebook.functions.attributes import clean_attribute, device_category, flag
from devicebook.schema import AGENT

# Maps each text attribute in the lookup table to its source field in the parser output.
TEXT_FIELDS = {
    "device_browser": "browser_family",
    "device_browser_version": "browser_version",
    "device_os": "os_family",
    "device_os_version": "os_version",
    "device_brand": "brand",
    "device_model": "model",
}
FLAG_FIELDS = ("is_mobile", "is_tablet", "is_pc", "is_touch_capable", "is_bot")


class Parser(Protocol):
    """Parser interface required by the lookup refresh."""

    def parse(self, agents_df: DataFrame) -> DataFrame:
        """Add the raw text fields and flags to a DataFrame with a `user_agent` column."""


def to_lookup_rows(parsed_df: DataFrame) -> DataFrame:
    """Convert parser output to the nine non-null lookup attributes, followed by any extra input columns."""
    parser_columns = {AGENT, *TEXT_FIELDS.values(), *FLAG_FIELDS}
    category = device_category(
        flag("is_mobile"), flag("is_tablet"), flag("is_pc"), flag("is_bot")
    )
    return parsed_df.select(
        col(AGENT).cast("string"),
        *[
            clean_attribute(field).alias(attribute)
            for attribute, field in TEXT_FIELDS.items()
        ],
        flag("is_touch_capable").alias("device_is_touch_capable"),
        flag("is_bot").alias("is_bot"),
        category.alias("device_category"),
        *[column for column in parsed_df.columns if column not in parser_columns],
    )
