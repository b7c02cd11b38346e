"""Column expressions for cleaning and parsing device attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, regexp_substr, split, when

from devicebook.functions.text import as_column, has_text
from devicebook.schema import FLAGS, UNKNOWN


def clean_attribute(value: Column | str) -> Column:
    """Cast to string without trimming, replacing null and blank values with 'Unknown'."""
    text = as_column(value).cast("string")
    return when(has_text(text), text).otherwise(UNKNOWN)


def flag(value: Column | str) -> Column:
    """Cast to boolean, treating null as false."""
    return coalesce(as_column(value).cast("boolean"), lit(False))


def filled(attribute: str) -> Column:
    """Fill nulls in a stored attribute with 'Unknown' for text or false for flags."""
    return coalesce(attribute, lit(False if attribute in FLAGS else UNKNOWN)).alias(
        attribute
    )


def device_category(
    is_mobile: Column, is_tablet: Column, is_pc: Column, is_bot: Column
) -> Column:
    """Derive the category from the first true flag, so a crawler with a mobile user agent is Mobile."""
    return (
        when(is_mobile, "Mobile")
        .when(is_tablet, "Tablet")
        .when(is_pc, "Desktop")
        .when(is_bot, "Bot")
        .otherwise(UNKNOWN)
    )


def major_version(version: Column | str) -> Column:
    """Extract the first version component as an integer, or null if it isn't one to nine digits."""
    return regexp_substr(version, lit(r"\A[0-9]{1,9}(?=\.|\z)")).cast("int")


def version_numbers(version: Column | str) -> Column:
    """Parse a version into a sortable array, e.g. '17.10' to [17, 10, 0].

    Returns null unless the version has one to three numeric components.
    """
    version = as_column(version)
    components = F.slice(split(concat(version, lit(".0.0")), r"\."), 1, 3).cast(
        "array<int>"
    )
    return when(version.rlike(r"\A[0-9]{1,9}(?:\.[0-9]{1,9}){0,2}\z"), components)
