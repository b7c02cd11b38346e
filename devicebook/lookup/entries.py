"""Reading the lookup as a dimension.

Key uniqueness is not enforced, so readers deduplicate the lookup to one row per agent, its *entry*. This is the row
with the latest last-seen timestamp, with ties broken by the other columns ascending in schema order, all nulls last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, lit, struct

from devicebook.functions.attributes import filled
from devicebook.functions.clock import descending_time_key
from devicebook.operators.joins import Dimension
from devicebook.schema import AGENT, ATTRIBUTES, LAST_SEEN


def entries(lookup: DataFrame) -> DataFrame:
    """Deduplicate the lookup to one entry per non-null agent."""
    other_columns = [name for name in lookup.columns if name not in (AGENT, LAST_SEEN)]
    # Structs sort nulls first; a leading "is null" flag per column moves them to the end.
    sort_key = struct(
        isnull(LAST_SEEN),
        descending_time_key(LAST_SEEN),
        *[field for name in other_columns for field in (isnull(name), name)],
        LAST_SEEN,
    )
    return (
        lookup.filter(isnotnull(AGENT))
        .groupBy(AGENT)
        .agg(F.min(sort_key).alias("entry"))
        .select(AGENT, *[f"entry.{name}" for name in (*other_columns, LAST_SEEN)])
    )


def build_entry_dimension(
    lookup: DataFrame,
    *attributes: Column | str,
    where: Column | None = None,
    reused: bool = False,
) -> Dimension:
    """Build a dimension of attributes or expressions from the entries matching `where`, with `is_known` set to true.

    If the dimension is `reused` across joins, for example by a stream, the entries are computed once and materialized.
    """
    columns = [AGENT, *attributes, lit(True).alias("is_known")]
    entries_df = (
        entries(lookup) if where is None else entries(lookup).filter(where)
    ).select(*columns)
    if reused:
        return Dimension.stored(entries_df, AGENT, "entries")
    return Dimension.measured(entries_df, AGENT, bound=lookup.select(*columns))


def fill_missing_attributes(joined_df: DataFrame) -> DataFrame:
    """Fill missing attributes with 'Unknown' and `is_known` with false after a left join to an entry dimension."""
    fill_exprs = {
        name: filled(name) for name in joined_df.columns if name in ATTRIBUTES
    }
    return joined_df.withColumns({**fill_exprs, "is_known": isnotnull("is_known")})


def with_device_attributes(
    df: DataFrame,
    lookup: DataFrame,
    *attributes: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add `is_known` and the given attributes of each row's agent, without dropping or duplicating rows.

    `keys_like` is required if `df` is not read directly from a table; see `Dimension.join`.
    """
    device_dim = build_entry_dimension(lookup, *attributes)
    return fill_missing_attributes(
        device_dim.join_scanned(df)
        if keys_like is None
        else device_dim.join(df, keys_like=keys_like)
    )
