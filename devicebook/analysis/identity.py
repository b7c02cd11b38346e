"""Identity resolution: link browsers through the accounts that sign in on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, isnotnull

from devicebook.operators.graph import connected_components
from devicebook.operators.joins import Dimension
from devicebook.schema import AGENT
from devicebook.sources.scratch import materialize


def resolve_identities(hits: DataFrame, actions: DataFrame) -> DataFrame:
    """Group visitors by shared accounts and return each with its group's ID and visitor, account and agent counts."""
    id_columns = ["visitor_id", "account_id"]
    events = hits.select(*id_columns, AGENT).union(
        actions.select(*id_columns, "context.agent")
    )
    links = materialize(events.filter(isnotnull("visitor_id")).distinct(), "links")
    visitor_groups = _assign_visitor_groups(links.select(*id_columns))
    group_sizes = (
        visitor_groups.join(links, "inner")
        .groupBy("group")
        .agg(
            F.min("visitor_id").alias("group_id"),
            count_distinct("visitor_id").alias("group_visitors"),
            count_distinct("account_id").alias("group_accounts"),
            count_distinct(AGENT).alias("group_agents"),
        )
    )
    return (
        Dimension.stored(group_sizes, "group", "group_sizes")
        .join(visitor_groups.rows, "inner")
        .drop("group")
    )


def _assign_visitor_groups(links: DataFrame) -> Dimension:
    """Assign each visitor a `group` using connected components.

    Each visitor is represented by its lowest account ID, which gives a much smaller graph containing only accounts.
    """
    visitor_nodes = links.groupBy("visitor_id").agg(F.min("account_id").alias("node"))
    visitor_nodes = Dimension.stored(visitor_nodes, "visitor_id", "anchors")
    edges = visitor_nodes.join(links.dropna(), "inner").filter("account_id != node")
    components = connected_components(edges.selectExpr("node AS a", "account_id AS b"))
    # Visitor and account IDs can collide, so the group key also records the ID type.
    group_key = "struct(node IS NULL AS is_visitor, coalesce(component, node, visitor_id) AS id) AS group"
    return Dimension.stored(
        components.join(visitor_nodes.rows).selectExpr("visitor_id", group_key),
        "visitor_id",
        "members",
    )
