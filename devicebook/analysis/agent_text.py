"""Text analysis of user-agent strings, independent of the parsing rules."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    isnotnull,
    monotonically_increasing_id,
    struct,
    substring_index,
    transform,
)

from devicebook.analysis.hits import aggregate_agent_traffic
from devicebook.functions import text
from devicebook.functions.aggregates import top_by_weight, total
from devicebook.operators.joins import Dimension
from devicebook.operators.similarity import find_similar_pairs
from devicebook.schema import AGENT
from devicebook.sources.scratch import materialize

SIMILARITY_THRESHOLD = Fraction(85, 100)


def count_products(hits: DataFrame) -> DataFrame:
    """Count agents, hit rows and distinct versions for each product found in a `product/version` token."""
    traffic = aggregate_agent_traffic(
        hits, F.min("received_at").alias("first_received")
    )
    products = transform("tokens", lambda token: substring_index(token, "/", 1))
    # An agent may list several versions of a product. Flag the first occurrence so the agent is counted once.
    occurrences = transform(
        "products",
        lambda product, index: struct(
            product.alias("product"),
            get("tokens", index).alias("token"),
            (array_position("products", product) == index + 1).alias("is_first"),
        ),
    )
    return (
        traffic.withColumn("tokens", text.product_tokens(AGENT))
        .withColumn("products", products)
        .select("hit_rows", "first_received", inline(occurrences))
        .groupBy("product")
        .agg(
            count_if("is_first").alias("agents"),
            total("hit_rows", col("is_first")).alias("hit_rows"),
            count_distinct("token").alias("versions"),
            F.min("first_received").alias("first_received"),
        )
    )


def shapes(hits: DataFrame) -> DataFrame:
    """Aggregate traffic by user-agent pattern, ignoring the numbers in each string."""
    traffic = aggregate_agent_traffic(
        hits, F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )
    return traffic.groupBy(text.shape(AGENT).alias("shape")).agg(
        count("*").alias("agents"),
        F.sum("hit_rows").alias("hit_rows"),
        top_by_weight(AGENT).alias("top_agent"),
        F.min("first").alias("first_received"),
        F.max("last").alias("last_received"),
    )


def find_spelling_variants(hits: DataFrame) -> DataFrame:
    """Return agents that share a normalized spelling, each with the most frequent variant in its group."""
    agents = materialize(
        aggregate_agent_traffic(hits).withColumn(
            "folded", text.normalize_spelling(AGENT)
        ),
        "spellings",
    )
    spelling_groups = (
        agents.groupBy("folded")
        .agg(top_by_weight(AGENT).alias("usual_agent"), count("*").alias("spellings"))
        .filter("spellings > 1 AND folded != ''")
    )
    variants = Dimension.stored(spelling_groups, "folded", "spelling_groups").join(
        agents, "inner"
    )
    return variants.select(AGENT, "usual_agent", "hit_rows", "spellings")


def find_similar_agents(
    hits: DataFrame, lookup: DataFrame, threshold: Fraction = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Match each agent missing from the lookup to a known agent by token-set similarity, omitting unmatched agents."""
    tagged_agents = hits.selectExpr(AGENT, "true AS is_probe").union(
        lookup.selectExpr(AGENT, "false")
    )
    agents = (
        tagged_agents.filter(isnotnull(AGENT))
        .groupBy(AGENT)
        .agg(F.min("is_probe").alias("is_probe"))
    )
    agents = Dimension.stored(
        agents.withColumn("id", monotonically_increasing_id()), "id", "agents"
    )
    token_sets = agents.rows.withColumn(
        "tokens", text.distinct_matches(AGENT, "[A-Za-z0-9.]+")
    )
    agents_by_id = agents.narrowed(agents.rows.select("id", AGENT))
    pairs = agents_by_id.renamed(id="partner", user_agent="known_agent").join(
        find_similar_pairs(token_sets, threshold).pairs
    )
    return agents_by_id.join_even(pairs).select(AGENT, "known_agent", "similarity")
