"""Traffic reports by device.

Device attributes are joined before any other shuffle, so later stages shuffle short values instead of agent strings.
All window functions here run over pre-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    bit_get,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    isnotnull,
    lit,
    row_number,
    trunc,
    try_divide,
    when,
)

from devicebook.analysis.hits import deduplicate_deliveries
from devicebook.functions.aggregates import top_by_weight, total
from devicebook.functions.attributes import flag, major_version, version_numbers
from devicebook.functions.text import has_text
from devicebook.lookup.entries import (
    entries,
    build_entry_dimension,
    fill_missing_attributes,
    with_device_attributes,
)
from devicebook.schema import AGENT, HUMAN_CATEGORIES, UNKNOWN
from devicebook.sources.literals import create_literal_df


def compute_daily_share(hits: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count non-bot hits per day and category, with their daily share and the share seven days earlier."""
    df = with_device_attributes(
        hits.select("hit_id", "received_at", "visitor_id", AGENT),
        lookup,
        "device_category",
        "is_bot",
    )
    daily_counts = (
        deduplicate_deliveries(df, "visitor_id", "device_category", "is_bot")
        .filter("NOT is_bot")
        .groupBy(col("received_at").cast("date").alias("day"), "device_category")
        .agg(count("*").alias("hits"), count_distinct("visitor_id").alias("visitors"))
    )
    # Also emit each hit count under the date one week later, to avoid a second scan of the hits.
    stacked = daily_counts.selectExpr(
        "device_category",
        "stack(2, day, hits, visitors, 0L, date_add(day, 7), 0L, 0L, hits) AS (day, hits, visitors, hits_before)",
    )
    day_window = Window.partitionBy("day")
    return (
        stacked.groupBy("day", "device_category")
        .agg(*[F.sum(name).alias(name) for name in ("hits", "visitors", "hits_before")])
        .withColumn("share", try_divide("hits", F.sum("hits").over(day_window)))
        .withColumn(
            "share_week_before",
            try_divide("hits_before", F.sum("hits_before").over(day_window)),
        )
        .filter("hits > 0")
        .drop("hits_before")
    )


def rollup(hits: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count rows, visitors and agents by category, OS and browser, with subtotals and a grand total."""
    levels = ["device_category", "device_os", "device_browser"]
    device_dim = build_entry_dimension(lookup, *levels)
    # Each agent is in one leaf group, so agent counts are additive. Only visitors need a distinct count per level.
    by_agent = fill_missing_attributes(
        device_dim.join_even(hits.groupBy(AGENT).count())
    )
    totals = by_agent.rollup(*levels).agg(
        F.sum("count").alias("hit_rows"), count(AGENT).alias("agents")
    )
    by_visitor = fill_missing_attributes(
        device_dim.join_scanned(hits.select(AGENT, "visitor_id"))
    ).select(*levels, "visitor_id")
    visitors = (
        by_visitor.distinct()
        .rollup(*levels)
        .agg(count_distinct("visitor_id").alias("visitors"))
    )
    grand_total = create_literal_df(hits.sparkSession, [(0,)], "hit_rows bigint")
    return (
        totals.unionByName(visitors, allowMissingColumns=True)
        .unionByName(grand_total, allowMissingColumns=True)
        .groupBy(
            sum(isnotnull(name).cast("int") for name in levels).alias("level"), *levels
        )
        .agg(*[total(name).alias(name) for name in ("hit_rows", "visitors", "agents")])
    )


def compute_version_adoption(hits: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count visitors per week, browser and major version, using each visitor's highest version that week."""
    has_version = (
        isnotnull("device_browser")
        & major_version("device_browser_version").isNotNull()
    )
    browser_dim = build_entry_dimension(
        lookup,
        "device_browser",
        major_version("device_browser_version").alias("major"),
        where=has_version,
    )
    week = trunc(col("received_at").cast("date"), "week").alias("week_start")
    browser_window = Window.partitionBy("week_start", "device_browser")
    total_visitors = F.sum("visitors").over(browser_window)
    return (
        browser_dim.join_scanned(
            hits.filter(isnotnull("visitor_id")).select(AGENT, "visitor_id", week),
            "inner",
        )
        .groupBy("week_start", "device_browser", "visitor_id")
        .agg(F.max("major").alias("major"))
        .groupBy("week_start", "device_browser", "major")
        .agg(count("*").alias("visitors"))
        .withColumn("share", col("visitors") / total_visitors)
        .withColumn(
            "share_at_least",
            F.sum("visitors").over(browser_window.orderBy(desc("major")))
            / total_visitors,
        )
    )


def compute_min_supported_versions(
    hits: DataFrame, lookup: DataFrame, coverage_percent: int = 95
) -> DataFrame:
    """Find the highest minimum version per OS that still covers `coverage_percent` of its non-bot traffic."""
    agent_versions = (
        entries(lookup)
        .filter(~flag("is_bot"))
        .select(
            AGENT, "device_os", version_numbers("device_os_version").alias("version")
        )
        .filter("device_os IS NOT NULL AND version IS NOT NULL")
    )
    os_window = Window.partitionBy("device_os")
    versions = (
        hits.groupBy(AGENT)
        .count()
        .join(agent_versions, AGENT)
        .groupBy("device_os", "version")
        .agg(F.sum("count").alias("rows"))
    )
    cumulative_rows = F.sum("rows").over(os_window.orderBy(desc("version")))
    versions = versions.withColumn(
        "enough",
        cumulative_rows * 100 >= F.sum("rows").over(os_window) * coverage_percent,
    )
    versions = versions.withColumn(
        "floor", F.max(when(col("enough"), col("version"))).over(os_window)
    )
    return versions.groupBy("device_os").agg(
        array_join(F.max("floor").cast("array<string>"), ".").alias("floor_version"),
        total("rows").alias("hit_rows"),
        total("rows", col("version") < col("floor")).alias("rows_below"),
        count("*").alias("versions"),
    )


def get_top_models(hits: DataFrame, lookup: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each brand's top models by distinct non-bot visitors, along with the brand's visitor count."""
    brand = col("device_brand")
    model = col("device_model")
    is_known = (
        has_text(brand) & has_text(model) & (brand != UNKNOWN) & (model != UNKNOWN)
    )
    device_dim = build_entry_dimension(
        lookup, "device_brand", "device_model", where=is_known & ~flag("is_bot")
    )
    device_hits = device_dim.join_scanned(
        hits.filter(isnotnull("visitor_id")).select(AGENT, "visitor_id"), "inner"
    )
    # A null model marks the brand total. No model can have more visitors, so that row always ranks first.
    visitor_counts = (
        device_hits.select(
            brand, explode(array(model, lit(None))).alias("device_model"), "visitor_id"
        )
        .groupBy("device_brand", "device_model")
        .agg(count_distinct("visitor_id").alias("visitors"))
    )
    rank_window = Window.partitionBy(brand).orderBy(
        desc("visitors"), model.asc_nulls_first()
    )
    return (
        visitor_counts.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n + 1)
        .withColumn("brand_visitors", F.max("visitors").over(Window.partitionBy(brand)))
        .filter("place > 1")
        .selectExpr(
            "device_brand",
            "place - 1 AS rank",
            "device_model",
            "visitors",
            "brand_visitors",
        )
    )


def compute_account_device_mix(hits: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count accounts by the combination of device categories they use and the category they used first."""
    # Encode categories by position in HUMAN_CATEGORIES, so the aggregation state per account has a fixed size.
    categories = lit(list(HUMAN_CATEGORIES))
    position = array_position(categories, col("device_category")).cast("int")
    device_dim = build_entry_dimension(
        lookup, position.alias("place"), where=position > 0
    )
    account_hits = hits.filter(isnotnull("account_id")).select(
        AGENT, "account_id", "received_at", "hit_id"
    )
    accounts = (
        device_dim.join_scanned(account_hits, "inner")
        .groupBy("account_id")
        .agg(
            expr("bit_or(shiftleft(1, place)) AS used"),
            expr("min_by(place, (received_at, hit_id)) AS first"),
        )
    )
    used_categories = F.filter(
        categories, lambda _, index: bit_get("used", index + 1) == 1
    )
    return (
        accounts.groupBy("used", "first")
        .count()
        .select(
            array_join(used_categories, "+").alias("categories"),
            element_at(categories, col("first")).alias("first_category"),
            col("count").alias("accounts"),
            (col("count") / F.sum("count").over(Window.partitionBy())).alias("share"),
        )
    )


def summarize_bots_by_page(hits: DataFrame, lookup: DataFrame) -> DataFrame:
    """Report each page's known bot hits, bot hits that spoof a human device category, and top bot by hits."""
    df = hits.select("hit_id", "received_at", "page_path", AGENT)
    df = with_device_attributes(
        df, lookup, "is_bot", "device_category", "device_browser"
    ).withColumns(
        {
            "bot": when(col("is_bot"), col("device_browser")),
            "disguised": col("is_bot") & col("device_category").isin(*HUMAN_CATEGORIES),
        }
    )
    bot_hits = total("hits", isnotnull("bot"))
    return (
        deduplicate_deliveries(df, "page_path", "bot", "disguised")
        .groupBy("page_path", "bot")
        .agg(count("*").alias("hits"), count_if("disguised").alias("disguised"))
        .groupBy("page_path")
        .agg(
            F.sum("hits").alias("hits"),
            bot_hits.alias("bot_hits"),
            F.sum("disguised").alias("disguised_hits"),
            (bot_hits / F.sum("hits")).alias("bot_share"),
            top_by_weight("bot", "hits").alias("top_bot"),
        )
    )
