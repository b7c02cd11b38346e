"""Approximate metrics from sketches whose size is independent of traffic volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from devicebook.functions.clock import seconds_between
from devicebook.lookup.entries import with_device_attributes
from devicebook.schema import AGENT

# 2**14 registers: a sketch of at most 16 KB with a standard error of 0.8%.
_SKETCH_BITS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 2_000
# Each scan task builds its own partial summary, so capping the partition count bounds the merge task's input.
_MAX_SUMMARIES = 20_000


def daily_sketches(hits: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of agents and visitors for each partition date."""

    def build_sketch(column: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _SKETCH_BITS)

    return (
        hits.filter(isnotnull("partition_date"))
        .coalesce(_MAX_SUMMARIES)
        .groupBy("partition_date")
        .agg(
            count("*").alias("hit_rows"),
            build_sketch(AGENT).alias("agents"),
            build_sketch("visitor_id").alias("visitors"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct agents and visitors from the output of `daily_sketches`."""
    is_same_day = col("age") == 0
    sketch_cols = ("agents", "visitors")
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("partition_date", "age").alias("partition_date"))
        .agg(
            F.max(when(is_same_day, col("hit_rows"))).alias("hit_rows"),
            *[
                F.max(when(is_same_day, hll_sketch_estimate(name))).alias(name)
                for name in sketch_cols
            ],
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_7d")
                for name in sketch_cols
            ],
        )
        .filter(isnotnull("hit_rows"))
    )


def find_heavy_hitters(hits: DataFrame, min_per_mille: int = 5) -> DataFrame:
    """Find agents that account for at least `min_per_mille` thousandths of the rows with a non-null agent.

    A fixed-size frequent-items sketch finds candidates with no false negatives. A second scan
    counts each candidate individually and all other agents as a single group.
    """
    hashed = hits.filter(isnotnull(AGENT)).select(AGENT, xxhash64(AGENT).alias("hash"))
    support = 0.8 * min_per_mille / 1000
    candidates = (
        hashed.coalesce(_MAX_SUMMARIES).freqItems(["hash"], support).collect()[0][0]
    )
    is_candidate = expr(
        f"hash IN ({', '.join(map(str, candidates))})" if candidates else "false"
    )
    counts = hashed.groupBy(when(is_candidate, col(AGENT)).alias(AGENT)).agg(
        count("*").alias("estimated_rows")
    )
    # The unpartitioned window is small: one row per candidate, with at most 1 / support candidates.
    return counts.selectExpr("*", "sum(estimated_rows) OVER () AS total_rows").filter(
        isnotnull(AGENT)
        & (col("estimated_rows") * 1000 >= col("total_rows") * min_per_mille)
    )


def compute_arrival_delays(hits: DataFrame, lookup: DataFrame) -> DataFrame:
    """Estimate quantiles of the delay in seconds from event time to arrival time, per device category."""
    delay = seconds_between("event_ts", "received_at").cast("double").alias("delay")
    df = with_device_attributes(
        hits.filter(isnotnull("event_ts")).select(AGENT, delay),
        lookup,
        "device_category",
    )
    quantiles = percentile_approx(
        "delay", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_cols = [
        quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return (
        df.coalesce(_MAX_SUMMARIES)
        .groupBy("device_category")
        .agg(count("*").alias("hit_rows"), *quantile_cols)
    )
