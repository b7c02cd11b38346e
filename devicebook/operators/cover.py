"""Greedy weighted set cover."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, count, desc, explode, lit, size


@dataclass(frozen=True)
class Pick:
    """A selected token, with the count and total weight of the items that it newly covers."""

    token: str
    items: int
    weight: int


def greedy_cover(items_df: DataFrame, max_picks: int) -> list[Pick]:
    """Repeatedly pick the token with the highest total weight of uncovered items; ties go to the smallest token.

    Each item has distinct `tokens` and a `weight`. In the worst case, the items are scanned once per pick.
    Picking a token that shares no items with other tokens leaves their weights unchanged, so the
    next-ranked token can be picked without another scan.
    """
    picks: list[Pick] = []
    while len(picks) < max_picks:
        picked_tokens = lit([pick.token for pick in picks]).cast("array<string>")
        top_candidates = (
            items_df.filter(~arrays_overlap("tokens", picked_tokens))
            .select(
                explode("tokens").alias("token"),
                "weight",
                (size("tokens") > 1).alias("shared"),
            )
            .groupBy("token")
            .agg(count("*"), F.sum("weight").alias("weight"), F.max("shared"))
            .orderBy(desc("weight"), "token")
            .take(max_picks - len(picks))
        )
        for token, covered_count, weight, has_overlap in top_candidates:
            picks.append(Pick(token, covered_count, weight))
            if has_overlap:
                break
        else:
            break
    return picks
