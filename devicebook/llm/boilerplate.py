"""Remove boilerplate lines that occur on many different sites, such as cookie and license notices."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
)

from devicebook.llm.columns import document_key, with_joined_columns
from devicebook.llm.lines import hash_lines, find_lines_to_remove, removal_columns
from devicebook.operators.joins import Dimension
from devicebook.sources.scratch import materialize

# Estimates within this many standard errors of the threshold are verified with an exact count.
_MARGIN_STD_ERRORS = 6


def remove_cross_site_lines(
    documents: DataFrame,
    site: Column | str = "source",
    min_sites: int = 5,
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove lines found on at least `min_sites` sites, adding `clean_text` and `removed_lines`.

    Lines are numbered from 0 and compared after normalizing case, numbers and whitespace. Blank lines and lines
    repeated only within one site are kept. Null text stays null, and a null site counts as one site. A document
    duplicated across many sites loses all its lines, so deduplicate documents first.

    Args:
        documents: DataFrame with `doc_id` and `text`.
        site: The column or expression that identifies a document's site.
        min_sites: Minimum number of distinct sites for a line to count as boilerplate.
        sketch_bits: Log2 of the number of HyperLogLog registers. Lower values require more exact counting.
    """
    lines = hash_lines(documents, site)
    removals = find_lines_to_remove(
        lines, find_cross_site_lines(lines, min_sites, sketch_bits)
    )
    return with_joined_columns(documents, document_key(site), removals, removal_columns)


def find_cross_site_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each `line` with at least `min_sites` distinct `site` values, with its `sites` count and `is_exact` flag.

    Each task builds a HyperLogLog sketch of the sites per line, and the aggregation merges the sketches, so even
    a line on millions of sites costs at most one sketch per task. Only the lines whose estimate is too close
    to the threshold are counted exactly.
    """
    margin = max(1.0, min_sites * _MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits))
    estimates = lines.groupBy("line").agg(
        hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("sites")
    )
    candidates = materialize(
        estimates.filter(col("sites") >= min_sites - margin), "spread"
    )
    is_above_margin = col("sites") > min_sites + margin

    borderline = Dimension.measured(
        candidates.filter(~is_above_margin).select("line"), "line"
    )
    occurrences = borderline.join(lines.select("line", "site"), "left_semi")
    exact_counts = (
        occurrences.groupBy("line")
        .agg(count_distinct("site").alias("sites"))
        .filter(col("sites") >= min_sites)
    )
    approx_counts = candidates.filter(is_above_margin).withColumn(
        "is_exact", lit(False)
    )
    return approx_counts.unionByName(exact_counts.withColumn("is_exact", lit(True)))
