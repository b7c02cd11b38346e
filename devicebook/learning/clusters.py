"""Clustering of user agents that match no browser rule."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from devicebook.analysis.hits import aggregate_agent_traffic, unrecognised
from devicebook.functions.aggregates import top_by_weight
from devicebook.functions.text import words
from devicebook.parsing.rules import RuleSet
from devicebook.schema import AGENT
from devicebook.sources.scratch import materialize_counted

_NUM_FEATURES = 1 << 12


def cluster_unrecognised_agents(
    hits: DataFrame, rules: RuleSet, max_clusters: int = 20, seed: int = 0
) -> DataFrame:
    """Run k-means on the agents' word sets and flag each cluster's highest-traffic agent as its example."""
    agents, agent_count = materialize_counted(
        unrecognised(aggregate_agent_traffic(hits), rules), "unrecognised"
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    vectors = hashing_tf.transform(agents.withColumn("words", words(AGENT)))
    if agent_count:
        # The block solver fails if there are fewer distinct vectors than clusters.
        clustered = (
            KMeans(k=max_clusters, seed=seed, maxIter=10, solver="row")
            .fit(vectors)
            .transform(vectors)
        )
    else:
        clustered = vectors.withColumn("prediction", lit(0))
    clustered = clustered.select(
        AGENT, (col("prediction") + 1).alias("cluster_no"), "hit_rows"
    )
    # Safe to broadcast: at most `max_clusters` rows.
    examples = broadcast(
        clustered.groupBy("cluster_no").agg(top_by_weight(AGENT).alias("example"))
    )
    joined = clustered.join(examples, "cluster_no")
    return joined.select(
        *clustered.columns, (col(AGENT) == col("example")).alias("is_example")
    )
