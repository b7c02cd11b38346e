"""Working storage in the folder that the cluster shares through `spark.checkpoint.dir`.

Intermediate results are written there as Parquet, so they outlive any executor. Everything one
application writes lies under `<spark.checkpoint.dir>/devicebook/<application id>/`.
"""

from __future__ import annotations

import tempfile
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count


def unique_name(prefix: str) -> str:
    """Generate a directory, table or view name that is unique across jobs."""
    return f"{prefix}_{uuid4().hex[:12]}"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="devicebook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path without creating the directory."""
    return f"{get_scratch_root(spark)}/devicebook/{spark.sparkContext.applicationId}/{unique_name(label)}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, truncating its lineage."""
    scratch_dir = new_scratch_path(df.sparkSession, label)
    df.write.parquet(scratch_dir)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir)


def materialize_measured(
    df: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Materialize the DataFrame and return it with an aggregate metric observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("value")), label)
    return materialized_df, observation.get["value"]


def materialize_counted(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and return it with its row count."""
    return materialize_measured(df, label, count("*"))
