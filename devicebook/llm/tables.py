"""Read the corpus tables, each stored as `<name>.parquet` in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from devicebook.sources.datasets import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name. Each table has at least these columns:

    - `documents`: doc_id, text, lang, source, n_chars
    - `labels`: doc_id, toxic
    - `benchmark`: item_id, text
    - `pages`: page_id, url
    """
    return spark.read.parquet(table_path(data_dir, name))
