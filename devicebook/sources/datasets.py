"""Input table readers. Each table is stored as `<name>.parquet` (a file or directory) in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from devicebook.schema import LOOKUP_SCHEMA

SCHEMAS = {
    "page_hits": (
        "hit_id bigint, visitor_id bigint, account_id bigint, user_agent string, event_ts timestamp_ntz, "
        "received_at timestamp_ntz, partition_date date, ip_address string, page_path string, "
        "referrer_host string"
    ),
    "tracked_actions": (
        "action_id bigint, visitor_id bigint, account_id bigint, action_name string, "
        "context struct<agent: string, ip: string, library: string>, occurred_at timestamp_ntz, "
        "received_at timestamp_ntz, revenue decimal(12,2)"
    ),
    "agent_lookup": LOOKUP_SCHEMA,
    "agent_rules": "rule_id bigint, kind string, priority int, pattern string, label string",
    "parser_records": (
        "user_agent string, browser_family string, browser_version string, os_family string, "
        "os_version string, brand string, model string, is_mobile boolean, is_tablet boolean, "
        "is_pc boolean, is_touch_capable boolean, is_bot boolean"
    ),
    "staged_files": "file_id bigint, file_name string, uploaded_at timestamp_ntz, content string",
    "agent_reviews": (
        "review_id bigint, user_agent string, reviewed_at timestamp_ntz, bot_label boolean, "
        "category_label string"
    ),
    "run_triggers": "message_id bigint, published_at timestamp_ntz",
}

BYTES_PER_MICRO_BATCH = 256 * 1024**3


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, so no files are opened for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the table's files, oldest first, in micro-batches of bounded size."""
    path = table_path(data_dir, name)
    if any(
        file.endswith(f"/{name}.parquet")
        for file in read_table(spark, data_dir, name).inputFiles()
    ):
        # The streaming file source accepts a directory or a glob, but not a plain file path.
        path = table_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option("maxBytesPerTrigger", BYTES_PER_MICRO_BATCH).parquet(path)
