"""Streaming ingestion of staged CSV batch files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from devicebook.lookup.staged import get_accepted_rows, check_files, rejected_files
from devicebook.operators.joins import Dimension, find_missing_keys
from devicebook.sources.tables import create_table, refresh_and_read_table
from devicebook.sources.writing import WriteMode, write_table
from devicebook.streaming.runner import StreamSettings, cached


def load_staged_files(
    files: DataFrame, table: str, rejects_table: str, run: StreamSettings
) -> StreamingQuery:
    """Append the records of each valid file once, deduplicating uploads by content.

    Every loaded row includes the `digest` of its file's content. The table therefore doubles as the load
    history, so a crash cannot leave the data and the history inconsistent.
    """
    checked_df = check_files(files)
    create_table(
        files.sparkSession, table, get_accepted_rows(checked_df, "digest").schema
    )
    create_table(files.sparkSession, rejects_table, rejected_files(checked_df).schema)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        with cached(batch_df):
            valid_df = batch_df.filter("status = 'ok'")
            rejected_df = rejected_files(batch_df)
            # Select files by ID only, to avoid shuffling their records.
            loaded_df = Dimension.keys_of(valid_df, "digest").matching(
                refresh_and_read_table(spark, table).select("digest")
            )
            new_ids_df = find_missing_keys(
                valid_df.select("digest", "file_id"), loaded_df, ["digest"]
            ).select("file_id")
            new_files_df = Dimension.measured(
                new_ids_df, "file_id", bound=valid_df.select("file_id")
            ).matching(valid_df)
            write_table(
                get_accepted_rows(new_files_df, "digest"), table, WriteMode.APPEND
            )
            existing_rejects_df = Dimension.keys_of(rejected_df, "file_id").matching(
                refresh_and_read_table(spark, rejects_table)
            )
            write_table(
                rejected_df.join(existing_rejects_df, "file_id", "left_anti"),
                rejects_table,
                WriteMode.APPEND,
            )

    return run.start(checked_df, process_batch)
