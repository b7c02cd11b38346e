"""A persistent audit log of batched refreshes, showing what a failed run committed and where it stopped."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from devicebook.lookup.batches import BatchProgress, log_progress
from devicebook.lookup.refresh import RefreshReport, prepare_lookup, refresh_lookup
from devicebook.parsing.records import Parser
from devicebook.schema import LAST_SEEN
from devicebook.settings import RefreshSettings, SettingsError
from devicebook.sources.literals import create_literal_df
from devicebook.sources.tables import create_table, refresh_and_read_table
from devicebook.sources.writing import WriteMode, write_table

JOURNAL_SCHEMA = (
    "run_no int, batch_no bigint, batch_count bigint, status string, rows_loaded bigint, rows_total bigint, "
    "newest_seen timestamp_ntz"
)


def refresh_with_journal(
    spark: SparkSession, settings: RefreshSettings, parser: Parser, journal: str
) -> RefreshReport:
    """Refresh in ordered batches, appending a 'stored' or 'failed' row to the journal table after each batch.

    Each row also records the lookup's row count and latest last-seen timestamp after that batch. A run that finds no
    new agents writes a single 'nothing_new' row. Run numbers continue from the highest in the journal.
    """
    if settings.rebuild:
        raise SettingsError(
            "a rebuild is written in one step, so it has no batches to record"
        )
    namespace_existed, table_existed = prepare_lookup(spark, settings)
    create_table(spark, journal, StructType.fromDDL(JOURNAL_SCHEMA))
    run_no = 1 + (
        refresh_and_read_table(spark, journal).agg(F.max("run_no")).first()[0] or 0
    )
    rows_before, max_last_seen = (
        refresh_and_read_table(spark, settings.destination)
        .agg(count("*"), F.max(LAST_SEEN))
        .first()
    )

    def append_journal_row(status: str, batch: BatchProgress) -> None:
        nonlocal max_last_seen
        max_last_seen = max(
            filter(None, (max_last_seen, batch.newest_seen)), default=None
        )
        lookup_stats = (
            rows_before + batch.rows_total,
            max_last_seen and max_last_seen.isoformat(),
        )
        row = (
            run_no,
            batch.batch_no,
            batch.batch_count,
            status,
            batch.rows_loaded,
            *lookup_stats,
        )
        write_table(
            create_literal_df(spark, [row], JOURNAL_SCHEMA), journal, WriteMode.APPEND
        )

    def on_batch(batch: BatchProgress) -> None:
        log_progress(batch)
        append_journal_row("failed" if batch.failed else "stored", batch)

    report = refresh_lookup(
        spark, replace(settings, ordered_batches=True), parser, on_batch
    )
    if not report.rows_loaded:
        append_journal_row("nothing_new", BatchProgress(0, 0, 0, 0))
    return replace(
        report, namespace_existed=namespace_existed, table_existed=table_existed
    )
