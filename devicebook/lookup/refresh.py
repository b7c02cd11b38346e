"""The scheduled refresh: append every source agent that is missing from the lookup."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StructField, StructType

from devicebook.lookup import worklist
from devicebook.lookup.batches import Batches, BatchProgress, log_progress
from devicebook.lookup.worklist import Source, find_missing_agents, filter_usable_agents
from devicebook.operators.joins import Dimension
from devicebook.parsing.records import Parser, to_lookup_rows
from devicebook.schema import AGENT, LOOKUP_COLUMNS, LOOKUP_SCHEMA
from devicebook.settings import RefreshSettings, SettingsError, presence_columns
from devicebook.sources import tables
from devicebook.sources.writing import WriteMode, write_table

log = logging.getLogger(__name__)

# Table property that holds a refresh's start partition until the refresh completes.
UNFINISHED_SINCE_PROPERTY = "devicebook.unfinished_since"
_ALL_PARTITIONS = "all"


@dataclass(frozen=True)
class RefreshReport:
    """A summary of one refresh run.

    Attributes:
        namespace_existed: Whether the lookup's namespace existed before the run.
        table_existed: Whether the lookup table existed before the run.
        watermark_date: The first partition that was read, or None for a full scan.
        mode: 'incremental' with a watermark, else 'full'.
        rows_loaded: The number of rows appended, as counted during the write.
        batches: The number of batches that these rows make up.
        rows_after: The lookup's row count after the run.
    """

    namespace_existed: bool
    table_existed: bool
    watermark_date: date | None
    mode: str
    rows_loaded: int
    batches: int
    rows_after: int


def refresh_lookup(
    spark: SparkSession,
    settings: RefreshSettings,
    parser: Parser,
    on_batch: Callable[[BatchProgress], None] = log_progress,
    stop_after: int | None = None,
) -> RefreshReport:
    """Refresh the lookup, creating its namespace and table if they are missing.

    With a watermark the run is incremental and reads the partitions from that date onwards; without one it
    does a full scan. Either way only missing agents are appended and existing rows never change, so
    reruns are safe. All errors propagate, and none is treated as a missing table.

    After an incomplete run, the next one rescans the same partitions: the watermark has already advanced,
    and would skip agents whose rows are in earlier partitions.

    The lookup is rebuilt if it was dropped from the catalog or if `rebuild` is set.
    With `rebuild`, the old contents are kept until the new ones are fully written.

    With `ordered_batches`, `on_batch` is called for each batch and `stop_after` limits the number of batches.
    """
    if stop_after is not None and (settings.rebuild or not settings.ordered_batches):
        raise SettingsError(
            "stop_after needs ordered_batches, and can't stop a rebuild"
        )
    sources = [Source.open(spark, source) for source in settings.sources]
    table = settings.destination

    namespace_existed, table_existed = prepare_lookup(spark, settings)
    since = (
        _resolve_start_partition(spark, settings)
        if table_existed and not settings.rebuild
        else None
    )
    source_agents = filter_usable_agents(worklist.sightings(sources, since))
    is_complete = True
    tables.set_property(
        spark,
        table,
        UNFINISHED_SINCE_PROPERTY,
        since.isoformat() if since else _ALL_PARTITIONS,
    )
    if settings.rebuild:
        lookup_rows = to_lookup_rows(
            parser.parse(filter_usable_agents(worklist.last_seen(sources)))
        )
        rows_loaded = write_table(lookup_rows, table, WriteMode.TRUNCATE)
    elif settings.ordered_batches:
        missing_agents = find_missing_agents(
            source_agents, tables.refresh_and_read_table(spark, table)
        )
        batches = Batches.cut(missing_agents, settings.batch_size, stop_after)
        rows_loaded = batches.load(parser, table, on_batch, stop_after)
        is_complete = rows_loaded == batches.agent_count
    else:
        rows_loaded = append_absent(source_agents, parser, table)
    if is_complete:
        tables.set_property(spark, table, UNFINISHED_SINCE_PROPERTY, None)

    if not rows_loaded:
        log.info("Nothing is new for %s", table)
    return RefreshReport(
        namespace_existed=namespace_existed,
        table_existed=table_existed,
        watermark_date=since,
        mode="incremental" if since else "full",
        rows_loaded=rows_loaded,
        batches=math.ceil(rows_loaded / settings.batch_size),
        rows_after=(
            tables.refresh_and_read_table(spark, table).count()
            if table_existed
            else rows_loaded
        ),
    )


def prepare_lookup(spark: SparkSession, settings: RefreshSettings) -> tuple[bool, bool]:
    """Create the lookup's namespace and table if they are missing. Return whether each already existed."""
    namespace_existed = tables.namespace_exists(spark, settings.namespace)
    if not namespace_existed:
        tables.create_namespace(spark, settings.namespace, settings.location)
    if settings.adopt_folder and not tables.table_exists(spark, settings.destination):
        tables.register_external_table(
            spark, settings.destination, settings.adopt_folder
        )
        # Force a full scan, since the files don't record whether the run that wrote them completed.
        tables.set_property(
            spark, settings.destination, UNFINISHED_SINCE_PROPERTY, _ALL_PARTITIONS
        )
    presence_fields = [
        StructField(name, BooleanType()) for name in presence_columns(settings.sources)
    ]
    table_existed = not tables.create_table(
        spark, settings.destination, StructType([*LOOKUP_SCHEMA, *presence_fields])
    )
    return namespace_existed, table_existed


def _resolve_start_partition(
    spark: SparkSession, settings: RefreshSettings
) -> date | None:
    """Return the start partition of an incomplete run if there is one, otherwise derive it from the watermark."""
    if unfinished_since := tables.get_property(
        spark, settings.destination, UNFINISHED_SINCE_PROPERTY
    ):
        return (
            None
            if unfinished_since == _ALL_PARTITIONS
            else date.fromisoformat(unfinished_since)
        )
    lookup = tables.refresh_and_read_table(spark, settings.destination)
    return worklist.get_start_partition(
        lookup, settings.watermark, settings.started_at()
    )


def append_absent(source_agents: DataFrame, parser: Parser, table: str) -> int:
    """Parse and append the distinct source agents missing from the table. Return the number of rows written."""
    missing_agents = find_missing_agents(
        source_agents, tables.refresh_and_read_table(source_agents.sparkSession, table)
    )
    return write_table(
        to_lookup_rows(parser.parse(missing_agents)), table, WriteMode.APPEND
    )


def append_parser_records(records: DataFrame, source: Source, table: str) -> int:
    """Clean and append an external parser's records for agents in the source, with their last-seen timestamps."""
    last_seen_dim = Dimension.stored(
        filter_usable_agents(worklist.last_seen([source])), AGENT, "last_seen"
    )
    lookup_rows = to_lookup_rows(last_seen_dim.join(records, "inner")).select(
        *LOOKUP_COLUMNS
    )
    return write_table(lookup_rows, table, WriteMode.APPEND)
