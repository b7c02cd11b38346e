"""Validate and load staged CSV files, each stored in the `content` column of a single row.

Each file is validated within its row, so its content is never shuffled and either all or none of its records load.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    col,
    exists,
    explode,
    forall,
    get,
    inline,
    isnull,
    lit,
    nullif,
    sha2,
    size,
    struct,
    transform,
    when,
)

from devicebook.functions import csv_text
from devicebook.operators.joins import Dimension
from devicebook.schema import FLAGS, LAST_SEEN, LOOKUP_COLUMNS
from devicebook.sources.scratch import materialize
from devicebook.sources.writing import WriteMode, write_table

log = logging.getLogger(__name__)

_COLUMN_PARSERS = {
    **dict.fromkeys(FLAGS, csv_text.read_flag),
    LAST_SEEN: csv_text.read_time,
}
# An empty file has no records to load, but isn't malformed.
_LOADABLE_STATUSES = ("ok", "empty")


@dataclass(frozen=True)
class StagedLoadResult:
    """Counts of the rows appended and the files quarantined by a load."""

    rows_loaded: int
    files_rejected: int


def _parse_csv_files(files_df: DataFrame) -> DataFrame:
    """Parse `content` into `header` fields and `body` records. Both are null if the quoting is malformed."""
    content = coalesce("content", lit(""))
    lines = when(
        csv_text.is_well_quoted(content),
        transform(csv_text.records(content), csv_text.fields),
    )
    parsed_columns = {
        "header": get("lines", 0),
        "body": F.slice("lines", 2, size("lines")),
    }
    return files_df.withColumn("lines", lines).withColumns(parsed_columns).drop("lines")


def _matches_lookup_schema(fields: Column) -> Column:
    is_valid = size(fields) == len(LOOKUP_COLUMNS)
    for name, parser in _COLUMN_PARSERS.items():
        field = get(fields, LOOKUP_COLUMNS.index(name))
        is_valid &= (field == "") | parser(field).isNotNull()
    return is_valid


def check_files(files_df: DataFrame) -> DataFrame:
    """Validate each file against the lookup schema.

    Adds `status`, the `records` and `bad_records` counts, and a `digest` of the content. Files with status 'ok'
    have their parsed records in `body` and a null `content`; all others keep their `content` for inspection.
    """
    count_columns = {
        "records": array_size("body").cast("long"),
        "bad_records": array_size(
            F.filter("body", lambda fields: ~_matches_lookup_schema(fields))
        ).cast("long"),
    }
    status = (
        when(isnull("records"), "bad_quoting")
        .when(col("records") == 0, "empty")
        .when(
            exists("body", lambda fields: size(fields) != len(LOOKUP_COLUMNS)),
            "bad_field_count",
        )
        .when(col("bad_records") > 0, "bad_value")
        .otherwise("ok")
    )
    is_ok = col("status") == "ok"
    output_columns = {
        "digest": sha2("content", 256),
        "body": when(is_ok, col("body")),
        "content": when(~is_ok, col("content")),
    }
    return (
        _parse_csv_files(files_df)
        .withColumns(count_columns)
        .withColumn("status", status)
        .withColumns(output_columns)
        .drop("header")
    )


def get_accepted_rows(checked_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the records of accepted files as typed lookup rows, followed by each file's `passthrough_columns`."""
    columns = []
    for position, name in enumerate(LOOKUP_COLUMNS):
        field = get("fields", position)
        columns.append(
            (
                _COLUMN_PARSERS[name](field)
                if name in _COLUMN_PARSERS
                else nullif(field, lit(""))
            ).alias(name)
        )
    return checked_df.select(
        explode("body").alias("fields"), *passthrough_columns
    ).select(*columns, *passthrough_columns)


def rejected_files(
    checked_df: DataFrame, passing: Collection[str] = _LOADABLE_STATUSES
) -> DataFrame:
    """Return the files whose status is not in `passing`, with their content and rejection reason."""
    rejected_df = checked_df.filter(~col("status").isin(*passing))
    return rejected_df.select(
        "file_id", "file_name", "uploaded_at", col("status").alias("reason"), "content"
    )


def _quarantine_files(rejected_df: DataFrame, rejects_table: str) -> int:
    rejected_count = write_table(rejected_df, rejects_table, WriteMode.APPEND)
    log.info("Set %d files aside in %s", rejected_count, rejects_table)
    return rejected_count


def append_files(
    files_df: DataFrame, table: str, rejects_table: str
) -> StagedLoadResult:
    """Append the records of all valid files to the lookup table and quarantine the malformed files."""
    checked_df = materialize(check_files(files_df).drop("digest"), "checked_files")
    rejected_count = _quarantine_files(rejected_files(checked_df), rejects_table)
    return StagedLoadResult(
        write_table(get_accepted_rows(checked_df), table, WriteMode.APPEND),
        rejected_count,
    )


def validate_files(files_df: DataFrame, rejects_table: str) -> DataFrame:
    """Quarantine malformed and empty files and return per-file results. `copy_of` links a duplicate to its original."""
    checked_df = materialize(check_files(files_df).drop("body"), "checked_files")
    _quarantine_files(rejected_files(checked_df, passing=["ok"]), rejects_table)
    originals = checked_df.groupBy("digest").agg(F.min("file_id").alias("original"))
    originals = Dimension.measured(
        originals, "digest", bound=checked_df.select("digest", "file_id")
    )
    result_columns = ["file_id", "status", "records", "bad_records"]
    copy_of = when(col("original") < col("file_id"), col("original"))
    return originals.join(checked_df.select("digest", *result_columns)).select(
        *result_columns, copy_of.alias("copy_of")
    )


def detect_types(files_df: DataFrame) -> DataFrame:
    """Infer each column's narrowest type from its non-empty values, for files with a consistent field count."""
    has_consistent_field_count = forall(
        "body", lambda fields: size(fields) == size("header")
    )

    def build_column_struct(name: Column, index: Column) -> Column:
        values = array_remove(transform("body", lambda fields: get(fields, index)), "")
        return struct(
            (index + 1).alias("position"),
            name.alias("column_name"),
            values.alias("values"),
        )

    detected_type = (
        when(size("values") == 0, "string")
        .when(
            forall("values", lambda value: csv_text.read_flag(value).isNotNull()),
            "boolean",
        )
        .when(forall("values", lambda value: value.rlike(r"\A-?[0-9]++\z")), "integer")
        .when(
            forall("values", lambda value: value.rlike(r"\A-?[0-9]++(?:\.[0-9]++)?\z")),
            "float",
        )
        .when(
            forall("values", lambda value: csv_text.read_time(value).isNotNull()),
            "timestamp",
        )
        .otherwise("string")
    )
    columns_df = _parse_csv_files(files_df).select(
        "file_id",
        inline(
            when(has_consistent_field_count, transform("header", build_column_struct))
        ),
    )
    non_empty_count = size("values").cast("long")
    return columns_df.withColumns(
        {"filled_values": non_empty_count, "detected_type": detected_type}
    ).drop("values")
