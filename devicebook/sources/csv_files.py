"""Stage DataFrames as CSV files on any Hadoop-compatible file system and load them into tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, first, when
from pyspark.sql.types import StructType

from devicebook.functions.csv_text import write_flag
from devicebook.sources.folders import exact_path
from devicebook.sources.scratch import unique_name
from devicebook.sources.tables import refresh_and_read_table, table_exists
from devicebook.sources.writing import WriteMode, write_table

log = logging.getLogger(__name__)

# Follow RFC 4180. Spark's defaults would escape with backslashes, trim values, and drop a NUL next to a quote.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS'+00:00'"
_READ_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]'+00:00'"


@dataclass(frozen=True)
class UploadResult:
    """The directory containing an upload's staged CSV files, and the number of rows loaded from them."""

    staged_at: str
    rows_loaded: int


def stage_csv(df: DataFrame, staging_dir: str, name: str = "upload") -> str:
    """Write CSV files with headers to a new directory under `staging_dir`, and return its path."""
    staged_path = (
        f"{staging_dir.rstrip('/')}/{unique_name(name.removesuffix('.csv'))}.csv"
    )
    flag_exprs = {
        column: write_flag(df[column])
        for column, dtype in df.dtypes
        if dtype == "boolean"
    }
    df.withColumns(flag_exprs).write.options(
        **_DIALECT, timestampNTZFormat=_WRITE_TIMESTAMP_FORMAT, quoteAll=True
    ).csv(staged_path)
    log.info("Staged CSV files in %s", staged_path)
    return staged_path


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files with headers; empty fields are null and a malformed record fails the read.

    Each file's line ending (LF or CRLF) is detected from its header, and line breaks in quoted fields are
    preserved. If no schema is given it is inferred, which turns a version such as '17.10' into 17.1.
    """
    files_by_line_ending = _group_files_by_line_ending(spark, path) or {"\n": [path]}
    return reduce(
        DataFrame.union,
        [
            _read_csv_files(spark, files, line_ending, schema)
            for line_ending, files in files_by_line_ending.items()
        ],
    )


def _group_files_by_line_ending(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group file paths by the line ending of their header.

    Spark's automatic line ending detection would also convert CRLF to LF inside quoted fields.
    """
    lines_df = spark.read.text(path, lineSep="\n").filter(
        "_metadata.file_block_start = 0"
    )
    line_ending_expr = first(when(col("value").endswith("\r"), "\r\n").otherwise("\n"))
    files_by_line_ending: dict[str, list[str]] = {}
    for file_path, line_ending in sorted(
        lines_df.groupBy("_metadata.file_path").agg(line_ending_expr).collect()
    ):
        files_by_line_ending.setdefault(line_ending, []).append(
            exact_path(unquote(file_path))
        )
    return files_by_line_ending


def _read_csv_files(
    spark: SparkSession, paths: list[str], line_ending: str, schema: StructType | None
) -> DataFrame:
    reader = spark.read.options(
        **_DIALECT,
        timestampNTZFormat=_READ_TIMESTAMP_FORMAT,
        multiLine=True,
        mode="FAILFAST",
    )
    return (
        reader.schema(schema) if schema else reader.option("inferSchema", True)
    ).csv(paths, lineSep=line_ending)


def load_csv(
    spark: SparkSession,
    path: str,
    table: str,
    mode: WriteMode | str = WriteMode.EMPTY,
    schema: StructType | None = None,
) -> int:
    """Load CSV files into a table, and return the number of rows loaded.

    If no schema is given, the target table's schema is used. The schema is inferred only for a new table.
    """
    if schema is None and table_exists(spark, table):
        schema = refresh_and_read_table(spark, table).schema
    return write_table(read_csv(spark, path, schema), table, mode)


def upload_via_csv(
    df: DataFrame, staging_dir: str, table: str, mode: WriteMode | str = WriteMode.EMPTY
) -> UploadResult:
    """Stage a DataFrame as CSV and load it into a table. Empty strings become null; other values are preserved."""
    staged_path = stage_csv(df, staging_dir, table)
    return UploadResult(
        staged_path,
        write_table(
            _read_csv_files(df.sparkSession, [staged_path], "\n", df.schema),
            table,
            mode,
        ),
    )
