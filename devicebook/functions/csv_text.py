"""Strict RFC 4180 parsing of CSV text stored in a column.

`from_csv` parses one record per value and tolerates malformed quoting, but a staged file contains many
records and must be rejected if it is corrupt. All unbounded quantifiers below are possessive, so matching
takes linear time and constant stack space regardless of file size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    transform,
    when,
)

from devicebook.functions.text import as_column

_QUOTED = r'(?:"[^"]*+")++'
_FIELD = rf'(?>{_QUOTED}|(?:[^",\r\n]++|\r(?!\n))*+)'
_FILE = rf"\A{_FIELD}(?:(?:,|\r?\n){_FIELD})*+\z"
_RECORD = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'
_UTC_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{6})?(?=\+00:00\z)"


def is_well_quoted(content: Column | str) -> Column:
    """Check that all quotes are balanced and correctly positioned."""
    return as_column(content).rlike(_FILE)


def records(content: Column | str) -> Column:
    """Split validly quoted CSV content into records, keeping the header and skipping empty lines."""
    return regexp_extract_all(content, lit(_RECORD), lit(0))


def fields(record: Column | str) -> Column:
    """Split a record into fields and unquote them without trimming."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"({_QUOTED}|[^,]*+),"), lit(1)
    )
    return transform(raw_fields, _unquote)


def _unquote(field: Column) -> Column:
    inner_text = field.substr(lit(2), length(field) - 2)
    return when(
        field.startswith('"'), replace(inner_text, lit('""'), lit('"'))
    ).otherwise(field)


def read_flag(field: Column) -> Column:
    """Parse exactly 'True' or 'False' as a boolean, returning null for anything else."""
    return when(field == "True", True).when(field == "False", False)


def write_flag(flag: Column) -> Column:
    """Format a boolean as 'True' or 'False', the inverse of `read_flag`."""
    return when(flag, "True").when(~flag, "False")


def read_time(field: Column) -> Column:
    """Parse a valid `YYYY-MM-DD HH:MM:SS[.ffffff]+00:00` timestamp, returning null for anything else."""
    return regexp_substr(field, lit(_UTC_TIME)).try_cast("timestamp_ntz")
