"""Character-by-character reference parser for staged CSV files, used to verify the Spark jobs."""

from __future__ import annotations

import re
from datetime import datetime

FLAG_VALUES = {"True": True, "False": False}


def split(content: str | None) -> list[list[str]] | None:
    """Split CSV content into records, or return None if the quoting is malformed."""
    records = []
    fields = []
    field = ""
    state = "start"
    for token in [*re.findall(r"\r\n|.", content or "", re.DOTALL), "\n"]:
        if state == "quoted":
            if token == '"':
                state = "closed"
            else:
                field += token
        elif token == '"':
            if state == "plain":
                return None
            field += '"' * (state == "closed")
            state = "quoted"
        elif token in (",", "\n", "\r\n"):
            if token == "," or fields or state != "start":
                fields.append(field)
            if token != "," and fields:
                records.append(fields)
                fields = []
            field, state = "", "start"
        elif state == "closed":
            return None
        else:
            field, state = field + token, "plain"
    return None if state == "quoted" else records


def read_time(text: str) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{6})?\+00:00", text, re.ASCII
    ):
        return None
    try:
        return datetime(*map(int, re.findall(r"\d+", text)[:-2]))
    except ValueError:
        return None


def parse_lookup_row(fields: list[str]) -> tuple | None:
    """Parse a record into a typed row, or return None if it does not match the lookup schema."""
    if len(fields) != 11:
        return None
    parsers = {7: FLAG_VALUES.get, 8: FLAG_VALUES.get, 10: read_time}
    row = tuple(
        parsers.get(index, str)(field) if field else None
        for index, field in enumerate(fields)
    )
    return (
        None
        if any(field and value is None for field, value in zip(fields, row))
        else row
    )


def verdict(content: str | None) -> tuple[str, int | None, int | None]:
    """Validate a file and return its status, record count and invalid record count."""
    records = split(content)
    if records is None:
        return "bad_quoting", None, None
    data_records = records[1:]
    invalid_records = [
        fields for fields in data_records if parse_lookup_row(fields) is None
    ]
    if not data_records:
        status = "empty"
    elif any(len(fields) != 11 for fields in invalid_records):
        status = "bad_field_count"
    else:
        status = "bad_value" if invalid_records else "ok"
    return status, len(data_records), len(invalid_records)


def parse_accepted_rows(content: str | None) -> list[tuple]:
    return (
        [parse_lookup_row(fields) for fields in split(content)[1:]]
        if verdict(content)[0] == "ok"
        else []
    )
