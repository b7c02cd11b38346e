"""Test staged CSV processing against a character-by-character reference parser."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from devicebook.lookup import staged
from devicebook.plans import loading
from devicebook.sources.datasets import read_table
from devicebook.sources.tables import refresh_and_read_table
from tests import made_up, plain_csv
from tests.support import to_multiset, read_input_rows


def infer_reference_types(files):
    type_checks = {
        "boolean": lambda value: value in plain_csv.FLAG_VALUES,
        "integer": re.compile(r"-?[0-9]+").fullmatch,
        "float": re.compile(r"-?[0-9]+(\.[0-9]+)?").fullmatch,
        "timestamp": plain_csv.read_time,
    }
    for file in files:
        records = plain_csv.split(file["content"])
        if records and len(set(map(len, records))) == 1:
            for position, (column_name, *values) in enumerate(zip(*records), start=1):
                values = [value for value in values if value]
                inferred_type = next(
                    (
                        type_name
                        for type_name, check in type_checks.items()
                        if values and all(map(check, values))
                    ),
                    "string",
                )
                yield file["file_id"], position, column_name, len(values), inferred_type


def test_validation_matches_reference_parser(spark, data_dir):
    files = read_input_rows(data_dir, "staged_files")
    expected = []
    for file in files:
        same_content_ids = [
            other["file_id"] for other in files if other["content"] == file["content"]
        ]
        duplicate_of = (
            min(same_content_ids)
            if file["content"] is not None and min(same_content_ids) < file["file_id"]
            else None
        )
        expected.append(
            (file["file_id"], *plain_csv.verdict(file["content"]), duplicate_of)
        )
    assert to_multiset(loading.staged_csv_validation(spark, data_dir)) == to_multiset(
        expected
    )


def test_append_loads_all_records_from_valid_files(spark, data_dir):
    existing_rows = [row.values() for row in read_input_rows(data_dir, "agent_lookup")]
    appended_rows = [
        row
        for file in read_input_rows(data_dir, "staged_files")
        for row in plain_csv.parse_accepted_rows(file["content"])
    ]
    assert to_multiset(loading.staged_csv_append(spark, data_dir)) == to_multiset(
        existing_rows + appended_rows
    )


def test_inferred_types_match_reference_parser(spark, data_dir):
    expected = infer_reference_types(read_input_rows(data_dir, "staged_files"))
    assert to_multiset(loading.staged_csv_detect_types(spark, data_dir)) == to_multiset(
        expected
    )


def test_rejected_files_are_quarantined_with_content_and_reason(
    spark, awkward_dir, table
):
    report = staged.append_files(
        read_table(spark, awkward_dir, "staged_files"), table, f"{table}_rejects"
    )
    validation_results = [
        (plain_csv.verdict(content)[0], content) for content in made_up.STAGED_CONTENTS
    ]
    expected_rejects = [
        result for result in validation_results if result[0] not in ("ok", "empty")
    ]
    assert {reason for reason, _ in expected_rejects} == {
        "bad_quoting",
        "bad_field_count",
        "bad_value",
    }
    assert to_multiset(
        refresh_and_read_table(spark, f"{table}_rejects").select("reason", "content")
    ) == to_multiset(expected_rejects)
    assert (report.files_rejected, report.rows_loaded) == (
        len(expected_rejects),
        refresh_and_read_table(spark, table).count(),
    )


def test_files_without_records_are_quarantined_by_validation_but_not_by_load(
    spark, tmp_path, table
):
    # The last file is intentionally malformed.
    contents = [
        None,
        "",
        made_up.HEADER,
        f"{made_up.HEADER}\n{made_up.csv_record()}",
        f"{made_up.HEADER}\ntoo,few",
    ]
    files = [
        {"file_id": file_id, "content": content}
        for file_id, content in enumerate(contents)
    ]
    files = read_table(
        spark, made_up.write_input_tables(tmp_path, staged_files=files), "staged_files"
    )
    staged.validate_files(files, f"{table}_invalid")
    assert staged.append_files(
        files, table, f"{table}_rejects"
    ) == staged.StagedLoadResult(rows_loaded=1, files_rejected=1)
    assert sorted(
        row.file_id
        for row in refresh_and_read_table(spark, f"{table}_invalid").collect()
    ) == [0, 1, 2, 4]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text('"",,\r\n1a ', max_size=9), min_size=200, max_size=200))
def test_parsing_arbitrary_text_matches_reference_parser(
    spark, tmp_path_factory, contents
):
    files = [
        {"file_id": file_id, "content": content}
        for file_id, content in enumerate(contents)
    ]
    input_dir = made_up.write_input_tables(
        tmp_path_factory.mktemp("staged"), staged_files=files
    )
    assert to_multiset(
        loading.staged_csv_detect_types(spark, input_dir)
    ) == to_multiset(infer_reference_types(files))
    validation_df = staged.check_files(read_table(spark, input_dir, "staged_files"))
    expected = [
        (file_id, *plain_csv.verdict(content))
        for file_id, content in enumerate(contents)
    ]
    assert to_multiset(
        validation_df.select("file_id", "status", "records", "bad_records")
    ) == to_multiset(expected)
