"""Tests that token files round-trip the tokenizer output exactly and that their layout supports selective reads."""

import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from devicebook.llm import jobs
from devicebook.llm.piece_encoder import PieceEncoder
from devicebook.llm.token_files import TokenLayout, read_tokens, write_tokens
from tests.llm.corpus import make_documents_df, random_text, force_distributed_execution
from tests.support import to_multiset, get_query_plan, recorded_tasks, read_input_rows

EOS_TOKEN_ID = 50256


@pytest.fixture(scope="module")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR isn't set")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return str(tokenizer_dir / jobs.TOKENIZER_FILE)


def reference_token_ids(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_cached_piece_encoding_matches_tokenizer(tokenizer_dir, name):
    parts = [
        *"  \n\t\r\x1c\x85  .,!'aé",
        "Word",
        "'s",
        "12",
        "日本",
        "é",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    encoder = PieceEncoder(Tokenizer.from_file(str(tokenizer_dir / name)))
    for batch_size in (1, 5000, 5000):
        texts = ["".join(rng.choices(parts, k=i % 12)) for i in range(batch_size)]
        ids, offsets = encoder.encode(pa.array(texts).cast(pa.large_binary()))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(tokenizer_dir / name, texts)


def test_edge_case_rows_round_trip_in_order(spark, tokenizer_file, tmp_path):
    rows = [
        (None, "no id"),
        (-3, None),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (5, random_text("long", 150_000)),
        (9, "\x00é"),
    ]
    documents = make_documents_df(spark, rows).withColumns(
        dict.fromkeys(["ids", "part", "offset", "start"], lit("mine"))
    )
    with force_distributed_execution(spark):
        write_tokens(documents, str(tmp_path), tokenizer_file, EOS_TOKEN_ID)
    expected = [
        [*ids, EOS_TOKEN_ID]
        for ids in reference_token_ids(tokenizer_file, [text for _, text in rows])
    ]
    start_offsets = accumulate(map(len, expected), initial=0)
    actual = [
        tuple(row)
        for row in read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    ]
    assert actual == [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, start_offsets, expected)
    ]


def test_empty_input_writes_empty_dataset_that_is_not_overwritten(
    spark, tokenizer_file, tmp_path
):
    write_tokens(
        make_documents_df(spark, []), str(tmp_path), tokenizer_file, EOS_TOKEN_ID
    )
    with pytest.raises(AnalysisException):
        write_tokens(
            make_documents_df(spark, [(1, "later")]),
            str(tmp_path),
            tokenizer_file,
            EOS_TOKEN_ID,
        )
    assert read_tokens(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("encoding", "written"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_supports_column_pruning_and_page_skipping(
    spark, tokenizer_file, tmp_path, encoding, written
):
    documents = make_documents_df(
        spark, [(doc_id, random_text(doc_id % 7, 100)) for doc_id in range(2000)]
    )
    write_tokens(
        documents,
        str(tmp_path),
        tokenizer_file,
        EOS_TOKEN_ID,
        TokenLayout(encoding, 200_000, 50_000, 10, "none"),
    )

    file_metadata = [
        pq.ParquetFile(file).metadata
        for file in (tmp_path / "tokens").glob("*.parquet")
    ]
    row_groups = [
        metadata.row_group(i)
        for metadata in file_metadata
        for i in range(metadata.num_row_groups)
    ]
    assert len(row_groups) > len(file_metadata) and all(
        row_group.total_byte_size < 220_000 for row_group in row_groups
    )
    for row_group in row_groups:
        doc_id_column = row_group.column(0)
        ids_column = row_group.column(4)
        assert (
            "DELTA_BINARY_PACKED" in doc_id_column.encodings
            and doc_id_column.has_column_index
        )
        assert written in ids_column.encodings and ids_column.has_offset_index

    tokens_df = read_tokens(spark, str(tmp_path))
    assert "array<int>" not in get_query_plan(tokens_df.drop("ids"), "formatted")
    with recorded_tasks(spark) as tasks:
        [row] = tokens_df.filter("doc_id = 705").collect()
    assert (
        row.ids[:-1]
        == reference_token_ids(tokenizer_file, [random_text(705 % 7, 100)])[0]
    )
    assert sum(task.scanned for task in tasks) < 20


def test_token_round_trip_job_matches_tokenizer(spark, shop_dir, tokenizer_file):
    rows = sorted(read_input_rows(shop_dir, "documents"), key=lambda row: row["doc_id"])
    expected = []
    start = 0
    for row, ids in zip(
        rows, reference_token_ids(tokenizer_file, [row["text"] for row in rows])
    ):
        expected.append(
            (row["doc_id"], start, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4")))
        )
        start += len(ids) + 1
    assert to_multiset(jobs.token_round_trip(spark, shop_dir)) == to_multiset(expected)
