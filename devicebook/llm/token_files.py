"""Store token ids as Parquet list columns, laid out so that readers can fetch a few documents or only their lengths.

A token directory holds two tables. `tokens` has one file per `part` (a range partition of document ids), and each row
stores its `offset` within that partition. `parts` stores the number of token ids before each partition. It is written
last, so a directory without it is an incomplete write.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64
from tokenizers import Tokenizer

from devicebook.llm.arrays import list_array, iter_text_slices
from devicebook.llm.piece_encoder import PieceEncoder

_TOKENS_SCHEMA = (
    "doc_id bigint, part int, offset bigint, n_tokens bigint, ids array<int>"
)
_PARTS_SCHEMA = "part int, part_start bigint"
_SLICE_BYTES = 3 * 1024**2


@dataclass(frozen=True)
class TokenLayout:
    """Parquet storage settings for token ids.

    Attributes:
        encoding: `dictionary` packs each id into as few bits as the row group's vocabulary needs. `delta` stores
            differences, so a page can be read without a dictionary. The other columns are always delta-encoded.
        row_group_bytes: The size of a row group, the unit of read parallelism and of writer buffering.
        page_bytes, page_rows: The size limits of a page, the unit that readers can skip using the page index.
        compression: The page compression codec.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 * 1024**2
    page_bytes: int = 512 * 1024
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding}")
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # By default sizes are checked only every 100 rows, and one row may be a whole book.
            "parquet.page.size.row.check.min": 1,
        }


def write_tokens(
    documents: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    eos_id: int,
    layout: TokenLayout = TokenLayout(),
) -> None:
    """Tokenize each text without special tokens, append `eos_id`, and write the ids in ascending `doc_id` order.

    A null or empty text produces only `eos_id`. A null `doc_id` sorts first, and rows with the same `doc_id` are all
    written, ordered by text hash. Other columns are dropped. The output directory must not already contain tokens.

    Args:
        documents: A DataFrame with an integer `doc_id` column and a `text` column.
        output_dir: The output directory, on any file system that Spark can access.
        tokenizer_file: A JSON file for the `tokenizers` library. It only needs to be readable on the driver.
        eos_id: The end-of-sequence token id appended to each document.
        layout: The encoding and the row group and page sizes.
    """
    spark = documents.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Python workers reuse their copy of a broadcast value, so the encoder cache stored in it persists across tasks.
    worker_state = spark.sparkContext.broadcast({"tokenizer": tokenizer})

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_state.value.setdefault(
            "encoder", PieceEncoder(worker_state.value["tokenizer"])
        )
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch in batches:
            row_offset = 0
            for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                ids, offsets = encoder.encode(texts)
                ids = np.insert(ids, offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_offset : row_offset + len(texts)],
                        "part": np.full(len(texts), partition_id, np.int32),
                        "offset": token_offset + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": list_array(ids, offsets),
                    }
                )
                row_offset = row_offset + len(texts)
                token_offset = token_offset + len(ids)

    # Sort before tokenizing, because texts take less space in a shuffle than their token ids.
    sorted_df = documents.select(col("doc_id").cast("long"), "text").orderBy(
        "doc_id", xxhash64("text")
    )
    sorted_df.mapInArrow(encode_partition, _TOKENS_SCHEMA).write.options(
        **layout.writer_options()
    ).parquet(f"{output_dir}/tokens")

    part_sizes = (
        _read_token_rows(spark, output_dir)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{output_dir}/parts"
    )


def read_tokens(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

    Column pruning skips the `ids` pages unless they are selected, and a filter on `doc_id` is pushed down to skip
    row groups and pages.
    """
    parts = spark.read.schema(_PARTS_SCHEMA).parquet(f"{token_dir}/parts")
    # `parts` is small enough to broadcast: one 12-byte row per write task.
    tokens = _read_token_rows(spark, token_dir).join(broadcast(parts), "part")
    return tokens.select(
        "doc_id", (col("part_start") + col("offset")).alias("start"), "n_tokens", "ids"
    )


def _read_token_rows(spark: SparkSession, token_dir: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{token_dir}/tokens")
