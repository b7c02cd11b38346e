"""Column expressions and joins shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from devicebook.sources.scratch import unique_name

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

OutputBuilder = Callable[[Column], Mapping[str, Column]]


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def text_digest() -> Column:
    """Return a 128-bit digest of the text, wide enough to avoid collisions across trillions of texts."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def document_key(*extra_columns: Column | str) -> Column:
    """Build a non-null join key that includes a content hash to distinguish rows with the same id."""
    return struct(
        col("doc_id").alias("doc_id"),
        xxhash64(text_or_empty(), *extra_columns).alias("content"),
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would otherwise recompute it per element."""
    return transform(array(value), lambda x: func(x))[0]


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide and truncate toward zero, staying exact beyond the 53-bit precision of a double."""
    return call_function("div", dividend, lit(divisor))


def deterministic_sample(
    df: DataFrame, sample_hash: Column, sample_size: int, population_size: int
) -> DataFrame:
    """Sample at most `sample_size` of about `population_size` rows, selected by `sample_hash`.

    Rows are prefiltered. Otherwise every task would emit its own top `sample_size` rows, regardless of the task count.
    """
    uniform_value = pmod(sample_hash, lit(2**52)) / 2**52
    return (
        df.filter(uniform_value * population_size < 2 * sample_size + 100)
        .orderBy(uniform_value)
        .limit(sample_size)
    )


def with_computed_columns(
    df: DataFrame, value: Column, build_outputs: OutputBuilder
) -> DataFrame:
    """Add the columns that `build_outputs` derives from an expensive expression, which later filters won't recompute."""
    temp_column = unique_name("value")
    return (
        df.withColumn(temp_column, explode(array(value)))
        .withColumns(dict(build_outputs(col(temp_column))))
        .drop(temp_column)
    )


def with_joined_columns(
    df: DataFrame, key: Column, results: DataFrame, build_outputs: OutputBuilder
) -> DataFrame:
    """Left join `results` without column name collisions, and add the columns that `build_outputs` derives from them.

    `results` must have at most one row per `key`. `build_outputs` receives that row as a struct, or null if unmatched.
    """
    return with_joined_columns_numbered(
        df, key, results, lambda result, _: build_outputs(result)
    )


def with_joined_columns_numbered(
    df: DataFrame,
    key: Column,
    results: DataFrame,
    build_outputs: Callable[[Column, Column], Mapping[str, Column]],
) -> DataFrame:
    """Like `with_joined_columns`, but `build_outputs` also receives the zero-based row number within each key."""
    key_name = unique_name("key")
    result_name = unique_name("result")
    result_structs = results.select(
        col("key").alias(key_name),
        struct(*results.drop("key").columns).alias(result_name),
    )
    # The window can reuse the join's shuffle only if both keys have identical types, including nullability.
    joined = df.withColumn(key_name, key.cast(results.schema["key"].dataType)).join(
        result_structs, key_name, "left"
    )
    row_index = row_number().over(Window.partitionBy(key_name).orderBy(key_name)) - 1
    return joined.withColumns(dict(build_outputs(col(result_name), row_index))).drop(
        key_name, result_name
    )
