"""File operations that Spark has no API for. They work on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from devicebook.sources.scratch import new_scratch_path, unique_name


def exact_path(path: str) -> str:
    """Escape glob characters in a path, since Spark readers treat every path as a glob."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def list_folder(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it doesn't exist."""
    file_system = _get_file_system(spark, directory)
    path = _hadoop_path(spark, directory)
    entries = file_system.listStatus(path) if file_system.exists(path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and any missing parents."""
    if not _get_file_system(spark, directory).mkdirs(_hadoop_path(spark, directory)):
        raise OSError(f"can't create {directory}")


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path hidden from readers of `parent`. Only that directory is deleted on exit."""
    staging_dir = f"{parent}/{unique_name('_staging')}"
    try:
        yield staging_dir
    finally:
        _get_file_system(spark, staging_dir).delete(
            _hadoop_path(spark, staging_dir), True
        )


@contextmanager
def temporary_copy(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Yield a copy of `rows` materialized in a new scratch directory. Only that directory is deleted on exit."""
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark, label)
    rows.write.parquet(scratch_dir)
    try:
        yield spark.read.schema(rows.schema).parquet(exact_path(scratch_dir))
    finally:
        _get_file_system(spark, scratch_dir).delete(
            _hadoop_path(spark, scratch_dir), True
        )


def move_data_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the `part-*` files from the source directory to the target directory."""
    file_system = _get_file_system(spark, source)
    for name in (
        name for name in list_folder(spark, source) if name.startswith("part-")
    ):
        if not file_system.rename(
            _hadoop_path(spark, f"{source}/{name}"),
            _hadoop_path(spark, f"{target}/{name}"),
        ):
            raise OSError(f"can't move {name} from {source} to {target}")


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_file_system(spark: SparkSession, path: str) -> JavaObject:
    return _hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())
