"""Readers for input tables, each stored as a Parquet file or directory named ``NAME.parquet``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from jamcast.schemas import INPUT_TABLES
from jamcast.sources.files import HadoopDirectory


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream with its declared schema."""
    return stream_files(spark, table_path(data_dir, name), INPUT_TABLES[name])


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Create a file stream from a directory, glob pattern or single file."""
    if HadoopDirectory(spark, path).is_file():
        # The file stream source rejects a single file path but accepts a glob that matches it.
        parent, separator, filename = path.rpartition("/")
        path = f"{parent}{separator}{{{filename}}}"
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**options or {})
        .load(path)
    )
