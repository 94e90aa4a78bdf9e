"""Copying database tables into Parquet.

``database_to_parquet`` reads a large call table in parallel ranges of a
numeric column and appends it to a Parquet folder with a chosen file count,
reporting the rows added by this run and the rows the folder holds.
``snapshot_dimension`` copies a dimension into a new Parquet folder and
refuses to write into one that exists.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from intersettle.plans.loads import IngestResult
from intersettle.sinks.parquet import append, write_new
from intersettle.sources import jdbc


def database_to_parquet(
    spark: SparkSession,
    url: str,
    table: str,
    target: str,
    column: str = "start_hh",
    lower_bound: int = 0,
    upper_bound: int = 23,
    num_partitions: int = 24,
    num_files: int | None = None,
    properties: dict[str, str] | None = None,
) -> IngestResult:
    """Append the table to ``target``; rows added and rows held afterwards."""
    rows = jdbc.read_in_ranges(
        spark, url, table, column, lower_bound, upper_bound, num_partitions, properties
    )
    added = append(rows, target, max_files=num_files)
    return IngestResult(added, spark.read.parquet(target).count())


def snapshot_dimension(
    spark: SparkSession,
    url: str,
    table: str,
    target: str,
    num_files: int = 1,
    properties: dict[str, str] | None = None,
) -> int:
    """Copy a dimension table into the new folder ``target``; rows written."""
    return write_new(jdbc.read_table(spark, url, table, properties, fetch_size=100), target, num_files)
