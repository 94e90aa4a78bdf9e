"""Stored tables that change by whole loads.

Every run writes its rows into the table with a ``load_id`` of its own and, as
its last step, appends one record to the table's list of finished loads. That
record is a single small file, so it appears at once or not at all:

* rows of a run that stopped halfway have no record, are never read, and the
  next run loads their files again;
* a record may name earlier loads that it replaces, so redelivered files take
  the place of the old ones in the same step.

Readers use ``read_loads``. The list of files of each load is written before the
record; telling what is loaded reads these two small tables, not the calls.
One run at a time may write a table. Rows of unfinished and replaced loads stay
on disk; ``dead_loads`` names them for whoever maintains the storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intersettle.session import path_exists
from intersettle.sinks.parquet import append

LOAD_ID = "load_id"
#: Folders inside the table; Spark skips names with an underscore when it reads the table.
FINISHED, FILES = "_finished_loads", "_loaded_files"

FINISHED_SCHEMA = "load_id string, rows_added long, lines_rejected long, replaces array<string>, finished_at timestamp"
FILES_SCHEMA = "load_id string, file string, row_count long"


def new_load_id() -> str:
    return uuid.uuid4().hex


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def live_loads(spark: SparkSession, table: str) -> DataFrame:
    """Records of the finished loads that no later load has replaced."""
    finished = _table(spark, f"{table}/{FINISHED}", FINISHED_SCHEMA)
    replaced = finished.select(F.explode("replaces").alias(LOAD_ID))
    return finished.join(replaced, LOAD_ID, "left_anti")


def loaded_files(spark: SparkSession, table: str) -> DataFrame:
    """(load_id, file, row_count) of every file the table holds."""
    files = _table(spark, f"{table}/{FILES}", FILES_SCHEMA)
    return files.join(live_loads(spark, table), LOAD_ID, "left_semi")


def read_loads(spark: SparkSession, table: str, columns: dict[str, str]) -> DataFrame:
    """The rows of all live loads: ``columns`` (name to type) and ``load_id``."""
    rows = _table(spark, table, ", ".join(f"{name} {dtype}" for name, dtype in [*columns.items(), (LOAD_ID, "string")]))
    return rows.join(live_loads(spark, table), LOAD_ID, "left_semi").select(*columns, LOAD_ID)


def dead_loads(spark: SparkSession, table: str) -> DataFrame:
    """Load ids with rows on disk that no reader sees: unfinished or replaced loads."""
    held = spark.read.parquet(table).select(LOAD_ID).distinct()
    return held.join(live_loads(spark, table), LOAD_ID, "left_anti")


def write_load(
    rows: DataFrame,
    table: str,
    load_id: str | Column,
    partition_by: list[str] | None = None,
    max_files: int | None = None,
) -> int:
    """Write rows of a load; nobody reads them before ``finish_loads``."""
    load_id = F.lit(load_id) if isinstance(load_id, str) else load_id
    return append(rows.withColumn(LOAD_ID, load_id), table, partition_by, max_files)


def finish_loads(
    spark: SparkSession,
    table: str,
    loads: list[tuple[str, int]],
    files: DataFrame,
    lines_rejected: int = 0,
    replaces: list[str] | None = None,
) -> None:
    """Make the rows of ``loads`` (id, rows) part of the table, all in one step.

    ``files`` has the columns load_id, file and row_count. The loads named in
    ``replaces`` leave the table in the same step.
    """
    files.select(LOAD_ID, F.col("file").cast("string"), F.col("row_count").cast("long")).write.mode("append").parquet(
        f"{table}/{FILES}"
    )
    records = spark.createDataFrame(
        [(load_id, n, lines_rejected, (replaces or []) if i == 0 else []) for i, (load_id, n) in enumerate(loads)],
        "load_id string, rows_added long, lines_rejected long, replaces array<string>",
    ).withColumn("finished_at", F.current_timestamp())
    # One task, hence one file: the loads count from its appearance on.
    records.coalesce(1).write.mode("append").parquet(f"{table}/{FINISHED}")
