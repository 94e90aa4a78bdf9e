"""Parquet sinks.

* ``replace_slice`` overwrites exactly one partition (for example one bureau
  and cycle) by writing to its fixed partition folder. Unlike dynamic
  partition overwrite, an empty result still clears the slice, and other
  slices are never touched, so a rerun of a close never duplicates rows.
* ``append`` adds rows, optionally partitioned, with a cap on the number of
  files each write creates.
* ``replace_table`` empties a table and loads a new result in one overwrite.
* ``write_new`` refuses to write into a folder that already exists.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intersettle.session import delete_folder, fresh_folder


def slice_path(table: str, partition: dict[str, object]) -> str:
    parts = "/".join(f"{k}={v}" for k, v in partition.items())
    return f"{table.rstrip('/')}/{parts}"


def replace_slice(df: DataFrame, table: str, partition: dict[str, object]) -> str:
    """Overwrite the ``partition`` slice of ``table`` with ``df``.

    ``df`` holds the data columns only; the partition values are fixed by the
    folder name. Returns the slice path.
    """
    path = slice_path(table, partition)
    df.drop(*[c for c in partition if c in df.columns]).write.mode("overwrite").parquet(path)
    return path


def read_slice(spark: SparkSession, table: str, partition: dict[str, object]) -> DataFrame:
    return spark.read.parquet(slice_path(table, partition))


# The most partition values whose row counts are collected to share out
# write slots; the slot table (one row per value) is then broadcast.
MAX_SLOT_VALUES = 100_000


def _file_slots(counts: list[tuple[tuple, int]], max_files: int) -> dict[tuple, tuple[int, int]]:
    """Share write slots among partition values by row count; returns
    value -> (first slot, slots).

    With no more values than ``max_files``, the ``max_files`` slots are
    shared: one per value and the spare ones by row count. With more values
    than that, each value gets slots in proportion to its rows, at least
    one, so a value holding a third of the rows is still written by about a
    third of ``max_files`` tasks; the total is then at most the number of
    values plus ``max_files``.
    """
    total = sum(n for _, n in counts) or 1
    if len(counts) <= max_files:
        spare = max_files - len(counts)
        shares = {k: 1 + (spare * n) // total for k, n in counts}
    else:
        shares = {k: max(1, (max_files * n) // total) for k, n in counts}
    out, first = {}, 0
    for k, _ in sorted(counts, key=lambda kv: repr(kv[0])):
        out[k] = (first, shares[k])
        first += shares[k]
    return out


def cap_files(df: DataFrame, max_files: int | None, partition_by: list[str] | None) -> DataFrame:
    """Limit the files one write creates to about ``max_files``.

    Unpartitioned, at most ``max_files`` tasks write. Partitioned, each
    partition value gets its own range of write slots in proportion to its
    rows (``_file_slots``), so a large month is written by several tasks
    while the number of (task, partition value) pairs, and so of files,
    stays within ``max_files`` when there are no more values than that. Each
    slot is a task of its own, so no task gets several values. The
    per-value row counts are one small aggregate over the partition columns
    only; the slot table has one row per value and is broadcast. Beyond
    ``MAX_SLOT_VALUES`` values the rows are hashed by value.
    """
    if not max_files:
        return df
    if not partition_by:
        return df.repartition(max_files)
    counts = [
        (tuple(r[c] for c in partition_by), r["n"])
        for r in df.groupBy(*partition_by)
        .agg(F.count(F.lit(1)).alias("n"))
        .limit(MAX_SLOT_VALUES + 1)
        .collect()
    ]
    if len(counts) > MAX_SLOT_VALUES:
        return df.repartition(max_files, *partition_by)
    slots = _file_slots(counts, max_files)
    n_slots = max(sum(n for _, n in slots.values()), 1)
    spark = df.sparkSession
    schema = df.select(*partition_by).schema
    table = spark.createDataFrame(
        [(*k, first, n) for k, (first, n) in slots.items()],
        schema.add("_first", T.IntegerType()).add("_slots", T.IntegerType()),
    )
    keyed = df.join(
        F.broadcast(table), [df[c].eqNullSafe(table[c]) for c in partition_by], "left"
    ).drop(*[table[c] for c in partition_by])
    # The row's content and its input partition pick the slot: the input
    # partition is stable when a task is retried, and it spreads identical
    # copies of a row that arrive in different partitions.
    bucket = F.col("_first") + F.pmod(
        F.xxhash64(*[F.col(c) for c in df.columns], F.spark_partition_id()), F.col("_slots")
    )
    return (
        keyed.withColumn("_bucket", bucket)
        .repartitionById(n_slots, F.col("_bucket").cast("int"))
        .drop("_first", "_slots", "_bucket")
    )


@contextmanager
def open_files(spark: SparkSession, most: int) -> Iterator[None]:
    """Let each task of a partitioned write keep up to ``most`` files open.

    A task with no more partition values than that writes its rows as they
    come. By default Spark sorts all rows of a task by partition value first,
    in memory, which grows with the table when the number of tasks is fixed.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(most))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def append(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    max_files: int | None = None,
) -> int:
    """Append ``df`` to ``path``; returns the number of rows written.

    The row count is observed while writing, so it costs no second pass.
    """
    obs = Observation()
    observed = cap_files(df, max_files, partition_by).observe(
        obs, F.count(F.lit(1)).alias("rows")
    )
    writer = observed.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    # With a cap, a task has the rows of one partition value.
    with open_files(df.sparkSession, 1) if partition_by and max_files else nullcontext():
        writer.parquet(path)
    return int(obs.get["rows"])


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Replace the whole content of the table at ``path`` with ``df``."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def write_new(df: DataFrame, path: str, num_files: int | None = 1, fmt: str = "parquet") -> int:
    """Write ``df`` to a folder that must not exist yet; fails if it does."""
    obs = Observation()
    out = df.coalesce(num_files) if num_files else df
    out.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").format(
        fmt
    ).save(path)
    return int(obs.get["rows"])


_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``materialize`` stores in this block when it ends.

    For jobs whose results are written by then, so that nothing reads them later.
    """
    folders: list[str] = []
    token = _passing.set(folders)
    try:
        yield
    finally:
        _passing.reset(token)
        for folder in folders:
            delete_folder(spark, folder)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once into a new Parquet folder under the session's
    checkpoint root and return the stored table.

    This cuts lineage like ``checkpoint()``, but computes the plan once (a
    checkpoint of an uncached frame computes it a second time to write it),
    and later reads get column pruning and file statistics. The table stays,
    unless it is stored within ``passing_tables``.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    if (folders := _passing.get()) is not None:
        folders.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)
