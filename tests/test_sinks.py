"""Parquet sinks and folder checks over small made-up rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from intersettle.session import checkpoint_root, fresh_folder, path_exists
from intersettle.sinks.parquet import append, materialize, passing_tables, read_slice, replace_slice, write_new
from tests.conftest import rows_of_spark

DDL = "bureau_id int, billing_cycle_id bigint, carrier int, seconds bigint"
# Made-up rows: a null carrier, a null measure and an exact repeat.
ROWS = [
    (1, 202401000, 10, 60),
    (1, 202401000, 10, 60),
    (1, 202401000, None, 5),
    (3, 202401000, 30, None),
    (1, 202402000, 11, 120),
]


def test_materialize_stores_once_and_keeps_every_row(spark):
    df = spark.createDataFrame(ROWS, DDL)
    stored = materialize(df.withColumn("twice", F.col("seconds") * 2), "sink-test")
    assert stored.inputFiles()
    root = checkpoint_root(spark).split(":", 1)[-1].lstrip("/")
    assert all(root in f and "/sink-test-" in f for f in stored.inputFiles())
    assert rows_of_spark(stored) == rows_of_spark(df.withColumn("twice", F.col("seconds") * 2))


def test_materialize_of_no_rows_keeps_the_schema(spark):
    stored = materialize(spark.createDataFrame([], DDL), "sink-empty")
    assert stored.count() == 0
    assert stored.schema.simpleString() == spark.createDataFrame([], DDL).schema.simpleString()


def test_path_exists_sees_only_written_folders(spark):
    folder = fresh_folder(spark, "exists")
    assert not path_exists(spark, folder)
    write_new(spark.createDataFrame(ROWS, DDL), folder)
    assert path_exists(spark, folder)
    assert not path_exists(spark, os.path.join(folder, "missing"))


def test_replace_slice_clears_a_slice_with_an_empty_result(spark):
    table = fresh_folder(spark, "slices")
    df = spark.createDataFrame(ROWS, DDL)
    for (bureau, cycle) in [(1, 202401000), (3, 202401000)]:
        part = {"bureau_id": bureau, "billing_cycle_id": cycle}
        mine = df.where((F.col("bureau_id") == bureau) & (F.col("billing_cycle_id") == cycle))
        replace_slice(mine, table, part)
    one = {"bureau_id": 1, "billing_cycle_id": 202401000}
    assert read_slice(spark, table, one).count() == 3
    replace_slice(df.where(F.lit(False)), table, one)
    assert read_slice(spark, table, one).count() == 0
    assert read_slice(spark, table, {"bureau_id": 3, "billing_cycle_id": 202401000}).count() == 1


def test_append_caps_files_and_counts_rows(spark):
    table = fresh_folder(spark, "append")
    df = spark.createDataFrame(ROWS * 20, DDL).repartition(8)
    assert append(df, table, ["billing_cycle_id"], max_files=3) == 100
    assert append(df, table, ["billing_cycle_id"], max_files=3) == 100
    stored = spark.read.parquet(table)
    assert stored.count() == 200
    assert len(stored.inputFiles()) <= 6


def test_file_slots_follow_row_counts():
    from intersettle.sinks.parquet import _file_slots

    # Fewer values than the cap: the cap is shared, every value gets one.
    few = _file_slots([((1,), 90), ((2,), 10), ((None,), 0)], 10)
    assert sum(n for _, n in few.values()) <= 10
    assert all(n >= 1 for _, n in few.values())
    assert few[(1,)][1] > few[(2,)][1]
    # More values than the cap: a value with a third of the rows still gets
    # about a third of the cap.
    many = [((m,), 1) for m in range(30)] + [((99,), 15)]
    slots = _file_slots(many, 9)
    assert slots[(99,)][1] >= 3
    assert sum(n for _, n in slots.values()) <= len(many) + 9
    firsts = sorted(first for first, _ in slots.values())
    assert len(set(firsts)) == len(firsts)


def test_capped_append_gives_each_task_one_value(spark):
    from intersettle.sinks.parquet import cap_files

    df = spark.createDataFrame([(1, 202300000 + m * 1000, 10, i) for m in range(12) for i in range(20)], DDL)
    tasks = cap_files(df, 24, ["billing_cycle_id"]).groupBy(F.spark_partition_id().alias("task"))
    values = tasks.agg(F.count_distinct("billing_cycle_id").alias("n")).collect()
    assert len(values) > 12 and {r.n for r in values} == {1}


def test_append_spreads_a_hot_value_of_identical_rows(spark):
    table = fresh_folder(spark, "append-hot")
    # Made-up rows: one row copied 400 times over eight partitions, plus
    # twenty other months with one row each.
    hot = spark.createDataFrame([(1, 202401000, 10, 60)] * 400, DDL).repartition(8)
    cold = spark.createDataFrame([(1, 202300000 + m * 1000, 10, 1) for m in range(20)], DDL)
    df = hot.unionByName(cold)
    assert append(df, table, ["billing_cycle_id"], max_files=8) == 420
    stored = spark.read.parquet(table)
    hot_files = [f for f in stored.inputFiles() if "billing_cycle_id=202401000" in f]
    assert len(hot_files) > 1
    assert stored.where(F.col("billing_cycle_id") == 202401000).count() == 400


def test_passing_tables_go_when_their_job_ends(spark):
    from intersettle.session import path_exists

    df = spark.createDataFrame(ROWS, DDL)
    folder = lambda stored: stored.inputFiles()[0].rsplit("/", 1)[0]
    kept = folder(materialize(df, "kept"))
    with passing_tables(spark):
        passing = folder(materialize(df, "passing"))
        assert path_exists(spark, passing)
    assert path_exists(spark, kept) and not path_exists(spark, passing)
