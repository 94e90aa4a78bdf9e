"""Loads that stop halfway, redelivered files, renewed summaries and late calls."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from intersettle.operators.calls import project_calls
from intersettle.plans import close, presum, repairs
from intersettle.session import fresh_folder
from intersettle.sources.tables import CALL_DETAIL, SWITCH_LINES, read_table
from tests.conftest import  rows_of_spark, scale_dir

REPORTS = {
    "repair_call_store": repairs.repair_call_store,
    "presum_calls": presum.presum_calls,
    "close_adjustments": close.adjustments,
}


class Stopped(Exception):
    """Stands for a run that ends before its last step."""


def stop(*args, **kwargs):
    raise Stopped


def test_a_stopped_repair_changes_nothing_and_a_second_one_neither(spark, monkeypatch):
    root = scale_dir("odd")
    store, quarantine = fresh_folder(spark, "store"), fresh_folder(spark, "quarantine")
    lines = read_table(spark, root, SWITCH_LINES)
    repairs.import_calls(spark, read_table(spark, root, CALL_DETAIL), store)
    before = rows_of_spark(repairs.read_calls(spark, store))
    with monkeypatch.context() as patch:
        patch.setattr(repairs, "finish_loads", stop)
        with pytest.raises(Stopped):
            repairs.repair_store(spark, lines, store, quarantine)
    assert rows_of_spark(repairs.read_calls(spark, store)) == before

    report = {r["file_id"]: r for r in repairs.repair_store(spark, lines, store, quarantine).collect()}
    once = rows_of_spark(repairs.read_calls(spark, store))
    changed = sum(r["rows_added"] - r["rows_removed"] for r in report.values())
    assert report and sum(once.values()) == sum(before.values()) + changed
    again = repairs.repair_store(spark, lines, store, quarantine).collect()
    assert rows_of_spark(repairs.read_calls(spark, store)) == once
    assert all(r["rows_added"] == r["rows_removed"] == report[r["file_id"]]["rows_added"] for r in again)


def test_only_changed_months_are_summed_again(spark, monkeypatch):
    calls = project_calls(read_table(spark, scale_dir("sf0.001"), CALL_DETAIL))
    months = sorted(r[0] for r in calls.select("settle_month").distinct().collect())
    table = fresh_folder(spark, "presummed")
    assert presum.renew_presummed(spark, calls, table) == months
    assert presum.renew_presummed(spark, calls, table) == []

    def files():
        rows = spark.read.parquet(table).select("settle_month", "_metadata.file_path").distinct().collect()
        return {m: {r["file_path"] for r in rows if r["settle_month"] == m} for m in months}

    before = files()
    # One month loses a few calls and another one all of them.
    fewer = calls.where(~((F.col("settle_month") == months[0]) & (F.col("duration") % 5 == 0)))
    fewer = fewer.where(F.col("settle_month") != months[1])
    with monkeypatch.context() as patch:
        patch.setattr(presum, "replace_slice", stop)
        with pytest.raises(Stopped):
            presum.renew_presummed(spark, fewer, table)
    assert presum.renew_presummed(spark, fewer, table) == months[:2]
    after = files()
    assert all(after[m] == before[m] for m in months[2:])
    assert not after[months[1]] and after[months[0]].isdisjoint(before[months[0]])
    assert rows_of_spark(presum.read_presummed(spark, table)) == rows_of_spark(presum.presum(fewer))
