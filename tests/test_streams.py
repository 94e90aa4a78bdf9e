"""Streaming jobs: final results, and restarts that neither lose nor repeat rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from intersettle.plans import reference_sql, streams
from intersettle.session import fresh_folder
from intersettle.sources.tables import CALL_DETAIL, read_table
from intersettle.streaming import jobs
from tests.conftest import assert_same_rows, duck_views, rows_of_spark, scale_dir

REPORTS = {
    "stream_dedup_calls": streams.dedup_calls,
    "stream_carrier_running_totals": streams.carrier_running_totals,
    "stream_hourly_traffic": streams.hourly_traffic,
    "stream_ingest_switch_lines": streams.ingest_switch_lines,
    "stream_switch_silences": streams.switch_silences,
}


def _landing_in_parts(spark, table, parts: int) -> tuple[str, list[str]]:
    """Split a stored table into ``parts`` Parquet files that arrive one by one."""
    staged = fresh_folder(spark, "parts")
    table.withColumn("_part", F.pmod(F.xxhash64(*table.columns), F.lit(parts))).write.partitionBy(
        "_part"
    ).parquet(staged)
    return staged, [f"{staged}/_part={i}" for i in range(parts)]


def _arrive(spark, part_path: str, landing: str, n: int) -> None:
    spark.read.parquet(part_path).coalesce(1).write.mode("overwrite").parquet(f"{landing}/arrival={n}")


def test_running_totals_survive_a_restart(spark):
    calls = read_table(spark, scale_dir("sf0.01"), CALL_DETAIL)
    _, parts = _landing_in_parts(spark, calls, 3)
    landing = fresh_folder(spark, "landing")
    output, checkpoint = fresh_folder(spark, "totals"), fresh_folder(spark, "ckpt")
    schema = calls.schema
    for n, part in enumerate(parts):
        _arrive(spark, part, landing, n)
        stream = spark.readStream.schema(schema).parquet(f"{landing}/*")
        jobs.start_running_totals(jobs.carrier_totals_stream(stream), output, checkpoint)
    got = jobs.latest_totals(spark, output, ["trans_co", "settle_month"]).select(
        "trans_co", "settle_month", "row_count", "calls", "seconds"
    )
    folder = scale_dir("sf0.01")
    assert_same_rows(got, duck_views(folder), reference_sql("stream_carrier_running_totals"))


def test_dedup_state_survives_a_restart(spark):
    calls = read_table(spark, scale_dir("sf0.01"), CALL_DETAIL)
    # Every call arrives twice, in different files and runs.
    twice = calls.unionByName(calls)
    _, parts = _landing_in_parts(spark, twice.withColumn("_copy", F.monotonically_increasing_id() % 2), 2)
    landing = fresh_folder(spark, "landing")
    output, checkpoint = fresh_folder(spark, "dedup"), fresh_folder(spark, "ckpt")
    for n, part in enumerate(parts):
        _arrive(spark, part, landing, n)
        stream = spark.readStream.schema(calls.schema).parquet(f"{landing}/*").select(*calls.columns)
        jobs.start_dedup(stream, output, checkpoint)
    got = spark.read.parquet(output).select(*jobs.CALL_COLUMNS)
    assert got.count() == calls.distinct().count()
    assert rows_of_spark(got) == rows_of_spark(calls.distinct())


def _calls_at(spark, *times: str):
    return spark.createDataFrame([(7, t) for t in times], "switch_id int, orig_start_time string")


def test_late_calls_correct_silences_of_a_running_watch(spark):
    from intersettle.streaming.silences import current_silences, start_silences

    landing, output, checkpoint = (fresh_folder(spark, p) for p in ("landing", "silences", "ckpt"))

    def reported() -> list[tuple[str, str]]:
        rows = current_silences(spark, output).orderBy("silent_from").collect()
        return [(f"{r['silent_from']:%d %H}", f"{r['silent_until']:%d %H}") for r in rows]

    def stream():
        schema = "switch_id int, orig_start_time string"
        return spark.readStream.schema(schema).parquet(landing)

    _calls_at(spark, "20260301000000", "20260302000000", "20260302060000", "20260230000000", "x").write.parquet(landing)
    query = start_silences(stream(), output, checkpoint, hours=6, every="200 milliseconds")
    try:
        query.processAllAvailable()
        assert reported() == [("01 00", "02 00")]
        # A late call splits the silence while the query runs.
        _calls_at(spark, "20260301120000").write.mode("append").parquet(landing)
        query.processAllAvailable()
        assert reported() == [("01 00", "01 12"), ("01 12", "02 00")]
    finally:
        query.stop()
    # After a restart one half disappears, repeats change nothing, and a new silence is found.
    late = ["20260301060000", "20260301110000", "20260301120000", "20260303000001"]
    _calls_at(spark, *late).write.mode("append").parquet(landing)
    start_silences(stream(), output, checkpoint, hours=6)
    assert reported() == [("01 12", "02 00"), ("02 06", "03 00")]


def test_call_times_do_not_depend_on_the_time_zone(spark):
    times = ["20260329023000", "20260329033000", "20260329023060", "2026032902300", None]
    zone = spark.conf.get("spark.sql.session.timeZone")
    # In this zone, 2:30 does not exist on that day.
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        found = [f"{r['call_time']:%H:%M}" for r in jobs.call_time(_calls_at(spark, *times)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(found) == ["02:30", "03:30"]
