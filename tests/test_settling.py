"""Trunk load, traffic spikes, readiness of cycles and the calls behind disputes."""

from __future__ import annotations

import collections

import pytest

from intersettle.operators.traffic import distinct_calls
from intersettle.operators.trunks import peak_load
from intersettle.plans import analysis, close, reference_sql, settling
from tests.conftest import assert_same_rows, duck_views, scale_dir

REPORTS = {
    "trunk_peak_load": settling.trunk_peak_load,
    "traffic_spikes": settling.traffic_spikes,
    "peer_amount_compare": settling.peer_amount_compare,
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_result_matches_sql(spark, name, sf):
    folder = scale_dir(sf)
    assert_same_rows(REPORTS[name](spark, folder), duck_views(folder), reference_sql(name))


def test_peak_ends_before_the_next_call_begins(spark):
    # Made-up calls of one trunk: two in a row, one over midnight, an SMS, a repeated row, one without a real time.
    rows = [
        ("20260301100000", 60, 1), ("20260301100100", 60, 1), ("20260301235959", 2, 1), ("20260301100030", 5, 74),
        ("20260301235959", 2, 1), ("20260301250000", 9, 1), ("20260302000000", 1, 1), ("20260303000000", 0, 1),
    ]
    calls = spark.createDataFrame(rows, "orig_start_time string, duration int, service_type int")
    got = peak_load(calls.selectExpr("*", "5 as intrunk_carrier_id", "6 as outtrunk_carrier_id")).collect()
    found = sorted((r["carrier_id"], r["side"], r["day"].day, r["peak_calls"], f"{r['peak_from']:%H%M%S}") for r in got)
    assert found == [(5, "in", 1, 1, "100000"), (5, "in", 2, 2, "000000"), (6, "out", 1, 1, "100000"), (6, "out", 2, 2, "000000")]


def test_rows_that_differ_by_the_place_of_a_null_are_distinct(spark):
    rows = [(None, 1), (1, None), (1, None), (None, None), (1, 1)]
    assert distinct_calls(spark.createDataFrame(rows, "a int, b int"), "a").count() == 4


def test_blockers_match_the_reports_they_come_from(spark):
    folder = scale_dir("odd")
    con = duck_views(folder)
    minutes = collections.Counter()
    for r in close.all_bureaus(spark, folder).where("class = 'bill'").collect():
        minutes[(r["trans_co"], r["billing_cycle_id"])] += r["bill_minute"] or 0
    disputes = {
        (r["carrier"], r["billing_cycle_id"])
        for r in analysis.peer_disputes(spark, folder).collect()
        if r["our_minutes"] is not None and r["peer_minutes"] is not None
    }
    late = {(r["trans_co"], r["billing_cycle_id"]) for r in close.adjustments(spark, folder).collect()}
    billed = set(con.sql("SELECT cust_id, billing_cycle_id FROM acct_item JOIN gen_item USING (gen_id, bureau_id)").fetchall())
    known = {r[0] for r in con.sql("SELECT cust_id FROM settle_party").fetchall()}
    want = {}
    for key, total in minutes.items():
        reasons = {"disputed": key in disputes, "late_traffic": key in late, "unbilled": key not in billed, "unknown_party": key[0] not in known}
        blockers = [name for name, holds in reasons.items() if holds]
        want[key] = (total, blockers, not blockers)
    got = {(r["trans_co"], r["billing_cycle_id"]): (r["minutes"] or 0, r["blockers"], r["ready"]) for r in settling.settlement_readiness(spark, folder).collect()}
    assert got == want and len({tuple(v[1]) for v in want.values()}) > 1


def test_dispute_files_hold_the_disputed_minutes_and_no_full_number(spark):
    folder = scale_dir("odd")
    seconds = collections.Counter()
    for r in settling.dispute_call_files(spark, folder).collect():
        seconds[(r["carrier"], r["billing_cycle_id"])] += r["duration"]
        for number in (r["caller_num"], r["callee_num"]):
            assert number is None or set(number[-4:]) <= {"*"}
    disputes = analysis.peer_disputes(spark, folder).where("our_minutes is not null and peer_minutes is not null").collect()
    assert disputes and {(r["carrier"], r["billing_cycle_id"]): round(r["our_minutes"] * 60) for r in disputes} == dict(seconds)
