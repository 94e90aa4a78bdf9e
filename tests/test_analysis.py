"""Call-store, destination, peer and term reports."""

from __future__ import annotations

import collections
import math

import pytest
from pyspark.sql import functions as F
from intersettle.operators import graph as graph_ops
from intersettle.plans import analysis
from intersettle.sources.tables import CALL_DETAIL, read_table
from tests.conftest import duck_views, scale_dir

REPORTS = {
    "carrier_monthly_traffic": analysis.carrier_monthly_traffic,
    "top_carriers_by_minutes": analysis.top_carriers_by_minutes,
    "late_calls": analysis.late_calls,
    "hourly_load_profile": analysis.hourly_load_profile,
    "unknown_carriers": analysis.unknown_carriers,
    "duplicate_calls": analysis.duplicate_calls,
    "grouped_calls_dedup": analysis.grouped_calls_dedup,
    "call_store_quality": analysis.call_store_quality,
    "destination_at_call_time": analysis.destination_at_call_time,
    "destination_traffic": analysis.destination_traffic,
    "enrich_calls": analysis.enrich_calls,
    "dest_code_overlaps": analysis.dest_code_overlaps,
    "peer_account_clean": analysis.peer_account_clean,
    "peer_account_compare": analysis.peer_account_compare,
    "peer_disputes": analysis.peer_disputes,
    "sql_over_views": analysis.sql_over_views,
    "sink_parquet_append": analysis.sink_parquet_append,
    "sink_text": analysis.sink_text,
    "top_terms": analysis.top_terms,
}


def test_approx_distinct_callers_within_tolerance(spark):
    folder = scale_dir("sf0.01")
    got = {(r.trans_co, r.settle_month): r.approx_callers for r in analysis.approx_distinct_callers(spark, folder).collect()}
    exact = {
        (r.trans_co, r.settle_month): r.n
        for r in duck_views(folder).sql(
            "SELECT trans_co, settle_month, count(DISTINCT caller_num) AS n FROM call_detail "
            "WHERE trans_co IS NOT NULL GROUP BY ALL"
        ).fetchall()
        for r in [collections.namedtuple("R", "trans_co settle_month n")(*r)]
    }
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= max(0.2 * n, 5), (key, got[key], n)


def test_approx_quantiles_are_observed_values_near_exact_ranks(spark):
    folder = scale_dir("sf0.01")
    rows = analysis.approx_duration_quantiles(spark, folder).collect()
    con = duck_views(folder)
    for r in rows:
        values = sorted(
            v for (v,) in con.sql(
                f"SELECT duration FROM call_detail WHERE service_type = {r.service_type} AND duration IS NOT NULL"
            ).fetchall()
        )
        assert r.n == len(values)
        assert r.p50 <= r.p90 <= r.p99
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * r.n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, got
            assert min(abs(rank - target) for rank in ranks) <= 0.01 * r.n + 1


def test_audit_sample_is_reproducible_and_near_one_percent(spark):
    folder = scale_dir("sf0.01")
    first = analysis.audit_sample_calls(spark, folder).collect()
    second = analysis.audit_sample_calls(spark, folder).collect()
    assert collections.Counter(first) == collections.Counter(second)
    calls = read_table(spark, folder, CALL_DETAIL)
    per_month = {r.settle_month: r["count"] for r in calls.groupBy("settle_month").count().collect()}
    sampled = collections.Counter(r.settle_month for r in first)
    for month, n in per_month.items():
        f = 0.01
        assert abs(sampled[month] - f * n) <= 4 * math.sqrt(f * n * (1 - f)) + 5
    stored = collections.Counter(calls.collect())
    assert all(stored[row] >= count for row, count in collections.Counter(first).items())


def _components_by_union_find(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        for n in (a, b):
            parent.setdefault(n, n)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for n in parent:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_transit_components_match_union_find(spark, sf):
    folder = scale_dir(sf)
    got = {r.carrier_id: (r.component_id, r.component_size) for r in analysis.carrier_transit_components(spark, folder).collect()}
    pairs = duck_views(folder).sql(
        "SELECT DISTINCT intrunk_carrier_id, outtrunk_carrier_id FROM call_detail"
    ).fetchall()
    assert got == _components_by_union_find(pairs)


def test_components_of_a_chain_and_a_self_loop(spark):
    # Made-up links: 5-3-9 form a chain, 7 only calls itself.
    calls = spark.createDataFrame(
        [(5, 3), (3, 9), (7, 7), (9, 3)], "intrunk_carrier_id int, outtrunk_carrier_id int"
    )
    got = {r.carrier_id: (r.component_id, r.component_size) for r in graph_ops.transit_components(calls).collect()}
    assert got == {3: (3, 3), 5: (3, 3), 9: (3, 3), 7: (7, 1)}


def test_forecast_matches_a_least_squares_fit(spark):
    import numpy as np

    from intersettle.operators.forecast import forecast_next_cycle, minutes_from_calls

    calls = read_table(spark, scale_dir("sf0.01"), CALL_DETAIL)
    minutes = minutes_from_calls(calls)
    got = {r.trans_co: r for r in forecast_next_cycle(minutes).collect()}
    series = collections.defaultdict(list)
    for r in minutes.collect():
        month = r.settle_month // 1000
        series[r.trans_co].append((month // 100 * 12 + month % 100 - 1, r.minutes))
    assert set(got) == set(series)
    for carrier, points in series.items():
        points.sort()
        xs, ys = np.array([p[0] for p in points], float), np.array([p[1] for p in points], float)
        if len(points) >= 2 and len(set(xs)) > 1:
            slope, intercept = np.polyfit(xs, ys, 1)
            want = max(intercept + slope * (xs.max() + 1), 0.0)
        else:
            want = max(ys[-1], 0.0)
        assert got[carrier].forecast_minutes == pytest.approx(want, rel=1e-6, abs=1e-6)
        assert got[carrier].history_cycles == len(points)


def test_clusters_separate_day_and_night_carriers(spark):
    from intersettle.operators.patterns import carrier_profiles, cluster_carriers

    # Made-up calls: carriers 1-5 call in office hours, 6-10 at night, 11 is mixed.
    rows = []
    for carrier in range(1, 11):
        hours = range(9, 17) if carrier <= 5 else range(0, 6)
        rows += [(carrier, h, 1) for h in hours for _ in range(5)]
    rows += [(11, h, 74) for h in range(24) for _ in range(3)] + [(12, 10, 1)]
    calls = spark.createDataFrame(rows, "trans_co int, start_hh int, service_type int")
    result = {r.trans_co: r for r in cluster_carriers(carrier_profiles(calls), k=3).collect()}
    assert len(result) == 12
    day = {result[c].cluster for c in range(1, 6)}
    night = {result[c].cluster for c in range(6, 11)}
    assert len(day) == 1 and len(night) == 1 and day != night
    assert all(r.distance >= 0 for r in result.values())
    # One call says too little to be unusual.
    assert result[12].cluster in day and result[12].unusual is False
