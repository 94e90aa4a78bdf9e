"""The month-end close against its DuckDB statements and hand-derived cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from intersettle.operators import close as ops
from intersettle.plans import close as plans
from tests.conftest import assert_same_rows, duck_views, scale_dir

REPORTS = {
    "close_day_base": plans.day_base,
    "close_hour_base": plans.hour_base,
    "close_day_bill": plans.day_bill,
    "close_day_nobill": plans.day_nobill,
    "close_hour_bill": plans.hour_bill,
    "close_hour_nobill": plans.hour_nobill,
    "close_settle_carriers": plans.settled_carriers,
    "close_balance_check": plans.balance,
}


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_unbilled_traffic_matches_single_closes(spark, sf):
    """Brute force: run the single close of every office and cycle, sum its
    billable day rows per carrier in Python, and drop the carriers that a
    statement header of that office has items for in that cycle."""
    import collections

    folder = scale_dir(sf)
    con = duck_views(folder)
    offices = {r[0] for r in con.sql("SELECT DISTINCT route_id FROM grouped_calls").fetchall()}
    cycles = {r[0] for r in con.sql("SELECT DISTINCT settle_month FROM grouped_calls").fetchall()}
    covered = set(
        con.sql(
            "SELECT DISTINCT i.bureau_id, i.billing_cycle_id, g.cust_id FROM acct_item i "
            "JOIN gen_item g ON i.gen_id = g.gen_id AND i.bureau_id = g.bureau_id"
        ).fetchall()
    )
    want = {}
    for office in sorted(offices):
        for cycle in sorted(cycles):
            sums = collections.defaultdict(lambda: [0, 0, 0, 0])
            for r in plans.day_bill(spark, folder, office, cycle).collect():
                s = sums[r.trans_co]
                s[0] += 1
                s[1] += r.counts or 0
                s[2] += r.seconds or 0
                s[3] += r.settle_min or 0
            for carrier, s in sums.items():
                if carrier is None or (office, cycle, carrier) not in covered:
                    want[(office, cycle, carrier)] = tuple(s)
    got = {
        (r.bureau_id, r.billing_cycle_id, r.trans_co): (
            r.summary_rows, r.counts or 0, r.seconds or 0, r.settle_min or 0
        )
        for r in plans.unbilled_traffic(spark, folder).collect()
    }
    assert got == want


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_statements_without_traffic_match_single_closes(spark, sf):
    """Brute force: a statement of a judged cycle is listed when the single
    close of its office and cycle has no billable row for its party."""
    import collections

    folder = scale_dir(sf)
    con = duck_views(folder)
    judged = {
        r[0]
        for r in con.sql(
            "SELECT DISTINCT g.settle_month FROM grouped_calls g JOIN "
            "(SELECT billing_cycle_id FROM billing_cycle GROUP BY 1 HAVING count(*) = 1) b "
            "ON g.settle_month = b.billing_cycle_id"
        ).fetchall()
    }
    statements = con.sql(
        "SELECT i.bureau_id, i.billing_cycle_id, g.cust_id, g.gen_id, g.ref_no, count(*) "
        "FROM acct_item i JOIN gen_item g ON i.gen_id = g.gen_id AND i.bureau_id = g.bureau_id "
        "GROUP BY i.bureau_id, i.billing_cycle_id, g.cust_id, g.gen_id, g.ref_no"
    ).fetchall()
    statements = [s for s in statements if s[1] in judged]
    billed = {
        (office, cycle): {
            r.trans_co for r in plans.day_bill(spark, folder, office, cycle).select("trans_co").collect()
        }
        for office, cycle in {(s[0], s[1]) for s in statements}
    }
    want = collections.Counter(s for s in statements if s[2] not in billed[(s[0], s[1])])
    got = collections.Counter(tuple(r) for r in plans.statements_without_traffic(spark, folder).collect())
    assert want
    assert got == want


def test_every_cycle_of_the_traffic_is_looked_up(spark):
    """A cycle counts as usable only when it is entered exactly once."""
    frame = spark.createDataFrame
    months = frame([(202601000,), (202601000,), (202602000,), (202603000,)], "settle_month int")
    cycles = frame(
        [(202601000, 20260101, 20260131), (202602000, 20260201, 20260228), (202602000, 20260201, 20260227), (202605000, 1, 2)],
        "billing_cycle_id long, cycle_begin_date int, cycle_end_date int",
    )
    assert sorted(tuple(r) for r in ops.cycle_lookup(months, cycles).collect()) == [
        (202601000, 1, True, 20260101, 20260131),
        (202602000, 2, False, None, None),
        (202603000, 0, False, None, None),
    ]
    folder = scale_dir("odd")
    sql = """
        WITH months AS (SELECT settle_month FROM grouped_calls UNION SELECT settle_month FROM call_detail)
        SELECT settle_month, count(billing_cycle_id), count(billing_cycle_id) = 1,
               CASE WHEN count(billing_cycle_id) = 1 THEN min(cycle_begin_date) END,
               CASE WHEN count(billing_cycle_id) = 1 THEN min(cycle_end_date) END
        FROM months LEFT JOIN billing_cycle ON settle_month = billing_cycle_id GROUP BY 1
    """
    assert_same_rows(plans.cycle_check(spark, folder), duck_views(folder), sql)


def test_rerun_report_equals_one_clean_run(spark):
    folder = scale_dir("odd")
    clean = {r["output"]: (r["row_count"], r["seconds"]) for r in plans.monthly_close(spark, folder).collect()}
    assert clean.pop("run_log") == (1, None) and clean["day_bill"][0] > 0
    for interrupted, finished in ((True, 1), (False, 2)):
        rows = plans.rerun(spark, folder, interrupt_first=interrupted).collect()
        assert {r["output"]: (r["row_count"], r["seconds"]) for r in rows} == clean
        assert {r["log_rows"] for r in rows} == {finished}
