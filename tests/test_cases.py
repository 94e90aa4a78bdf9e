"""Small hand-derived cases: classification by office, rounding, statements, load checks.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from intersettle.operators import close as close_ops
from intersettle.operators import detail as detail_ops
from intersettle.operators import statement as st_ops
from intersettle.operators import terms as term_ops
from intersettle.operators.calls import settlement_carriers
from intersettle.operators.parties import party_flags

PARTY_DDL = "cust_id bigint, cust_code string, cust_location int, cust_name string"
GROUPED_DDL = (
    "call_year int, call_month int, call_day int, call_hour int, caller_country_id int, "
    "caller_province_id int, caller_zone int, caller_carrier_id int, caller_type string, "
    "callee_type string, callee_carrier_id int, callee_zone int, callee_province_id int, "
    "callee_country_id int, service_type int, dir int, route_type string, switch_id int, "
    "intrunk_carrier_id int, outtrunk_carrier_id int, route_id bigint, destination_id bigint, "
    "settle_month int, counts bigint, seconds bigint, pre_fee bigint, fee bigint"
)
CYCLE = 202401000

# Parties: 10 ordinary at 1; 11 group at 1; 30 ordinary at 3; 31 group at 3;
# 60 ordinary at 6; 649 and 1000 ordinary at 1; 99 is unknown.
PARTIES = [
    (10, "EXT10", 1, "ten"),
    (11, "PRO11", 1, "eleven"),
    (30, "EXT30", 3, "thirty"),
    (31, "PRO31", 3, "thirty-one"),
    (60, "EXT60", 6, "sixty"),
    (649, "EXT649", 1, "intl"),
    (1000, "EXT1000", 1, "switch"),
]

# (trans_co, service_type, route) -> (close office 1, close office 3, detail rules)
# Each outcome is None (dropped or out of scope) or (class, day route, hour route).
CASES = [
    ((10, 1, 3), ("bill", 1, 1), None, [("bill", 1)]),
    ((10, 74, 3), ("nobill", 3, 1), None, [("nobill", 3)]),
    ((11, 1, 1), ("nobill", 1, 1), None, [("nobill", 1)]),
    ((11, 75, 3), ("nobill", 3, 3), None, [("nobill", 3), ("nobill", 3)]),
    ((30, 1, 1), None, ("bill", 3, 3), []),
    ((30, 74, 1), None, ("nobill", 1, 3), []),
    ((31, 1, 1), None, ("nobill", 1, 1), []),
    ((60, 1, 1), ("bill", 1, 1), None, []),
    ((649, 1, 1), ("nobill", 1, 1), None, [("nobill", 1)]),
    ((1000, 1, 1), ("bill", 1, 1), None, [("bill", 1)]),
    ((1000, 1, 3), ("nobill", 3, 3), None, [("nobill", 3)]),
    ((99, 1, 1), ("bill", 1, 1), None, [("bill", 1)]),
    ((99, 74, 1), ("nobill", 1, 1), None, []),
    ((10, 1, 6), None, None, [("bill", 1)]),
]


def _grouped_rows(spark):
    rows = []
    for day, ((tc, st, route), *_rest) in enumerate(CASES, start=1):
        rows.append(
            (2024, 1, day, 10, 0, 0, 0, 0, "0", "0", 0, 0, 0, 0, st, 1, "0", 900, tc, 5, route, 7, CYCLE, 1, 30, 1, 1)
        )
    return spark.createDataFrame(rows, GROUPED_DDL)


def _cycles(spark, rows=((CYCLE, 20240101, 20240131),)):
    return spark.createDataFrame(list(rows), "billing_cycle_id bigint, cycle_begin_date int, cycle_end_date int")


def _by_day(df):
    return {r.call_day: r.route_id for r in df.collect()}


@pytest.mark.parametrize("bureau, column", [(1, 1), (3, 2)])
def test_close_classification_table(spark, bureau, column):
    grouped, parties = _grouped_rows(spark), spark.createDataFrame(PARTIES, PARTY_DDL)
    out = close_ops.close_outputs(grouped, parties, _cycles(spark), bureau, CYCLE)
    day_bill, day_nobill = _by_day(out["day_bill"]), _by_day(out["day_nobill"])
    hour_bill, hour_nobill = _by_day(out["hour_bill"]), _by_day(out["hour_nobill"])
    for day, case in enumerate(CASES, start=1):
        expected = case[column]
        if expected is None:
            assert day not in day_bill and day not in day_nobill, case
            assert day not in hour_bill and day not in hour_nobill, case
            continue
        cls, day_route, hour_route = expected
        days, hours = (day_bill, hour_bill) if cls == "bill" else (day_nobill, hour_nobill)
        assert days.get(day) == day_route, case
        assert hours.get(day) == hour_route, case
    assert out["day_nobill"].count() == len(day_nobill)


def _detail_calls(spark):
    rows = []
    for day, ((tc, st, route), *_rest) in enumerate(CASES, start=1):
        rows.append((f"{day:02d}-01-2024", 10, tc, st, 1, "0", 900, 5, tc, route, 202401000, 1, 30, 1, 1, 7))
    ddl = (
        "start_date string, start_hh int, trans_co int, service_type int, direction int, "
        "route_type string, switch_id int, outtrunk_carrier_id int, intrunk_carrier_id int, "
        "route_id int, settle_month int, calls int, duration int, pre_fee int, fee int, s_destination_id int"
    )
    df = spark.createDataFrame(rows, ddl)
    for c in close_ops.PARTY_COLUMNS:
        df = df.withColumn(c, F.lit(0))
    return df


def test_detail_classification_table(spark):
    calls, flags = _detail_calls(spark), party_flags(spark.createDataFrame(PARTIES, PARTY_DDL))
    bill = detail_ops.detail_bill(calls, flags, hourly=False).collect()
    nobill = detail_ops.detail_nobill(calls, flags, hourly=False).collect()
    got = {}
    for cls, rows in (("bill", bill), ("nobill", nobill)):
        for r in rows:
            got.setdefault(int(r.call_day), []).append((cls, r.route_id))
    for day, case in enumerate(CASES, start=1):
        assert sorted(got.get(day, [])) == sorted(case[3]), case
    assert all(r.bill_minute == 0.5 for r in nobill)
    assert all(r.bill_minute == 1 for r in bill)


def test_settled_carrier_rules(spark):
    calls = spark.createDataFrame(
        [(d, 7, 8) for d in (1, 2, 3, 4, 9)], "direction int, intrunk_carrier_id int, outtrunk_carrier_id int"
    )
    got = {r.direction: (r.close_trans_co, r.detail_trans_co) for r in settlement_carriers(calls).collect()}
    assert got == {1: (7, 7), 2: (8, 8), 3: (8, 8), 4: (7, 7), 9: (7, -1)}


def test_minutes_round_per_group(spark):
    grouped = _grouped_rows(spark).limit(1).drop("call_hour", "seconds")
    twice = grouped.withColumn("call_hour", F.lit(1)).withColumn("seconds", F.lit(20).cast("bigint")).unionByName(
        grouped.withColumn("call_hour", F.lit(2)).withColumn("seconds", F.lit(30).cast("bigint"))
    )
    day = close_ops.close_day_base(twice, _cycles(spark), 1, CYCLE).collect()
    hour = close_ops.close_hour_base(twice, _cycles(spark), 1, CYCLE).collect()
    assert [r.bill_minute for r in day] == [1]
    assert sorted(r.bill_minute for r in hour) == [1, 1]


def test_billable_routes_are_rewritten_without_regrouping(spark):
    route_3 = _grouped_rows(spark).where("call_day = 1")  # carrier 10, route 3: billable
    route_1 = route_3.withColumn("route_id", F.lit(1).cast("bigint"))
    parties = spark.createDataFrame(PARTIES, PARTY_DDL)
    out = close_ops.close_outputs(route_3.unionByName(route_1), parties, _cycles(spark), 1, CYCLE)
    bill = out["day_bill"].collect()
    assert len(bill) == 2 and [r.route_id for r in bill] == [1, 1]
    assert sum(r.seconds for r in bill) == 60


def test_cycle_entered_twice_gives_no_summary(spark):
    grouped = _grouped_rows(spark)
    cycles = _cycles(spark, [(CYCLE, 20240101, 20240130), (CYCLE, 20240101, 20240131)])
    assert close_ops.close_day_base(grouped, cycles, 1, CYCLE).count() == 0


def test_empty_billable_table_logs_zero_rows_and_null_sums(spark):
    from intersettle.plans.close import run_log_row

    empty = spark.createDataFrame([], ", ".join(f"{c} {close_ops.SUMMARY_TYPES[c]}" for c in close_ops.DAY_COLUMNS))
    now = dt.datetime(2024, 2, 1)
    row = run_log_row(close_ops.run_totals(empty), 1, CYCLE, 99, now, now).collect()[0]
    assert (row.record_number, row.success_flag, row.sum_callnum, row.sum_duration, row.sum_fee) == (0, 1, None, None, None)
    failed = run_log_row(None, 1, CYCLE, 99, now, now, "x" * 300).collect()[0]
    assert failed.success_flag == 0 and len(failed.failed_reason) == 100 and failed.record_number == 0


LEDGER_DDL = {
    "amounts": "account_item_id bigint, amount decimal(18,4), currency string",
    "items": "acct_item_id bigint, gen_id bigint, acct_item_type_id int, billing_cycle_id bigint, bureau_id int, comments string",
    "item_types": "acct_item_type_id int, account_type_id int, name string, pay_flag string",
    "headers": "gen_id bigint, ref_no string, cust_id bigint, bureau_id int, start_date int, end_date int, acct_date int",
    "account_types": "account_type_id int, acct_type string",
}


def _ledger(spark, amounts, items, item_types, account_types):
    return (
        spark.createDataFrame(amounts, LEDGER_DDL["amounts"]),
        spark.createDataFrame(items, LEDGER_DDL["items"]),
        spark.createDataFrame(item_types, LEDGER_DDL["item_types"]),
        spark.createDataFrame([(1, "R1  ", 10, 1, 20240101, 20240131, 20240205)], LEDGER_DDL["headers"]),
        spark.createDataFrame(PARTIES, PARTY_DDL),
        _cycles(spark),
        spark.createDataFrame(account_types, LEDGER_DDL["account_types"]),
    )


def test_gold_francs_become_one_sdr_line(spark):
    d = decimal.Decimal
    ledger = _ledger(
        spark,
        [(1, d("100"), "GF"), (2, d("206.1"), "GF")],
        [(1, 1, 5, CYCLE, 1, None), (2, 1, 5, CYCLE, 1, None)],
        [(5, 59, "calls", "C")],
        [(48, "TELX")],
    )
    amounts, items, types, headers, parties, cycles, account_types = ledger
    sdr = st_ops.sdr_lines(amounts, items, types, headers, parties).collect()
    assert len(sdr) == 1 and sdr[0].amount == d("100.000000000") and sdr[0].ref_no == "R1"
    # Type 59 maps to 47, which is missing: no detail line, yet counted in SDR.
    assert st_ops.detail_lines(amounts, items, types, headers, parties, cycles, account_types).count() == 0


def test_sort_rank_of_lines(spark):
    d = decimal.Decimal
    amounts, items, types, headers, parties, cycles, account_types = _ledger(
        spark,
        [(1, d("1"), "USD"), (2, d("1"), "USD")],
        [(1, 1, 5, CYCLE, 1, None), (2, 1, 6, CYCLE, 1, "TELEPHONE")],
        [(5, 47, "ordinary", "C"), (6, 48, "调整", "D")],
        [(47, None), (48, "TELX")],
    )
    lines = st_ops.detail_lines(amounts, items, types, headers, parties, cycles, account_types)
    got = {r.acct_item_type_id: (r.acct_name, r.sort_id) for r in lines.collect()}
    assert got == {5: (None, 6), 6: ("TELEPHONE", 1)}


@pytest.mark.parametrize(
    "lines, added",
    [
        ([("USD", "D"), ("EUR", "C")], {("USD", "C"), ("EUR", "D")}),
        ([("EUR", "C"), ("JPY", "D")], set()),
        ([(None, "C")], set()),
    ],
)
def test_mirror_lines(spark, lines, added):
    rows = [
        (1, 1, "R1", "x", 5, "n", 1, 2, decimal.Decimal(1), cur, flag, 1, 2, 4, "a", 3)
        for cur, flag in lines
    ]
    ddl = ", ".join(f"{c} {st_ops.LINE_TYPES[c]}" for c in st_ops.LINE_COLUMNS)
    base = spark.createDataFrame(rows, ddl)
    mirrors = st_ops.mirror_lines(base)
    assert {(r.currency, r.pay_flag) for r in mirrors.collect()} == added
    assert all(r.amount is None for r in mirrors.collect())
    # Applying the rule again to the completed ledger adds nothing.
    assert st_ops.mirror_lines(base.unionByName(mirrors)).count() == 0


def test_top_terms_counts_documents_once(spark):
    docs = spark.createDataFrame([("a a b",), ("A",), (None,)], "text string")
    rows = term_ops.top_terms(docs, k=1).collect()
    assert [(r.rank, r.term, r.doc_count, r.other_doc_count) for r in rows] == [(1, "a", 2, 1)]


def test_quality_quarantine_keeps_a_repeated_row_once(spark):
    import os

    from intersettle.operators import traffic as traffic_ops
    from intersettle.sources.tables import CALL_DETAIL, DEST_CODE, SETTLE_PARTY, read_table

    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    stored = read_table(spark, root, CALL_DETAIL)
    # One stored row copied five times, and a made-up variant of it with a
    # negative duration and an hour of 30.
    row = stored.orderBy(*stored.columns).limit(1).collect()[0].asDict()
    broken = {**row, "duration": -5, "start_hh": 30}
    calls = spark.createDataFrame([row] * 5 + [broken], stored.schema)
    failures = traffic_ops.quality_failures(
        calls, read_table(spark, root, SETTLE_PARTY), read_table(spark, root, DEST_CODE)
    )
    repeated = failures.where(F.col("check") == "repeated_row").collect()
    assert [r.occurrences for r in repeated] == [4]
    counts = {r.check: r.failing_rows for r in traffic_ops.quality_counts(failures).collect()}
    assert counts["repeated_row"] == 4
    assert counts["negative_duration"] == 1 + 5 * int((row["duration"] or 0) < 0)
    assert counts["bad_hour"] >= 1
    assert sum(counts.values()) == failures.agg(F.sum("occurrences")).first()[0]


def test_quality_groups_only_repeated_rows_by_all_columns(spark, monkeypatch):
    from intersettle.operators import traffic as traffic_ops

    # Made-up calls: one row three times and twenty different ones.
    row = ("01-02-2024", 5, 60, 1, 7, 9, 202402000)
    calls = spark.createDataFrame(
        [row] * 3 + [(*row[:2], -i, *row[3:]) for i in range(1, 21)],
        "start_date string, start_hh int, duration int, direction int, trans_co int, s_destination_id int, settle_month int",
    )
    grouped, row_copies = [], traffic_ops.row_copies
    monkeypatch.setattr(traffic_ops, "row_copies", lambda df: grouped.append(df.count()) or row_copies(df))
    failures = traffic_ops.quality_failures(
        calls, spark.createDataFrame([(7,)], "cust_id int"), spark.createDataFrame([(9,)], "destination_id int")
    )
    assert grouped == [3]
    counts = {r.check: r.failing_rows for r in traffic_ops.quality_counts(failures).collect() if r.failing_rows}
    assert counts == {"negative_duration": 20, "repeated_row": 2}
