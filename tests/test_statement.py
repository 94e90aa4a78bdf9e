"""Account statements against their DuckDB statements and hand-derived cases."""

from __future__ import annotations

import decimal

import pytest

from intersettle.operators import statement as ops
from intersettle.plans import statement as plans
from tests.conftest import  rows_of_spark, scale_dir

REPORTS = {
    "statement_detail_lines": plans.detail_lines,
    "sdr_subtotals": plans.sdr_subtotals,
    "mirror_missing_side": plans.mirror_missing_side,
    "all_statements": plans.all_statements,
    "account_statement": plans.account_statement,
    "statement_currency_totals": plans.currency_totals,
    "carrier_net_position": plans.net_position,
    "statement_orphans": plans.statement_orphans,
}


def test_large_statements_are_mirrored_in_parts(spark):
    lines = plans.Ledger.load(spark, scale_dir("odd")).base().drop("line_type")
    whole = rows_of_spark(ops.mirror_lines(lines))
    assert whole and rows_of_spark(ops.mirror_lines(lines, lines_per_task=2)) == whole


def test_one_statement_reads_only_its_part_of_the_ledger(spark):
    ledger = plans.Ledger.load(spark, scale_dir("sf0.01"))
    one = ledger.for_statement(plans.first_statement(ledger), 1)
    plan = one.detail()._jdf.queryExecution().explainString(
        spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "GreaterThanOrEqual(account_item_id," in plan and "EqualTo(bureau_id,1)" in plan
    assert one.items.count() < ledger.items.count()


def test_an_amount_is_no_orphan_if_one_of_its_items_makes_a_line(spark):
    # Made-up ledger: item 1 is stored twice, once with an unknown header; item 2 has no header at all.
    frame = spark.createDataFrame
    amounts = frame([(1, "5.0", "USD"), (2, "6.0", "USD"), (3, "7.0", "USD")], "account_item_id long, amount string, currency string")
    items = frame(
        [(1, 99, 10, 202604000, 1), (1, 50, 10, 202604000, 1), (2, 99, 10, 202604000, 1)],
        "acct_item_id long, gen_id long, acct_item_type_id int, billing_cycle_id long, bureau_id int",
    )
    found = ops.orphans(
        amounts,
        items,
        frame([(10, 59)], "acct_item_type_id int, account_type_id int"),
        frame([(50, 1, 7)], "gen_id long, bureau_id int, cust_id int"),
        frame([(7,)], "cust_id int"),
        frame([(202604000,)], "billing_cycle_id long"),
        frame([(47,)], "account_type_id int"),
    )
    assert {(r["account_item_id"], r["reason"]) for r in found.collect()} == {(2, "no_header"), (3, "no_item")}
