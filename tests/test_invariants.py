"""Laws the jobs must keep over the stored tables, and checks of their plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from intersettle.operators import statement as st_ops
from intersettle.plans import close, statement
from intersettle.session import fresh_folder
from intersettle.sinks.parquet import read_slice
from intersettle.sources.tables import BILLING_CYCLE, GROUPED_CALLS, SETTLE_PARTY, read_table
from tests.conftest import rows_of_spark, scale_dir

CYCLES = [202603000, 202604000, 202605000]


@pytest.mark.parametrize("bureau", [1, 3, 6])
@pytest.mark.parametrize("cycle", CYCLES)
def test_close_parts_add_up_to_base(spark, bureau, cycle):
    folder = scale_dir("odd")
    row = close.balance(spark, folder, bureau, cycle).collect()[0]
    assert row.balanced
    hours = close.day_hour_check(spark, folder, bureau, cycle).collect()[0]
    assert hours.mismatched_groups == 0 and hours.day_seconds == hours.hour_seconds == row.base_seconds


def test_all_offices_at_once_equal_each_close(spark):
    folder = scale_dir("sf0.01")
    together = close.all_bureaus(spark, folder)
    for bureau in (1, 3, 6):
        for cycle in CYCLES:
            part = together.where((F.col("bureau_id") == bureau) & (F.col("billing_cycle_id") == cycle))
            bill = part.where("class = 'bill'").drop("bureau_id", "billing_cycle_id", "class")
            nobill = part.where("class = 'nobill'").drop("bureau_id", "billing_cycle_id", "class")
            assert rows_of_spark(bill) == rows_of_spark(close.day_bill(spark, folder, bureau, cycle))
            assert rows_of_spark(nobill) == rows_of_spark(close.day_nobill(spark, folder, bureau, cycle))


def test_rerun_replaces_only_its_slice_and_empty_input_clears_it(spark):
    folder = scale_dir("sf0.01")
    gc, sp, bc = (read_table(spark, folder, t) for t in (GROUPED_CALLS, SETTLE_PARTY, BILLING_CYCLE))
    warehouse = fresh_folder(spark, "close-test")
    close.run_monthly_close(spark, gc, sp, bc, warehouse, 1, 202604000)
    close.run_monthly_close(spark, gc, sp, bc, warehouse, 3, 202604000)
    first = close.close_report(spark, warehouse, 1, 202604000).collect()
    other = rows_of_spark(read_slice(spark, f"{warehouse}/day_bill", {"bureau_id": 3, "billing_cycle_id": 202604000}))
    close.run_monthly_close(spark, gc, sp, bc, warehouse, 1, 202604000)
    assert close.close_report(spark, warehouse, 1, 202604000).collect() == first
    close.run_monthly_close(spark, gc.where("false"), sp, bc, warehouse, 1, 202604000)
    emptied = close.close_report(spark, warehouse, 1, 202604000).collect()
    assert all(r.row_count == 0 for r in emptied)
    assert rows_of_spark(read_slice(spark, f"{warehouse}/day_bill", {"bureau_id": 3, "billing_cycle_id": 202604000})) == other
    logs = spark.read.parquet(f"{warehouse}/run_log").where("file_type_id = 1").count()
    assert logs == 3


def test_each_statement_alone_equals_all_at_once(spark):
    folder = scale_dir("odd")
    everything = statement.all_statements(spark, folder)
    keys = everything.select("bureau_id", "ref_no").distinct().orderBy("bureau_id", "ref_no").limit(5).collect()
    for key in keys:
        alone = statement.account_statement(spark, folder, key.ref_no, key.bureau_id)
        expected = everything.where(
            (F.col("bureau_id") == key.bureau_id) & (F.col("ref_no") == key.ref_no)
        ).drop("bureau_id", "line_type")
        assert rows_of_spark(alone) == rows_of_spark(expected)


def test_mirror_rule_is_idempotent_on_real_statements(spark):
    folder = scale_dir("odd")
    ledger = statement.Ledger.load(spark, folder)
    base = ledger.detail().unionByName(ledger.sdr())
    completed = base.unionByName(st_ops.mirror_lines(base))
    assert st_ops.mirror_lines(completed).count() == 0


PLAN_QUERIES = [
    "close_day_bill", "close_hour_nobill", "detail_day_bill", "detail_hour_nobill", "all_statements",
    "statement_orphans", "enrich_calls", "destination_traffic",
    "call_store_quality", "carrier_monthly_traffic", "peer_account_compare", "top_terms",
    "unbilled_traffic", "statements_without_traffic",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cycle_filter_reaches_the_scan(spark):
    plan = _plan(close.day_bill(spark, scale_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(settle_month), EqualTo(settle_month,202604000)" in plan


def test_term_counts_run_the_text_work_once(spark):
    from intersettle.operators import terms as term_ops
    from intersettle.sources.tables import DOCUMENTS, read_table

    plan = _plan(term_ops.term_counts(read_table(spark, scale_dir("sf0.001"), DOCUMENTS)))
    assert plan.count("array_distinct") == 1
