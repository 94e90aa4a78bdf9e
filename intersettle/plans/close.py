"""The month-end close as a job, and its single-table reports.

``run_monthly_close`` is the entry point a scheduler calls for one office
(bureau), billing cycle and data class. It checks the cycle, writes six
summary tables partitioned by ``bureau_id`` and ``billing_cycle_id`` (only
that slice is replaced), replaces the settled-carrier slice, and appends a
run-log row last, as the mark of a finished run. A failed run still appends a
failure row and then raises.

The job builds the hour summary first and writes it; the day summary is then
rolled up from the written hour table, so the source is scanned once and the
lineage is cut at a stored table.

The other functions here read the stored tables from a root folder and
return one output of the close as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intersettle.operators import close as ops
from intersettle.operators.calls import presummed_rows, project_calls
from intersettle.operators.parties import party_flags
from intersettle.plans.loads import read_store, run_ingest
from intersettle.rules import DEFAULT_RULES, SettlementRules
from intersettle.session import fresh_folder
from intersettle.sinks.parquet import append, read_slice, replace_slice
from intersettle.sources.switch_files import read_switch_files
from intersettle.sources.tables import (
    ACCT_ITEM,
    BILLING_CYCLE,
    CALL_DETAIL,
    GEN_ITEM,
    GROUPED_CALLS,
    SETTLE_PARTY,
    read_table,
)

DEFAULT_BUREAU = 1
DEFAULT_CYCLE = 202604000
DEFAULT_DATA_CLASS = 99

SUMMARY_TABLES = ["day_base", "hour_base", "day_bill", "day_nobill", "hour_bill", "hour_nobill"]
SETTLE_CARRIER = "settle_carrier"
RUN_LOG = "run_log"

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("acct_data_class_id", T.IntegerType()),
        T.StructField("file_type_id", T.IntegerType()),
        T.StructField("settle_month", T.IntegerType()),
        T.StructField("bill_cycle_id", T.LongType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("record_number", T.LongType()),
        T.StructField("success_flag", T.IntegerType()),
        T.StructField("failed_reason", T.StringType()),
        T.StructField("sum_callnum", T.LongType()),
        T.StructField("sum_duration", T.DecimalType(24, 6)),
        T.StructField("sum_fee", T.LongType()),
    ]
)


class CloseError(RuntimeError):
    """A close that could not finish; its failure is in the run log."""


class CycleError(CloseError):
    """The cycle does not have exactly one row among the billing cycles."""


def _now() -> dt.datetime:
    return dt.datetime.now()


def _sources(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, root, GROUPED_CALLS),
        read_table(spark, root, SETTLE_PARTY),
        read_table(spark, root, BILLING_CYCLE),
    )


def cycle_rows(billing_cycle: DataFrame, cycle: int) -> int:
    """How many billing-cycle rows the cycle has; the close needs exactly one."""
    return billing_cycle.where(F.col("billing_cycle_id") == F.lit(cycle)).count()


def run_log_row(
    totals: DataFrame | None,
    bureau: int,
    cycle: int,
    data_class: int,
    start: dt.datetime,
    end: dt.datetime,
    error: str | None = None,
) -> DataFrame:
    """The run-log row: control totals on success, zeros and the reason on failure."""
    head = [
        F.lit(data_class).cast("int").alias("acct_data_class_id"),
        F.lit(bureau).cast("int").alias("file_type_id"),
        F.lit(cycle // 1000).cast("int").alias("settle_month"),
        F.lit(cycle).cast("bigint").alias("bill_cycle_id"),
        F.lit(start).cast("timestamp").alias("start_time"),
        F.lit(end).cast("timestamp").alias("end_time"),
    ]
    if error is None:
        return totals.select(
            *head,
            F.col("record_number").cast("bigint"),
            F.lit(1).alias("success_flag"),
            F.lit(None).cast("string").alias("failed_reason"),
            F.col("sum_callnum").cast("bigint"),
            F.col("sum_duration").cast("decimal(24,6)"),
            F.col("sum_fee").cast("bigint"),
        )
    reason = (error or "close failed")[:100]
    spark = SparkSession.getActiveSession()
    row = spark.range(1).select(
        *head,
        F.lit(0).cast("bigint").alias("record_number"),
        F.lit(0).alias("success_flag"),
        F.lit(reason).alias("failed_reason"),
        F.lit(0).cast("bigint").alias("sum_callnum"),
        F.lit(0).cast("decimal(24,6)").alias("sum_duration"),
        F.lit(0).cast("bigint").alias("sum_fee"),
    )
    return row


@dataclass
class CloseResult:
    bureau: int
    cycle: int
    tables: dict[str, str]
    finished: bool


def _empty_summary(spark: SparkSession, hourly: bool) -> DataFrame:
    columns = ops.HOUR_COLUMNS if hourly else ops.DAY_COLUMNS
    ddl = ", ".join(f"{c} {ops.SUMMARY_TYPES[c]}" for c in columns)
    return spark.createDataFrame([], ddl)


def _slice(bureau: int, cycle: int) -> dict[str, object]:
    return {"bureau_id": bureau, "billing_cycle_id": cycle}


def run_monthly_close(
    spark: SparkSession,
    grouped_calls: DataFrame,
    parties: DataFrame,
    billing_cycle: DataFrame,
    warehouse: str,
    bureau: int = DEFAULT_BUREAU,
    cycle: int = DEFAULT_CYCLE,
    data_class: int = DEFAULT_DATA_CLASS,
    rules: SettlementRules = DEFAULT_RULES,
    clock: Callable[[], dt.datetime] = _now,
    stop_after: str | None = None,
) -> CloseResult:
    """Run the close of one office and cycle into the tables under ``warehouse``.

    ``stop_after`` names a summary after which the run stops without logging,
    as an interrupted run would; a later complete run repairs every slice.
    """
    start = clock()
    part = _slice(bureau, cycle)
    table = {name: f"{warehouse}/{name}" for name in SUMMARY_TABLES + [SETTLE_CARRIER]}
    try:
        n = cycle_rows(billing_cycle, cycle)
        if n != 1:
            for name in SUMMARY_TABLES:
                hourly = name.startswith("hour")
                replace_slice(_empty_summary(spark, hourly), table[name], part)
            replace_slice(
                spark.createDataFrame([], "settle_month int, trans_co int"),
                table[SETTLE_CARRIER],
                part,
            )
            raise CycleError(f"billing cycle {cycle} has {n} rows in billing_cycle, expected 1")

        flags = party_flags(parties, rules).cache()

        hour = ops.close_hour_base(grouped_calls, billing_cycle, bureau, cycle, rules)
        replace_slice(hour, table["hour_base"], part)
        hour = read_slice(spark, table["hour_base"], part)
        day = ops.day_from_hours(hour.withColumn("receive_day", F.lit(cycle // 1000)))
        replace_slice(day, table["day_base"], part)
        day = read_slice(spark, table["day_base"], part)

        day_cls = ops.classify(day, flags, bureau, rules)
        hour_cls = ops.classify(hour, flags, bureau, rules)
        outputs = {
            "day_bill": ops.billable(day_cls, ops.DAY_COLUMNS, bureau, rules),
            "day_nobill": ops.non_billable(day_cls, ops.DAY_COLUMNS, bureau, False, rules),
            "hour_bill": ops.billable(hour_cls, ops.HOUR_COLUMNS, bureau, rules),
            "hour_nobill": ops.non_billable(hour_cls, ops.HOUR_COLUMNS, bureau, True, rules),
        }
        for name, df in outputs.items():
            replace_slice(df, table[name], part)
            if stop_after == name:
                flags.unpersist()
                return CloseResult(bureau, cycle, table, False)
        day_bill = read_slice(spark, table["day_bill"], part)
        carriers = ops.settle_carriers(day_bill, bureau, cycle).drop(
            "bureau_id", "billing_cycle_id"
        )
        replace_slice(carriers, table[SETTLE_CARRIER], part)
        totals = ops.run_totals(day_bill)
        log = run_log_row(totals, bureau, cycle, data_class, start, clock())
        flags.unpersist()
        append(log.coalesce(1), f"{warehouse}/{RUN_LOG}")
    except Exception as exc:
        failure = run_log_row(None, bureau, cycle, data_class, start, clock(), str(exc))
        append(failure.coalesce(1), f"{warehouse}/{RUN_LOG}")
        if isinstance(exc, CloseError):
            raise
        raise CloseError(str(exc)[:100]) from exc
    return CloseResult(bureau, cycle, table, True)


def close_report(spark: SparkSession, warehouse: str, bureau: int, cycle: int) -> DataFrame:
    """Rows and seconds per output slice of a close, plus the run-log row count."""
    part = _slice(bureau, cycle)
    frames = []
    for name in SUMMARY_TABLES + [SETTLE_CARRIER]:
        df = read_slice(spark, f"{warehouse}/{name}", part)
        seconds = F.sum("seconds") if name != SETTLE_CARRIER else F.lit(None)
        frames.append(
            df.agg(
                F.lit(name).alias("output"),
                F.count(F.lit(1)).cast("bigint").alias("row_count"),
                seconds.cast("bigint").alias("seconds"),
            )
        )
    report = frames[0]
    for f in frames[1:]:
        report = report.unionByName(f)
    return report


def _run_log_rows(spark: SparkSession, warehouse: str, bureau: int, cycle: int) -> DataFrame:
    return (
        spark.read.schema(RUN_LOG_SCHEMA)
        .parquet(f"{warehouse}/{RUN_LOG}")
        .where((F.col("file_type_id") == bureau) & (F.col("bill_cycle_id") == cycle))
    )


# Reports over the stored tables under ``root``.


def day_base(spark: SparkSession, root: str, bureau: int = DEFAULT_BUREAU, cycle: int = DEFAULT_CYCLE) -> DataFrame:
    """Day summary of the close for one office and cycle."""
    gc, _, bc = _sources(spark, root)
    return ops.close_day_base(gc, bc, bureau, cycle)


def hour_base(spark: SparkSession, root: str, bureau: int = DEFAULT_BUREAU, cycle: int = DEFAULT_CYCLE) -> DataFrame:
    """Hour summary of the close for one office and cycle."""
    gc, _, bc = _sources(spark, root)
    return ops.close_hour_base(gc, bc, bureau, cycle)


def _classified(spark: SparkSession, root: str, bureau: int, cycle: int, hourly: bool) -> DataFrame:
    gc, sp, bc = _sources(spark, root)
    base = (ops.close_hour_base if hourly else ops.close_day_base)(gc, bc, bureau, cycle)
    return ops.classify(base, party_flags(sp), bureau)


def day_bill(spark: SparkSession, root: str, bureau: int = DEFAULT_BUREAU, cycle: int = DEFAULT_CYCLE) -> DataFrame:
    """Billable day traffic, route rewritten to the office."""
    return ops.billable(_classified(spark, root, bureau, cycle, False), ops.DAY_COLUMNS, bureau)


def day_nobill(spark: SparkSession, root: str, bureau: int = DEFAULT_BUREAU, cycle: int = DEFAULT_CYCLE) -> DataFrame:
    """Non-billable day traffic, route kept."""
    return ops.non_billable(_classified(spark, root, bureau, cycle, False), ops.DAY_COLUMNS, bureau, False)


def hour_bill(spark: SparkSession, root: str, bureau: int = DEFAULT_BUREAU, cycle: int = DEFAULT_CYCLE) -> DataFrame:
    """Billable hour traffic, route rewritten to the office."""
    return ops.billable(_classified(spark, root, bureau, cycle, True), ops.HOUR_COLUMNS, bureau)


def hour_nobill(spark: SparkSession, root: str, bureau: int = DEFAULT_BUREAU, cycle: int = DEFAULT_CYCLE) -> DataFrame:
    """Non-billable hour traffic; SMS-only rows take the office's route."""
    return ops.non_billable(_classified(spark, root, bureau, cycle, True), ops.HOUR_COLUMNS, bureau, True)


def settled_carriers(spark: SparkSession, root: str, bureau: int = DEFAULT_BUREAU, cycle: int = DEFAULT_CYCLE) -> DataFrame:
    """Distinct carriers with billable day traffic in the office and cycle."""
    return ops.settle_carriers(day_bill(spark, root, bureau, cycle), bureau, cycle)


def run_log(
    spark: SparkSession,
    root: str,
    bureau: int = DEFAULT_BUREAU,
    cycle: int = DEFAULT_CYCLE,
    data_class: int = DEFAULT_DATA_CLASS,
    clock: Callable[[], dt.datetime] = _now,
) -> DataFrame:
    """The run-log row a close of the office and cycle records."""
    start = clock()
    _, _, bc = _sources(spark, root)
    n = cycle_rows(bc, cycle)
    if n != 1:
        msg = f"billing cycle {cycle} has {n} rows in billing_cycle, expected 1"
        return run_log_row(None, bureau, cycle, data_class, start, clock(), msg)
    totals = ops.run_totals(day_bill(spark, root, bureau, cycle))
    return run_log_row(totals, bureau, cycle, data_class, start, clock())


def monthly_close(
    spark: SparkSession,
    root: str,
    bureau: int = DEFAULT_BUREAU,
    cycle: int = DEFAULT_CYCLE,
    data_class: int = DEFAULT_DATA_CLASS,
    warehouse: str | None = None,
) -> DataFrame:
    """Run the close into ``warehouse`` (a new folder by default) and report
    rows and seconds per output, the run-log row included."""
    gc, sp, bc = _sources(spark, root)
    warehouse = warehouse or fresh_folder(spark, "close")
    try:
        run_monthly_close(spark, gc, sp, bc, warehouse, bureau, cycle, data_class)
    except CycleError:
        pass  # the run log has the failure, and the outputs are empty
    report = close_report(spark, warehouse, bureau, cycle).unionByName(
        _run_log_rows(spark, warehouse, bureau, cycle)
        .orderBy(F.col("end_time").desc())
        .limit(1)
        .agg(
            F.lit(RUN_LOG).alias("output"),
            F.count(F.lit(1)).cast("bigint").alias("row_count"),
            F.lit(None).cast("bigint").alias("seconds"),
        )
    )
    return report.select(
        "output",
        F.lit(bureau).cast("int").alias("bureau_id"),
        F.lit(cycle).cast("bigint").alias("billing_cycle_id"),
        "row_count",
        "seconds",
    )


def rerun(
    spark: SparkSession,
    root: str,
    bureau: int = DEFAULT_BUREAU,
    cycle: int = DEFAULT_CYCLE,
    data_class: int = DEFAULT_DATA_CLASS,
    interrupt_first: bool = True,
) -> DataFrame:
    """Run the close twice into one warehouse, the first run stopped partway
    when ``interrupt_first``, and report each slice and the run-log rows."""
    gc, sp, bc = _sources(spark, root)
    warehouse = fresh_folder(spark, "close-rerun")
    first_stop = "day_nobill" if interrupt_first else None
    for stop in (first_stop, None):
        try:
            run_monthly_close(
                spark, gc, sp, bc, warehouse, bureau, cycle, data_class, stop_after=stop
            )
        except CycleError:
            pass
    log_rows = _run_log_rows(spark, warehouse, bureau, cycle).count()
    return close_report(spark, warehouse, bureau, cycle).withColumn(
        "log_rows", F.lit(log_rows).cast("bigint")
    )


def write_all_bureaus(
    grouped_calls: DataFrame, parties: DataFrame, billing_cycle: DataFrame, output: str
) -> DataFrame:
    """Write the day traffic of every office and cycle, partitioned by both, and read it back."""
    result = ops.all_bureaus_day(grouped_calls, parties, billing_cycle)
    result.hint("rebalance", "bureau_id", "billing_cycle_id").write.mode("errorifexists").partitionBy(
        "bureau_id", "billing_cycle_id"
    ).parquet(output)
    types = {"class": "string", **{c: ops.SUMMARY_TYPES[c] for c in ops.DAY_COLUMNS}}
    schema = ", ".join(f"{c} {t}" for c, t in [*types.items(), ("bureau_id", "int"), ("billing_cycle_id", "bigint")])
    return grouped_calls.sparkSession.read.schema(schema).parquet(output).select("bureau_id", "billing_cycle_id", *types)


def all_bureaus(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Billable and non-billable day traffic of every office and cycle, written
    partitioned by bureau and cycle, and read back."""
    return write_all_bureaus(*_sources(spark, root), output or fresh_folder(spark, "close-all"))


def close_switch_files(
    spark: SparkSession,
    folder: str,
    parties: DataFrame,
    billing_cycle: DataFrame,
    store: str,
    quarantine: str,
    output: str,
) -> DataFrame:
    """Close every office and cycle straight from a folder of raw switch files.

    Files that ``store`` lacks are loaded first (``loads.run_ingest``), then all
    calls of the store are closed into the new folder ``output``. Loading the
    folder again, in parts or after a stopped run, gives the same close.
    """
    run_ingest(spark, read_switch_files(spark, folder), store, quarantine)
    return write_all_bureaus(presummed_rows(read_store(spark, store)), parties, billing_cycle, output)


def adjustments(spark: SparkSession, root: str) -> DataFrame:
    """Billable traffic that reached the call store after its cycle had ended.

    A call is in time when its load date is unknown or not after the end of its
    cycle. Both closes come from one pass over the calls.
    """
    cycles = read_table(spark, root, BILLING_CYCLE)
    ends = cycles.groupBy(F.col("billing_cycle_id").alias("_cycle")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("cycle_end_date").alias("_end")
    )
    calls = presummed_rows(project_calls(read_table(spark, root, CALL_DETAIL), "db_time"), "db_time")
    rows = calls.join(ends.where("_rows = 1"), F.col("settle_month") == F.col("_cycle"))
    in_time = F.col("db_time").isNull() | (F.col("db_time") <= F.col("_end"))
    rows = rows.withColumns({f"closed_{m}": F.when(in_time, F.col(m)) for m in ("counts", "seconds")})
    return ops.late_adjustments(rows, read_table(spark, root, SETTLE_PARTY))


def balance(spark: SparkSession, root: str, bureau: int = DEFAULT_BUREAU, cycle: int = DEFAULT_CYCLE) -> DataFrame:
    """Billable, non-billable and dropped day seconds against the base."""
    gc, sp, bc = _sources(spark, root)
    return ops.balance_check(gc, sp, bc, bureau, cycle)


def day_hour_check(spark: SparkSession, root: str, bureau: int = DEFAULT_BUREAU, cycle: int = DEFAULT_CYCLE) -> DataFrame:
    """Day summary against its hour summary, and the minutes hourly rounding adds."""
    gc, _, bc = _sources(spark, root)
    return ops.day_hour_consistency(gc, bc, bureau, cycle)


def cycle_check(spark: SparkSession, root: str) -> DataFrame:
    """Every cycle the traffic settles in, with its billing-cycle row count."""
    months = (
        read_table(spark, root, GROUPED_CALLS)
        .select("settle_month")
        .unionByName(read_table(spark, root, CALL_DETAIL).select("settle_month"))
    )
    return ops.cycle_lookup(months, read_table(spark, root, BILLING_CYCLE))


def unbilled_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Carriers with billable day traffic in an office and cycle that no
    statement of that office and cycle covers, with the traffic at stake.

    The billable traffic is that of every office and cycle's close,
    classified in one pass (``close_all_bureaus``); the statements are the
    ledger's headers with their items.
    """
    gc, sp, bc = _sources(spark, root)
    bill_day = ops.all_bureaus_day(gc, sp, bc).where(F.col("class") == ops.BILL)
    return ops.unbilled_traffic(
        bill_day, read_table(spark, root, ACCT_ITEM), read_table(spark, root, GEN_ITEM)
    )


def statements_without_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Statements (header and cycle) whose party had no billable day traffic
    in the statement's office and cycle, for the cycles a close can judge:
    those the traffic holds that have exactly one billing-cycle row."""
    gc, sp, bc = _sources(spark, root)
    bill_day = ops.all_bureaus_day(gc, sp, bc).where(F.col("class") == ops.BILL)
    traffic_cycles = gc.select(F.col("settle_month").alias("billing_cycle_id")).join(
        ops.valid_cycles(bc), F.col("billing_cycle_id") == F.col("_valid_cycle"), "left_semi"
    )
    return ops.statements_without_traffic(
        bill_day, traffic_cycles, read_table(spark, root, ACCT_ITEM), read_table(spark, root, GEN_ITEM)
    )
