"""The detail job and its reports.

``run_detail_job`` is the entry point: it reads the call store at a path,
builds the four bureau-1 summaries and replaces each target table, logging
the rows and seconds written (observed during the write, no second pass).
The store is scanned once: its calls are grouped by the hour keys and
stored as Parquet under the checkpoint folder, and the four summaries are
read from those groups.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from intersettle.operators import detail as ops
from intersettle.operators.parties import party_flags
from intersettle.rules import DEFAULT_RULES, SettlementRules
from intersettle.session import fresh_folder
from intersettle.sinks.parquet import materialize, passing_tables
from intersettle.sources.tables import CALL_DETAIL, SETTLE_PARTY, read_table, table_path

log = logging.getLogger(__name__)

SUMMARIES = ["day_bill", "day_nobill", "hour_bill", "hour_nobill"]


def detail_outputs(
    calls: DataFrame, parties: DataFrame, rules: SettlementRules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    flags = party_flags(parties, rules)
    return {
        "day_bill": ops.detail_bill(calls, flags, False, rules),
        "day_nobill": ops.detail_nobill(calls, flags, False, False, rules),
        "hour_bill": ops.detail_bill(calls, flags, True, rules),
        "hour_nobill": ops.detail_nobill(calls, flags, True, False, rules),
    }


def run_detail_job(
    spark: SparkSession,
    store_path: str,
    parties: DataFrame,
    targets: dict[str, str],
    rules: SettlementRules = DEFAULT_RULES,
) -> dict[str, tuple[int, int | None]]:
    """Write the four summaries of the calls stored at ``store_path``.

    ``targets`` maps day_bill, day_nobill, hour_bill and hour_nobill to table
    paths; each table is replaced. Returns rows and seconds per summary.
    """
    calls = spark.read.parquet(store_path)
    with passing_tables(spark):
        groups = materialize(ops.detail_hour_groups(calls, party_flags(parties, rules), rules), "detail-groups")
        written = {}
        for name, df in ops.summaries_from_groups(groups, rules=rules).items():
            obs = Observation()
            df.observe(
                obs, F.count(F.lit(1)).alias("rows"), F.sum("seconds").alias("seconds")
            ).write.mode("overwrite").parquet(targets[name])
            metrics = obs.get
            written[name] = (int(metrics["rows"]), metrics["seconds"])
            log.info("detail summary %s: %d rows written to %s", name, metrics["rows"], targets[name])
    return written


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    calls = read_table(spark, root, CALL_DETAIL)
    flags = party_flags(read_table(spark, root, SETTLE_PARTY))
    return calls, flags


def day_bill(spark: SparkSession, root: str) -> DataFrame:
    """Billable bureau-1 day summary of all stored calls."""
    return ops.detail_bill(*_inputs(spark, root), hourly=False)


def hour_bill(spark: SparkSession, root: str) -> DataFrame:
    """Billable bureau-1 hour summary of all stored calls."""
    return ops.detail_bill(*_inputs(spark, root), hourly=True)


def day_nobill(spark: SparkSession, root: str) -> DataFrame:
    """Non-billable bureau-1 day summary; overlapping groups written twice."""
    return ops.detail_nobill(*_inputs(spark, root), hourly=False)


def hour_nobill(spark: SparkSession, root: str) -> DataFrame:
    """Non-billable bureau-1 hour summary; overlapping groups written twice."""
    return ops.detail_nobill(*_inputs(spark, root), hourly=True)


def day_nobill_once(spark: SparkSession, root: str) -> DataFrame:
    """Non-billable bureau-1 day summary with each group written once."""
    return ops.detail_nobill(*_inputs(spark, root), hourly=False, once=True)


def detail_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Run the detail job into new tables and report rows and seconds of each."""
    out = fresh_folder(spark, "detail")
    targets = {name: f"{out}/{name}" for name in SUMMARIES}
    written = run_detail_job(
        spark, table_path(root, CALL_DETAIL), read_table(spark, root, SETTLE_PARTY), targets
    )
    return spark.createDataFrame(
        [(name, rows, seconds) for name, (rows, seconds) in written.items()],
        "output string, row_count bigint, seconds bigint",
    )
