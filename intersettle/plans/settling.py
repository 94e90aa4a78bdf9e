"""Jobs around settling a billing cycle with a partner: what blocks it, and the
calls behind a dispute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intersettle.operators import close as close_ops
from intersettle.operators import peers, spikes, trunks
from intersettle.operators.statement import ledger_lines
from intersettle.plans.analysis import peer_account_clean, peer_disputes
from intersettle.plans.close import adjustments
from intersettle.session import fresh_folder
from intersettle.sinks.parquet import materialize
from intersettle.sources.tables import (
    ACCT_ITEM,
    ACCT_ITEM_TYPE,
    BILLING_CYCLE,
    CALL_DETAIL,
    GEN_ITEM,
    GROUPED_CALLS,
    ITEM_AMOUNT,
    SETTLE_PARTY,
    read_table,
)

CYCLE = ["trans_co", "billing_cycle_id"]
#: How many characters at the end of a subscriber number are hidden.
MASKED = 4


def open_disputes(spark: SparkSession, root: str) -> DataFrame:
    """Carriers and cycles whose minutes both sides know and do not agree on."""
    found = peer_disputes(spark, root).where("our_minutes is not null and peer_minutes is not null")
    return found.select(F.col("carrier").alias("trans_co"), "billing_cycle_id").distinct()


def settlement_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Every carrier and cycle with billable traffic, and what keeps it from being settled.

    Blockers are an open dispute, traffic that came in after the cycle's close, no
    statement item of the cycle for the carrier, and a carrier that is no known
    party. All sides are reduced to carriers and cycles before they are joined.
    """
    table = lambda name: read_table(spark, root, name)
    day = close_ops.all_bureaus_day(table(GROUPED_CALLS), table(SETTLE_PARTY), table(BILLING_CYCLE))
    traffic = day.where(F.col("class") == close_ops.BILL).groupBy(*CYCLE).agg(F.sum("bill_minute").alias("minutes"))
    items = table(ACCT_ITEM).select("gen_id", "bureau_id", F.col("billing_cycle_id").cast("bigint"))
    headers = table(GEN_ITEM).select("gen_id", "bureau_id", F.col("cust_id").alias("trans_co"))
    billed = items.join(headers, ["gen_id", "bureau_id"]).select(*CYCLE)
    parties = table(SETTLE_PARTY).select(F.col("cust_id").alias("trans_co"))

    def marked(rows: DataFrame, name: str) -> DataFrame:
        return rows.distinct().withColumn(name, F.lit(True))

    joined = (
        traffic.join(marked(open_disputes(spark, root), "_disputed"), CYCLE, "left")
        .join(marked(adjustments(spark, root).select(*CYCLE), "_late"), CYCLE, "left")
        .join(marked(billed, "_billed"), CYCLE, "left")
        .join(marked(parties, "_known"), "trans_co", "left")
    )
    blockers = F.array_compact(
        F.array(
            F.when(F.col("_disputed"), "disputed"),
            F.when(F.col("_late"), "late_traffic"),
            F.when(F.col("_billed").isNull(), "unbilled"),
            F.when(F.col("_known").isNull(), "unknown_party"),
        )
    )
    return joined.select(
        F.col("trans_co").cast("int"), "billing_cycle_id", "minutes", blockers.alias("blockers")
    ).withColumn("ready", F.size("blockers") == 0)


def write_dispute_files(spark: SparkSession, root: str, output: str) -> None:
    """Write the calls of every open dispute into a folder of its carrier and cycle."""

    def masked(number: str):
        shown = F.greatest(F.length(number) - MASKED, F.lit(0))
        return F.concat(F.left(number, shown), F.repeat(F.lit("*"), F.length(number) - shown)).alias(number)

    calls = read_table(spark, root, CALL_DETAIL).withColumn("billing_cycle_id", F.col("settle_month").cast("bigint"))
    disputed = calls.join(open_disputes(spark, root), CYCLE, "left_semi").select(
        F.col("trans_co").alias("carrier"),
        "billing_cycle_id",
        "orig_start_time",
        masked("caller_num"),
        masked("callee_num"),
        *["duration", "calls", "service_type", "direction", "switch_id", "in_trunk", "out_trunk"],
    )
    disputed.hint("rebalance", "carrier", "billing_cycle_id").write.partitionBy("carrier", "billing_cycle_id").parquet(output)


def dispute_call_files(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The calls behind disputed cycles, as handed out, with number ends masked."""
    output = output or fresh_folder(spark, "disputes")
    write_dispute_files(spark, root, output)
    schema = (
        "orig_start_time string, caller_num string, callee_num string, duration int, calls int, service_type int, "
        "direction int, switch_id int, in_trunk string, out_trunk string, carrier int, billing_cycle_id bigint"
    )
    files = spark.read.schema(schema).parquet(output)
    return files.select("carrier", "billing_cycle_id", *[c for c in files.columns if c not in ("carrier", "billing_cycle_id")])


def trunk_peak_load(spark: SparkSession, root: str) -> DataFrame:
    """The most simultaneous calls per carrier, side and day."""
    return trunks.peak_load(read_table(spark, root, CALL_DETAIL))


def traffic_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a carrier's traffic to a country is far above its usual level."""
    return spikes.traffic_spikes(materialize(spikes.daily_seconds(read_table(spark, root, CALL_DETAIL)), "daily-seconds"))


def peer_amount_compare(spark: SparkSession, root: str) -> DataFrame:
    """Amounts that partners declare against the ledger, in every currency."""
    table = lambda name: read_table(spark, root, name)
    lines = ledger_lines(table(ITEM_AMOUNT), table(ACCT_ITEM), table(ACCT_ITEM_TYPE), table(GEN_ITEM))
    ledger = lines.select(
        F.col("cust_id").alias("carrier"),
        F.col("_i_cycle").alias("billing_cycle_id"),
        F.col("_i_bureau").alias("bureau_id"),
        *["currency", "amount", "pay_flag"],
    )
    return peers.compare_amounts(peer_account_clean(spark, root), ledger)
