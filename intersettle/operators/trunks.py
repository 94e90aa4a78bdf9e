"""Load of the trunks between the networks: calls held at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intersettle.functions.calls import local_time
from intersettle.operators.traffic import distinct_calls
from intersettle.rules import DEFAULT_RULES, SettlementRules


def peak_load(calls: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """The most simultaneous calls per carrier, side and day, and when they began.

    A call holds a circuit of its in-trunk carrier and one of its out-trunk carrier
    from its start time for its duration, the end excluded; over midnight it counts
    on each day. SMS, calls without a duration or a real start time, and repeated
    rows are left out.

    Starts and ends are summed up by second first. However busy a carrier is, its
    running count then goes over at most 86,400 rows for each day.
    """
    sms = F.coalesce(F.col("service_type").isin(*rules.sms_service_types), F.lit(False))
    held = distinct_calls(
        calls.where(~sms & (F.col("duration") >= 1)),
        local_time("orig_start_time").alias("start"), "duration", "intrunk_carrier_id", "outtrunk_carrier_id",
    ).where(F.col("start").isNotNull())
    end = F.col("start") + F.make_dt_interval(secs=F.col("duration"))
    last = F.col("end") - F.make_dt_interval(secs=F.lit(1))
    days = held.withColumn("end", end).withColumn("day", F.explode(F.sequence(F.to_date("start"), F.to_date(last))))
    midnight = F.col("day").cast("timestamp_ntz")
    next_midnight = F.date_add("day", 1).cast("timestamp_ntz")
    sides = F.array(
        F.struct(F.col("intrunk_carrier_id").alias("carrier_id"), F.lit("in").alias("side")),
        F.struct(F.col("outtrunk_carrier_id").alias("carrier_id"), F.lit("out").alias("side")),
    )
    changes = F.array(
        F.struct(F.greatest("start", midnight).alias("moment"), F.lit(1).alias("change")),
        F.struct(F.least("end", next_midnight).alias("moment"), F.lit(-1).alias("change")),
    )
    keys = ["carrier_id", "side", "day"]
    by_second = (
        days.select("day", sides.alias("sides"), F.explode(changes).alias("c"))
        .select("day", "c.moment", "c.change", F.explode("sides").alias("s"))
        .groupBy(F.col("s.carrier_id").alias("carrier_id"), F.col("s.side").alias("side"), "day", "moment")
        .agg(F.sum("change").alias("change"))
    )
    active = F.sum("change").over(Window.partitionBy(*keys).orderBy("moment"))
    # Of equal counts the earliest moment wins.
    peak = F.min(F.struct((-F.col("active")).alias("count"), "moment"))
    return (
        by_second.withColumn("active", active).groupBy(*keys).agg(peak.alias("peak"))
        .select(*keys, (-F.col("peak.count")).alias("peak_calls"), F.col("peak.moment").alias("peak_from"))
    )
