"""Days on which traffic jumps far above its usual level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intersettle.functions.calls import local_time
from intersettle.operators.joins import attach_row
from intersettle.operators.traffic import distinct_calls

USUAL_DAYS = 28


def daily_seconds(calls: DataFrame) -> DataFrame:
    """Seconds per settled carrier, called country and day; repeated rows count once."""
    rows = distinct_calls(
        calls, "trans_co", "callee_country_id", F.to_date(local_time("orig_start_time")).alias("call_date"), "duration"
    )
    return rows.where(F.col("call_date").isNotNull()).groupBy("trans_co", "callee_country_id", "call_date").agg(
        F.sum("duration").alias("seconds")
    )


def traffic_spikes(daily: DataFrame, factor: int = 10, least_seconds: int = 3600) -> DataFrame:
    """Days with at least ``least_seconds`` and over ``factor`` times the usual level.

    Usual is the mean of the 28 days before, days without calls included; the first
    28 days of the data are not judged. ``daily`` (``daily_seconds``) is read
    twice, so callers pass it stored. A carrier and country have one row a day, so
    the window stays small however many calls there are.
    """
    day = F.datediff("call_date", F.lit("1970-01-01"))
    before = Window.partitionBy("trans_co", "callee_country_id").orderBy("_day").rangeBetween(-USUAL_DAYS, -1)
    judged = (
        daily.where(F.col("trans_co").isNotNull())
        .withColumn("_day", day)
        .withColumn("_before", F.coalesce(F.sum("seconds").over(before), F.lit(0)))
    )
    first = daily.agg(F.min("call_date").alias("_first"))
    spikes = attach_row(judged, first).where(
        (F.datediff("call_date", "_first") >= USUAL_DAYS)
        & (F.col("seconds") >= least_seconds)
        & (F.col("seconds") * USUAL_DAYS > F.col("_before") * factor)
    )
    return spikes.select(
        "trans_co", "callee_country_id", "call_date", "seconds", (F.col("_before") / USUAL_DAYS).alias("usual_seconds")
    )
