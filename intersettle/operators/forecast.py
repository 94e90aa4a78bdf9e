"""Next-cycle settled minutes per carrier, for commitment planning.

Minutes per carrier and cycle come from one aggregation of the traffic; the
forecast is the least-squares line through a carrier's cycles (Spark's
``regr_slope`` and ``regr_intercept`` aggregates, so each carrier is a
single group of a partial aggregation), evaluated at the following cycle and
floored at zero. A carrier seen in one cycle only is forecast at that
cycle's minutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intersettle.functions.calls import close_settled_carrier
from intersettle.rules import DEFAULT_RULES, SettlementRules


def month_index(cycle: Column) -> Column:
    """Months since year zero of a ``yyyyMM000`` cycle id."""
    month = F.floor(cycle / 1000)
    return (F.floor(month / 100) * 12 + month % 100 - 1).cast("int")


def cycle_of(index: Column) -> Column:
    """The ``yyyyMM000`` cycle id of a month index."""
    return ((F.floor(index / 12) * 100 + index % 12 + 1) * 1000).cast("bigint")


def minutes_from_calls(calls: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """Settled minutes per carrier and cycle from stored calls."""
    tc = F.col("trans_co")
    return (
        calls.where(tc.isNotNull() & (tc != rules.unknown_direction_carrier))
        .groupBy("trans_co", "settle_month")
        .agg((F.sum("duration") / F.lit(60.0)).alias("minutes"))
    )


def minutes_from_grouped(grouped_calls: DataFrame) -> DataFrame:
    """Settled minutes per carrier and cycle from pre-summed hourly traffic."""
    return (
        grouped_calls.withColumn(
            "trans_co", close_settled_carrier("dir", "intrunk_carrier_id", "outtrunk_carrier_id")
        )
        .groupBy("trans_co", "settle_month")
        .agg((F.sum("seconds") / F.lit(60.0)).alias("minutes"))
    )


def forecast_next_cycle(minutes: DataFrame) -> DataFrame:
    """Per carrier: cycles seen, last cycle and its minutes, trend per cycle
    and the forecast for the cycle after the last."""
    series = minutes.where(F.col("minutes").isNotNull()).withColumn(
        "_x", month_index(F.col("settle_month"))
    )
    fitted = series.groupBy("trans_co").agg(
        F.count(F.lit(1)).alias("history_cycles"),
        F.max("_x").alias("_last_x"),
        F.max_by("minutes", "_x").alias("last_minutes"),
        F.regr_slope("minutes", "_x").alias("_slope"),
        F.regr_intercept("minutes", "_x").alias("_intercept"),
    )
    next_x = F.col("_last_x") + 1
    line = F.col("_intercept") + F.col("_slope") * next_x
    forecast = F.greatest(F.coalesce(line, F.col("last_minutes")), F.lit(0.0))
    return fitted.select(
        F.col("trans_co").cast("int"),
        F.col("history_cycles").cast("int"),
        cycle_of(F.col("_last_x")).alias("last_cycle"),
        cycle_of(next_x).alias("next_cycle"),
        F.col("last_minutes").cast("double"),
        F.coalesce(F.col("_slope"), F.lit(0.0)).cast("double").alias("trend_per_cycle"),
        forecast.cast("double").alias("forecast_minutes"),
    )


def carrier_forecasts(calls: DataFrame, grouped_calls: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """Forecasts from the call store and from the pre-summed traffic, side by side."""
    return forecast_next_cycle(minutes_from_calls(calls, rules)).withColumn(
        "source", F.lit("call_detail")
    ).unionByName(
        forecast_next_cycle(minutes_from_grouped(grouped_calls)).withColumn(
            "source", F.lit("grouped_calls")
        )
    )
