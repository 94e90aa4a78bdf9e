"""Projections of stored calls: the internal call form, settled carriers, date parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intersettle.functions.calls import (
    close_settled_carrier,
    date_int_part,
    date_text_part,
    detail_settled_carrier,
)
from intersettle.operators.close import MEASURES, PARTY_COLUMNS
from intersettle.rules import DEFAULT_RULES, SettlementRules


def project_calls(calls: DataFrame, *extra: str) -> DataFrame:
    """Stored calls in the internal call form: integer date parts, the hour,
    the destination renamed, the fields the summaries use and any ``extra``
    columns; repeats kept."""
    return calls.select(
        date_int_part("start_date", 2).alias("call_year"),
        date_int_part("start_date", 1).alias("call_month"),
        date_int_part("start_date", 0).alias("call_day"),
        F.col("start_hh").alias("call_hour"),
        *PARTY_COLUMNS,
        "trans_co",
        "service_type",
        "direction",
        "route_type",
        "switch_id",
        "intrunk_carrier_id",
        "outtrunk_carrier_id",
        "route_id",
        F.col("s_destination_id").alias("destination_id"),
        "settle_month",
        "calls",
        "duration",
        "pre_fee",
        "fee",
        "file_id",
        *extra,
    )


#: The key columns of the pre-summed table with their types; measures follow.
PRESUM_KEYS = {
    **dict.fromkeys(["call_year", "call_month", "call_day", "call_hour", *PARTY_COLUMNS], "int"),
    "caller_type": "string",
    "callee_type": "string",
    **dict.fromkeys(["service_type", "dir"], "int"),
    "route_type": "string",
    **dict.fromkeys(["switch_id", "intrunk_carrier_id", "outtrunk_carrier_id"], "int"),
    **dict.fromkeys(["route_id", "destination_id"], "bigint"),
    "settle_month": "int",
}


def presummed_rows(calls: DataFrame, *extra: str) -> DataFrame:
    """Calls in the internal call form as rows of the pre-summed table, one for
    each call, with any ``extra`` columns."""
    renamed = calls.withColumnsRenamed({"direction": "dir", "calls": "counts", "duration": "seconds"})
    return renamed.select(
        *[F.col(c).cast(dtype).alias(c) for c, dtype in PRESUM_KEYS.items()],
        *[F.col(m).cast("bigint").alias(m) for m in MEASURES],
        *extra,
    )


def presum(calls: DataFrame) -> DataFrame:
    """Calls in the internal call form summed by hour and traffic keys."""
    return presummed_rows(calls).groupBy(*PRESUM_KEYS).agg(*[F.sum(m).alias(m) for m in MEASURES])


def settlement_carriers(calls: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """Per distinct direction and trunk-carrier pair, the carrier settled with
    under the close's rule and under the detail job's rule."""
    pairs = calls.select("direction", "intrunk_carrier_id", "outtrunk_carrier_id").distinct()
    return pairs.select(
        "direction",
        "intrunk_carrier_id",
        "outtrunk_carrier_id",
        close_settled_carrier("direction", "intrunk_carrier_id", "outtrunk_carrier_id")
        .cast("int")
        .alias("close_trans_co"),
        detail_settled_carrier("direction", "intrunk_carrier_id", "outtrunk_carrier_id", rules)
        .cast("int")
        .alias("detail_trans_co"),
    )


def call_date_parts(calls: DataFrame) -> DataFrame:
    """Per distinct call date text: its day, month and year parts as text."""
    return (
        calls.select("start_date")
        .distinct()
        .select(
            "start_date",
            date_text_part("start_date", 0).alias("call_day"),
            date_text_part("start_date", 1).alias("call_month"),
            date_text_part("start_date", 2).alias("call_year"),
        )
    )
