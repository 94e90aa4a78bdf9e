"""The detail job: bureau-1 traffic summaries straight from stored calls.

It differs from the close on purpose, and callers rely on the differences:

* it reads every stored call, not one cycle;
* billable calls are filtered *before* grouping; parties that are group
  carriers or located anywhere but the mainland are excluded;
* non-billable groups are the mainland parties' SMS groups followed by their
  group-internal, international-company and switch-loop groups; a group that
  is both is written twice (``nobill_once`` writes it once);
* non-billable minutes are left unrounded;
* date parts stay text, as split from ``dd-MM-yyyy``.

Every filter reads only the settled carrier, service type and route, which
are grouping keys, so all of them run before the shuffle; the party flags
reach each call through a broadcast of the (small) flag table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intersettle.functions.calls import (
    ceil_minutes,
    date_text_part,
    fractional_minutes,
    receive_month_text,
)
from intersettle.operators.close import PARTY_COLUMNS
from intersettle.operators.parties import with_party_flags
from intersettle.rules import DEFAULT_RULES, SettlementRules

DETAIL_TAIL = [
    "trans_co",
    "service_type",
    "direction",
    "route_type",
    "switch_id",
    "counts",
    "seconds",
    "bill_minute",
    "settle_min",
    "intrunk_carrier_id",
    "outtrunk_carrier_id",
    "route_id",
    "pre_fee",
    "fee",
    "receive_day",
    "destination_id",
]
DAY_COLUMNS = ["call_year", "call_month", "call_day"] + PARTY_COLUMNS + DETAIL_TAIL
HOUR_COLUMNS = ["call_year", "call_month", "call_day", "call_hour"] + PARTY_COLUMNS + DETAIL_TAIL

_KEY_TAIL = [
    "trans_co",
    "service_type",
    "direction",
    "route_type",
    "switch_id",
    "intrunk_carrier_id",
    "outtrunk_carrier_id",
    "route_id",
    "receive_day",
    "destination_id",
]
DAY_KEYS = ["call_year", "call_month", "call_day"] + PARTY_COLUMNS + _KEY_TAIL
HOUR_KEYS = ["call_year", "call_month", "call_day", "call_hour"] + PARTY_COLUMNS + _KEY_TAIL

_TYPES = {
    "call_year": "string",
    "call_month": "string",
    "call_day": "string",
    "call_hour": "int",
    "caller_country_id": "int",
    "caller_province_id": "int",
    "caller_zone": "int",
    "caller_carrier_id": "int",
    "caller_type": "int",
    "callee_type": "int",
    "callee_carrier_id": "int",
    "callee_zone": "int",
    "callee_province_id": "int",
    "callee_country_id": "int",
    "trans_co": "int",
    "service_type": "int",
    "direction": "int",
    "route_type": "string",
    "switch_id": "int",
    "counts": "bigint",
    "seconds": "bigint",
    "intrunk_carrier_id": "int",
    "outtrunk_carrier_id": "int",
    "route_id": "int",
    "pre_fee": "bigint",
    "fee": "bigint",
    "receive_day": "string",
    "destination_id": "int",
}

SMS = "sms"
INTERNAL = "internal"


def detail_keys(calls: DataFrame) -> DataFrame:
    """Stored calls with the detail job's grouping keys and measures."""
    return calls.select(
        date_text_part("start_date", 2).alias("call_year"),
        date_text_part("start_date", 1).alias("call_month"),
        date_text_part("start_date", 0).alias("call_day"),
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
        receive_month_text("settle_month").alias("receive_day"),
        F.col("s_destination_id").alias("destination_id"),
        "calls",
        "duration",
        "pre_fee",
        "fee",
    )


def _sums(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("calls").alias("counts"),
        F.sum("duration").alias("seconds"),
        F.sum("pre_fee").alias("pre_fee"),
        F.sum("fee").alias("fee"),
    )


def _reasons(rules: SettlementRules) -> tuple[Column, Column]:
    tc = F.col("trans_co")
    sms = F.coalesce(F.col("service_type").isin(*rules.sms_service_types), F.lit(False))
    internal = (
        F.col("pro")
        | F.col("elsewhere")
        | F.coalesce(tc == rules.international_carrier, F.lit(False))
        | F.coalesce(
            (tc == rules.switch_loop_carrier) & (F.col("route_id") == rules.switch_loop_route),
            F.lit(False),
        )
    )
    return sms, internal


def _output(df: DataFrame, columns: list[str], minutes_type: str) -> DataFrame:
    types = {**_TYPES, "bill_minute": minutes_type, "settle_min": minutes_type}
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in columns])


MEASURES = ["counts", "seconds", "pre_fee", "fee"]


def _resum(grouped: DataFrame, keys: list[str]) -> DataFrame:
    """Roll grouped sums up to fewer keys (a sum of sums is the sum)."""
    return grouped.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in MEASURES])


def _finish_bill(grouped: DataFrame, hourly: bool, rules: SettlementRules) -> DataFrame:
    minutes = ceil_minutes("seconds")
    out = grouped.withColumns(
        {
            "bill_minute": minutes,
            "settle_min": minutes,
            "route_id": F.lit(rules.mainland_bureau),
        }
    )
    return _output(out, HOUR_COLUMNS if hourly else DAY_COLUMNS, "bigint")


def _finish_nobill(grouped: DataFrame, hourly: bool, once: bool) -> DataFrame:
    if not once:
        tags = F.array_compact(
            F.array(
                F.when(F.col("_sms"), F.lit(SMS)), F.when(F.col("_internal"), F.lit(INTERNAL))
            )
        )
        grouped = grouped.withColumn("_reason", F.explode(tags))
    minutes = fractional_minutes("seconds")
    out = grouped.withColumns({"bill_minute": minutes, "settle_min": minutes})
    return _output(out, HOUR_COLUMNS if hourly else DAY_COLUMNS, "double")


def detail_bill(
    calls: DataFrame,
    flags: DataFrame,
    hourly: bool,
    rules: SettlementRules = DEFAULT_RULES,
) -> DataFrame:
    """Billable bureau-1 summary: filter calls, group, round minutes up, route 1."""
    keyed = with_party_flags(detail_keys(calls), flags, "trans_co", rules)
    sms, internal = _reasons(rules)
    kept = keyed.where(F.col("trans_co").isNotNull() & ~sms & ~internal)
    return _finish_bill(_sums(kept, HOUR_KEYS if hourly else DAY_KEYS), hourly, rules)


def detail_nobill(
    calls: DataFrame,
    flags: DataFrame,
    hourly: bool,
    once: bool = False,
    rules: SettlementRules = DEFAULT_RULES,
) -> DataFrame:
    """Non-billable bureau-1 summary with unrounded minutes.

    Groups of mainland parties that are SMS, and groups that are internal
    (group carrier, party elsewhere, international company or switch loop);
    a group that is both appears twice unless ``once``.
    """
    keyed = with_party_flags(detail_keys(calls), flags, "trans_co", rules)
    sms, internal = _reasons(rules)
    kept = keyed.where(F.col("local") & (sms | internal)).withColumns(
        {"_sms": sms, "_internal": internal}
    )
    keys = HOUR_KEYS if hourly else DAY_KEYS
    # The two reasons depend only on grouping keys, so adding them to the
    # keys leaves the groups unchanged.
    return _finish_nobill(_sums(kept, keys + ["_sms", "_internal"]), hourly, once)


def detail_hour_groups(
    calls: DataFrame, flags: DataFrame, rules: SettlementRules = DEFAULT_RULES
) -> DataFrame:
    """Every call that reaches a summary, grouped once by the hour keys.

    Each group carries ``_bill``, ``_nobill``, ``_sms`` and ``_internal``;
    they depend only on grouping keys, so they split no group. The four
    summaries are derived from these groups (``summaries_from_groups``),
    which lets the job scan the call store once.
    """
    keyed = with_party_flags(detail_keys(calls), flags, "trans_co", rules)
    sms, internal = _reasons(rules)
    bill = F.coalesce(F.col("trans_co").isNotNull() & ~sms & ~internal, F.lit(False))
    nobill = F.coalesce(F.col("local") & (sms | internal), F.lit(False))
    kept = keyed.where(bill | nobill).withColumns(
        {"_bill": bill, "_nobill": nobill, "_sms": sms, "_internal": internal}
    )
    return _sums(kept, HOUR_KEYS + ["_bill", "_nobill", "_sms", "_internal"])


def summaries_from_groups(
    groups: DataFrame, once: bool = False, rules: SettlementRules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """The four summaries from ``detail_hour_groups``: hour rows as grouped,
    day rows rolled up from them."""
    reasons = ["_sms", "_internal"]
    bill = groups.where(F.col("_bill")).select(*HOUR_KEYS, *MEASURES)
    nobill = groups.where(F.col("_nobill")).select(*HOUR_KEYS, *reasons, *MEASURES)
    return {
        "day_bill": _finish_bill(_resum(bill, DAY_KEYS), False, rules),
        "day_nobill": _finish_nobill(_resum(nobill, DAY_KEYS + reasons), False, once),
        "hour_bill": _finish_bill(bill, True, rules),
        "hour_nobill": _finish_nobill(nobill, True, once),
    }
