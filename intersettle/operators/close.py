"""Month-end close: traffic summaries of one settling office and billing cycle.

The close reads pre-summed hourly traffic, keeps the rows in scope for the
office (bureau) and cycle, groups them by day or hour and 22 traffic keys, and
then classifies each group as billable, non-billable or dropped by flags of
the settled carrier. Only after classifying does it rewrite the route of
billable rows to the office, without regrouping, so output keys can repeat.

Every classification rule reads grouping keys only, so classifying after
grouping gives the same answer as classifying calls and is far cheaper: the
party join then runs over summaries, not calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intersettle.functions.calls import ceil_minutes, close_settled_carrier
from intersettle.operators.parties import party_flags, with_party_flags
from intersettle.rules import DEFAULT_RULES, SettlementRules

PARTY_COLUMNS = [
    "caller_country_id",
    "caller_province_id",
    "caller_zone",
    "caller_carrier_id",
    "caller_type",
    "callee_type",
    "callee_carrier_id",
    "callee_zone",
    "callee_province_id",
    "callee_country_id",
]

TRAFFIC_KEYS = PARTY_COLUMNS + [
    "trans_co",
    "service_type",
    "direction",
    "route_type",
    "switch_id",
    "intrunk_carrier_id",
    "outtrunk_carrier_id",
    "route_id",
    "destination_id",
]

DAY_KEYS = ["call_year", "call_month", "call_day"] + TRAFFIC_KEYS
HOUR_KEYS = ["call_year", "call_month", "call_day", "call_hour"] + TRAFFIC_KEYS

MEASURES = ["counts", "seconds", "pre_fee", "fee"]

_SUMMARY_TAIL = [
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

# Output layout of the day summaries (29 columns) and hour summaries (30).
DAY_COLUMNS = ["call_year", "call_month", "call_day"] + PARTY_COLUMNS + _SUMMARY_TAIL
HOUR_COLUMNS = (
    ["call_year", "call_month", "call_day", "call_hour"] + PARTY_COLUMNS + _SUMMARY_TAIL
)

SUMMARY_TYPES = {
    "call_year": "int",
    "call_month": "int",
    "call_day": "int",
    "call_hour": "int",
    "caller_country_id": "int",
    "caller_province_id": "int",
    "caller_zone": "int",
    "caller_carrier_id": "int",
    "caller_type": "string",
    "callee_type": "string",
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
    "bill_minute": "bigint",
    "settle_min": "bigint",
    "intrunk_carrier_id": "int",
    "outtrunk_carrier_id": "int",
    "route_id": "bigint",
    "pre_fee": "bigint",
    "fee": "bigint",
    "receive_day": "int",
    "destination_id": "bigint",
}

BILL = "bill"
NOBILL = "nobill"
DROP = "drop"


def _typed(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[F.col(c).cast(SUMMARY_TYPES[c]).alias(c) for c in columns])


def route_scope(route: Column, bureau: int, rules: SettlementRules = DEFAULT_RULES) -> Column:
    """Routes an office reads: the mainland and Hong Kong offices read each
    other's route too; any other office reads only its own."""
    if bureau in rules.close_bureaus:
        return route.isin(*rules.close_bureaus)
    return route == F.lit(bureau)


def valid_cycles(billing_cycle: DataFrame) -> DataFrame:
    """Cycle ids entered exactly once in the billing-cycle table."""
    return (
        billing_cycle.groupBy("billing_cycle_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") == 1)
        .select(F.col("billing_cycle_id").alias("_valid_cycle"))
    )


def close_scope(
    grouped_calls: DataFrame,
    billing_cycle: DataFrame,
    bureau: int,
    cycle: int,
    rules: SettlementRules = DEFAULT_RULES,
) -> DataFrame:
    """In-scope pre-summed rows of an office and cycle, with the settled carrier.

    The cycle and route filters reach the Parquet scan, and on a store
    partitioned by ``settle_month`` they prune to one month. A cycle that is
    not entered exactly once yields no rows (a semi join on the cycle id).
    """
    scoped = grouped_calls.where(
        (F.col("settle_month") == F.lit(cycle)) & route_scope(F.col("route_id"), bureau, rules)
    )
    # One cycle id, grouped: at most one row by construction.
    cycles = valid_cycles(billing_cycle.where(F.col("billing_cycle_id") == F.lit(cycle)))
    scoped = scoped.join(
        F.broadcast(cycles), F.col("settle_month") == F.col("_valid_cycle"), "left_semi"
    )
    return scoped.withColumn(
        "trans_co",
        close_settled_carrier("dir", "intrunk_carrier_id", "outtrunk_carrier_id"),
    ).withColumnRenamed("dir", "direction")


def summarize(calls: DataFrame, keys: list[str], receive_day: Column) -> DataFrame:
    """Group pre-summed rows by ``keys``: four sums and minutes rounded up per group."""
    grouped = calls.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in MEASURES])
    minutes = ceil_minutes("seconds")
    return grouped.withColumns(
        {"bill_minute": minutes, "settle_min": minutes, "receive_day": receive_day}
    )


def close_hour_base(
    grouped_calls: DataFrame,
    billing_cycle: DataFrame,
    bureau: int,
    cycle: int,
    rules: SettlementRules = DEFAULT_RULES,
) -> DataFrame:
    """Hour summary of the close: in-scope rows grouped by hour and traffic keys."""
    scoped = close_scope(grouped_calls, billing_cycle, bureau, cycle, rules)
    return _typed(summarize(scoped, HOUR_KEYS, F.lit(cycle // 1000)), HOUR_COLUMNS)


def close_day_base(
    grouped_calls: DataFrame,
    billing_cycle: DataFrame,
    bureau: int,
    cycle: int,
    rules: SettlementRules = DEFAULT_RULES,
) -> DataFrame:
    """Day summary of the close: in-scope rows grouped by day and traffic keys."""
    scoped = close_scope(grouped_calls, billing_cycle, bureau, cycle, rules)
    return _typed(summarize(scoped, DAY_KEYS, F.lit(cycle // 1000)), DAY_COLUMNS)


def day_from_hours(hour_base: DataFrame) -> DataFrame:
    """Roll an hour summary up to days.

    Sums of sums are exact, and a sum stays null only when every hour is null,
    so this equals grouping the calls by day; minutes are rounded again per day.
    """
    grouped = hour_base.groupBy(*DAY_KEYS, "receive_day").agg(
        *[F.sum(m).alias(m) for m in MEASURES]
    )
    minutes = ceil_minutes("seconds")
    return _typed(
        grouped.withColumns({"bill_minute": minutes, "settle_min": minutes}), DAY_COLUMNS
    )


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def classify(
    summary: DataFrame,
    flags: DataFrame,
    bureau: Column | int,
    rules: SettlementRules = DEFAULT_RULES,
) -> DataFrame:
    """Add ``_class`` (bill, nobill or drop) and ``_sms_only`` to summary rows.

    ``bureau`` may be a literal office or a column, so the same rules classify
    one close or every office at once. Rules per office:

    * mainland (1): Hong Kong parties are dropped; SMS, group, international
      company and switch-loop rows are non-billable.
    * Hong Kong (3): parties without a Hong Kong row are dropped; SMS, group
      and switch-loop rows are non-billable.
    * any other office: nothing is dropped; SMS and group rows are non-billable.
    """
    b = bureau if isinstance(bureau, Column) else F.lit(bureau)
    flagged = with_party_flags(summary, flags, "trans_co", rules)
    sms = _flag(F.col("service_type").isin(*rules.sms_service_types))
    pro = F.col("pro")
    hk = F.col("hk")
    intl = _flag(F.col("trans_co") == rules.international_carrier)
    loop = _flag(
        (F.col("trans_co") == rules.switch_loop_carrier)
        & (F.col("route_id") == rules.switch_loop_route)
    )
    mainland = b == F.lit(rules.mainland_bureau)
    hong_kong = b == F.lit(rules.hong_kong_bureau)
    dropped = F.when(mainland, hk).when(hong_kong, ~hk).otherwise(F.lit(False))
    other_reason = (
        F.when(mainland, pro | intl | loop)
        .when(hong_kong, pro | loop)
        .otherwise(pro)
    )
    cls = (
        F.when(dropped, F.lit(DROP))
        .when(sms | other_reason, F.lit(NOBILL))
        .otherwise(F.lit(BILL))
    )
    return flagged.withColumns({"_class": cls, "_sms_only": sms & ~other_reason}).drop(
        "pro", "hk", "local", "elsewhere"
    )


def _office_route(bureau: Column, rules: SettlementRules) -> Column:
    """The route billable rows take: the office itself for mainland and Hong
    Kong, unchanged for others."""
    return bureau.isin(*rules.close_bureaus)


def billable(
    classified: DataFrame,
    columns: list[str],
    bureau: Column | int,
    rules: SettlementRules = DEFAULT_RULES,
) -> DataFrame:
    """Billable rows with the route rewritten to the office, not regrouped."""
    b = bureau if isinstance(bureau, Column) else F.lit(bureau)
    rows = classified.where(F.col("_class") == BILL).withColumn(
        "route_id",
        F.when(_office_route(b, rules), b.cast("bigint")).otherwise(F.col("route_id")),
    )
    return _typed(rows, columns)


def non_billable(
    classified: DataFrame,
    columns: list[str],
    bureau: Column | int,
    hourly: bool,
    rules: SettlementRules = DEFAULT_RULES,
) -> DataFrame:
    """Non-billable rows with their route kept.

    At hour grain SMS is set aside after the route rewrite, so hour rows that
    are non-billable only as SMS carry the office's route.
    """
    b = bureau if isinstance(bureau, Column) else F.lit(bureau)
    rows = classified.where(F.col("_class") == NOBILL)
    if hourly:
        rows = rows.withColumn(
            "route_id",
            F.when(F.col("_sms_only") & _office_route(b, rules), b.cast("bigint")).otherwise(
                F.col("route_id")
            ),
        )
    return _typed(rows, columns)


def settle_carriers(day_bill: DataFrame, bureau: int, cycle: int) -> DataFrame:
    """Distinct settled carriers of the billable day table, tagged with the slice."""
    return day_bill.select("trans_co").distinct().select(
        F.lit(cycle // 1000).cast("int").alias("settle_month"),
        F.col("trans_co").cast("int").alias("trans_co"),
        F.lit(bureau).cast("int").alias("bureau_id"),
        F.lit(cycle).cast("bigint").alias("billing_cycle_id"),
    )


def run_totals(day_bill: DataFrame) -> DataFrame:
    """Control totals of the billable day table, one row.

    Minutes are unrounded seconds / 60 to six decimals, half up; the fee is
    the sum of both fee sums and is null when either is.
    """
    seconds = F.sum("seconds").cast("decimal(20,0)")
    return day_bill.agg(
        F.count(F.lit(1)).alias("record_number"),
        F.sum("counts").cast("bigint").alias("sum_callnum"),
        (seconds / F.lit(60).cast("decimal(2,0)")).cast("decimal(24,6)").alias("sum_duration"),
        (F.sum("pre_fee") + F.sum("fee")).cast("bigint").alias("sum_fee"),
    )


def close_outputs(
    grouped_calls: DataFrame,
    parties: DataFrame,
    billing_cycle: DataFrame,
    bureau: int,
    cycle: int,
    rules: SettlementRules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """The six summaries of a close, built lazily from the source tables."""
    flags = party_flags(parties, rules)
    day = close_day_base(grouped_calls, billing_cycle, bureau, cycle, rules)
    hour = close_hour_base(grouped_calls, billing_cycle, bureau, cycle, rules)
    day_cls = classify(day, flags, bureau, rules)
    hour_cls = classify(hour, flags, bureau, rules)
    return {
        "day_base": day,
        "hour_base": hour,
        "day_bill": billable(day_cls, DAY_COLUMNS, bureau, rules),
        "day_nobill": non_billable(day_cls, DAY_COLUMNS, bureau, False, rules),
        "hour_bill": billable(hour_cls, HOUR_COLUMNS, bureau, rules),
        "hour_nobill": non_billable(hour_cls, HOUR_COLUMNS, bureau, True, rules),
    }


def balance_check(
    grouped_calls: DataFrame,
    parties: DataFrame,
    billing_cycle: DataFrame,
    bureau: int,
    cycle: int,
    rules: SettlementRules = DEFAULT_RULES,
) -> DataFrame:
    """Base seconds against billable + non-billable + dropped seconds, one row."""
    day = close_day_base(grouped_calls, billing_cycle, bureau, cycle, rules)
    cls = classify(day, party_flags(parties, rules), bureau, rules)

    def part(name: str) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("_class") == name, F.col("seconds"))), F.lit(0)
        ).cast("bigint")

    totals = cls.agg(
        F.coalesce(F.sum("seconds"), F.lit(0)).cast("bigint").alias("base_seconds"),
        part(BILL).alias("bill_seconds"),
        part(NOBILL).alias("nobill_seconds"),
        part(DROP).alias("dropped_seconds"),
    )
    return totals.withColumn(
        "balanced",
        F.col("base_seconds")
        == F.col("bill_seconds") + F.col("nobill_seconds") + F.col("dropped_seconds"),
    )


def day_hour_consistency(
    grouped_calls: DataFrame,
    billing_cycle: DataFrame,
    bureau: int,
    cycle: int,
    rules: SettlementRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare the day summary with its hour summary rolled up per day group.

    Groups are matched null-safely on all day keys; ``minutes_gap`` is the
    extra minutes that rounding per hour adds over rounding per day.
    """
    day = close_day_base(grouped_calls, billing_cycle, bureau, cycle, rules)
    hour = close_hour_base(grouped_calls, billing_cycle, bureau, cycle, rules)
    rolled = hour.groupBy(*DAY_KEYS).agg(
        F.sum("seconds").alias("_hour_seconds"), F.sum("settle_min").alias("_hour_minutes")
    )
    d = day.select(*DAY_KEYS, "seconds", "settle_min").alias("d")
    h = rolled.alias("h")
    cond = [F.col(f"d.{k}").eqNullSafe(F.col(f"h.{k}")) for k in DAY_KEYS]
    matched = d.join(h, cond, "full_outer")
    return matched.agg(
        F.coalesce(F.sum("d.seconds"), F.lit(0)).cast("bigint").alias("day_seconds"),
        F.coalesce(F.sum("h._hour_seconds"), F.lit(0)).cast("bigint").alias("hour_seconds"),
        F.count(
            F.when(~F.col("d.seconds").eqNullSafe(F.col("h._hour_seconds")), F.lit(1))
        ).cast("bigint").alias("mismatched_groups"),
        F.greatest(
            F.coalesce(F.sum("h._hour_minutes"), F.lit(0))
            - F.coalesce(F.sum("d.settle_min"), F.lit(0)),
            F.lit(0),
        ).cast("bigint").alias("minutes_gap"),
    )


def cycle_lookup(settle_months: DataFrame, billing_cycle: DataFrame) -> DataFrame:
    """Per cycle the traffic settles in: its billing-cycle rows and dates when unique."""
    per_cycle = billing_cycle.groupBy("billing_cycle_id").agg(
        F.count(F.lit(1)).alias("cycle_rows"),
        F.min("cycle_begin_date").alias("_begin"),
        F.min("cycle_end_date").alias("_end"),
    )
    months = settle_months.select(
        F.col("settle_month").cast("bigint").alias("billing_cycle_id")
    ).distinct()
    joined = months.join(per_cycle, "billing_cycle_id", "left")
    ok = F.coalesce(F.col("cycle_rows") == 1, F.lit(False))
    return joined.select(
        "billing_cycle_id",
        F.coalesce(F.col("cycle_rows"), F.lit(0)).cast("bigint").alias("cycle_rows"),
        ok.alias("ok"),
        F.when(ok, F.col("_begin")).cast("int").alias("cycle_begin_date"),
        F.when(ok, F.col("_end")).cast("int").alias("cycle_end_date"),
    )


def office_rows(grouped_calls: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """Pre-summed rows for each office that reads their route (mainland and Hong
    Kong rows go to both), with office, cycle and settled carrier."""
    offices = F.when(
        F.col("route_id").isin(*rules.close_bureaus),
        F.array(*[F.lit(b) for b in rules.close_bureaus]),
    ).otherwise(F.array(F.col("route_id").cast("int")))
    return (
        grouped_calls.withColumn("bureau_id", F.explode(offices))
        .withColumn("billing_cycle_id", F.col("settle_month").cast("bigint"))
        .withColumn(
            "trans_co",
            close_settled_carrier("dir", "intrunk_carrier_id", "outtrunk_carrier_id"),
        )
        .withColumnRenamed("dir", "direction")
    )


def late_adjustments(
    calls: DataFrame,
    parties: DataFrame,
    rules: SettlementRules = DEFAULT_RULES,
) -> DataFrame:
    """Billable traffic of each office, cycle and carrier now and as it was closed.

    ``calls`` has the keys of the pre-summed table, ``counts`` and ``seconds``,
    and the same again as ``closed_counts`` and ``closed_seconds`` where the
    traffic was in time, else null. Classes depend on keys
    alone, so one grouping by day serves both closes; minutes are rounded up for
    each day group, in either close from its own seconds. Carriers on which both
    closes agree are left out.
    """
    measures = ["counts", "seconds", "closed_counts", "closed_seconds"]
    day = (
        office_rows(calls, rules)
        .groupBy("bureau_id", "billing_cycle_id", *DAY_KEYS)
        .agg(*[F.sum(m).alias(m) for m in measures])
        .withColumns({"minutes": ceil_minutes("seconds"), "closed_minutes": ceil_minutes("closed_seconds")})
    )
    billed = classify(day, party_flags(parties, rules), F.col("bureau_id"), rules).where(F.col("_class") == BILL)

    def total(measure: str) -> Column:
        return F.coalesce(F.sum(measure), F.lit(0)).cast("bigint")

    totals = billed.groupBy("bureau_id", "billing_cycle_id", "trans_co").agg(
        total("closed_counts").alias("closed_calls"),
        total("closed_seconds").alias("closed_seconds"),
        total("closed_minutes").alias("closed_minutes"),
        total("counts").alias("calls"),
        total("seconds").alias("seconds"),
        total("minutes").alias("minutes"),
    )
    changed = (
        (F.col("calls") != F.col("closed_calls"))
        | (F.col("seconds") != F.col("closed_seconds"))
        | (F.col("minutes") != F.col("closed_minutes"))
    )
    return totals.where(changed).withColumns(
        {
            "bureau_id": F.col("bureau_id").cast("int"),
            "trans_co": F.col("trans_co").cast("int"),
            "extra_minutes": F.col("minutes") - F.col("closed_minutes"),
        }
    )


def all_bureaus_day(
    grouped_calls: DataFrame,
    parties: DataFrame,
    billing_cycle: DataFrame,
    rules: SettlementRules = DEFAULT_RULES,
) -> DataFrame:
    """Billable and non-billable day traffic of every office and cycle in one pass.

    Each row is sent to the offices that read its route (mainland and Hong
    Kong rows to both), then grouped once by office, cycle and day keys and
    classified with the office as a column. Filtering the result on one
    office, cycle and class gives that single close's table.
    """
    in_cycles = grouped_calls.join(
        valid_cycles(billing_cycle),
        F.col("settle_month") == F.col("_valid_cycle"),
        "left_semi",
    )
    rows = office_rows(in_cycles, rules)
    receive_day = F.floor(F.col("billing_cycle_id") / 1000).cast("int")
    day = summarize(rows, ["bureau_id", "billing_cycle_id"] + DAY_KEYS, receive_day)
    cls = classify(day, party_flags(parties, rules), F.col("bureau_id"), rules)
    bureau = F.col("bureau_id")
    kept = cls.where(F.col("_class") != DROP).withColumn(
        "route_id",
        F.when(
            (F.col("_class") == BILL) & _office_route(bureau, rules), bureau.cast("bigint")
        ).otherwise(F.col("route_id")),
    )
    return kept.select(
        F.col("bureau_id").cast("int"),
        F.col("billing_cycle_id").cast("bigint"),
        F.col("_class").alias("class"),
        *[F.col(c).cast(SUMMARY_TYPES[c]).alias(c) for c in DAY_COLUMNS],
    )


def unbilled_traffic(bill_day: DataFrame, items: DataFrame, headers: DataFrame) -> DataFrame:
    """Billable traffic that no statement covers, per office, cycle and carrier.

    ``bill_day`` holds billable day rows of any number of closes (with
    ``bureau_id`` and ``billing_cycle_id``). A carrier is covered in an
    office and cycle when a statement header of that office names it as the
    party and has at least one ledger item of that cycle (items meet headers
    on statement id and office, as in the statement). Traffic is summed per
    office, cycle and carrier first (partial aggregation), so only those
    sums meet the covered set, in an anti join. A null carrier is never
    covered and is reported.
    """
    traffic = bill_day.groupBy("bureau_id", "billing_cycle_id", "trans_co").agg(
        F.count(F.lit(1)).alias("summary_rows"),
        F.sum("counts").alias("counts"),
        F.sum("seconds").alias("seconds"),
        F.sum("settle_min").alias("settle_min"),
    )
    covered = (
        items.select("gen_id", "bureau_id", "billing_cycle_id")
        .join(headers.select("gen_id", "bureau_id", "cust_id"), ["gen_id", "bureau_id"])
        .select(
            F.col("bureau_id").cast("int").alias("_bureau"),
            F.col("billing_cycle_id").cast("bigint").alias("_cycle"),
            F.col("cust_id").alias("_party"),
        )
        .distinct()
    )
    unbilled = traffic.join(
        covered,
        (F.col("bureau_id") == F.col("_bureau"))
        & (F.col("billing_cycle_id") == F.col("_cycle"))
        & (F.col("trans_co") == F.col("_party")),
        "left_anti",
    )
    return unbilled.select(
        F.col("bureau_id").cast("int"),
        F.col("billing_cycle_id").cast("bigint"),
        F.col("trans_co").cast("int"),
        F.col("summary_rows").cast("bigint"),
        F.col("counts").cast("bigint"),
        F.col("seconds").cast("bigint"),
        F.col("settle_min").cast("bigint"),
    )


def statements_without_traffic(
    bill_day: DataFrame, traffic_cycles: DataFrame, items: DataFrame, headers: DataFrame
) -> DataFrame:
    """Statements whose party has no billable traffic in their office and cycle.

    A statement counts for every cycle its items carry, but only cycles in
    ``traffic_cycles`` (one column, ``billing_cycle_id``) are judged, since
    traffic of other cycles is not at hand. Per statement and cycle the
    items are counted; the billable side is reduced to its distinct
    (office, cycle, carrier) keys before the anti join.
    """
    cycles = traffic_cycles.select(F.col("billing_cycle_id").cast("bigint").alias("_cycle")).distinct()
    billed = (
        items.select("gen_id", "bureau_id", F.col("billing_cycle_id").cast("bigint").alias("_cycle"))
        .join(cycles, "_cycle", "left_semi")
        .join(headers.select("gen_id", "bureau_id", "ref_no", "cust_id"), ["gen_id", "bureau_id"])
        .groupBy("bureau_id", "_cycle", "cust_id", "gen_id", "ref_no")
        .agg(F.count(F.lit(1)).alias("items"))
    )
    traffic = bill_day.select(
        F.col("bureau_id").cast("int").alias("_bureau"),
        F.col("billing_cycle_id").cast("bigint").alias("_traffic_cycle"),
        F.col("trans_co").alias("_carrier"),
    ).distinct()
    idle = billed.join(
        traffic,
        (F.col("bureau_id") == F.col("_bureau"))
        & (F.col("_cycle") == F.col("_traffic_cycle"))
        & (F.col("cust_id") == F.col("_carrier")),
        "left_anti",
    )
    return idle.select(
        F.col("bureau_id").cast("int"),
        F.col("_cycle").alias("billing_cycle_id"),
        F.col("cust_id").cast("bigint"),
        F.col("gen_id").cast("bigint"),
        "ref_no",
        F.col("items").cast("bigint"),
    )
