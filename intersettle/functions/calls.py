"""Column expressions over call records.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from intersettle.rules import DEFAULT_RULES, SettlementRules


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def close_settled_carrier(direction, intrunk, outtrunk) -> Column:
    """Carrier a call is settled with under the close's rule.

    Directions 2 and 3 settle with the out-trunk carrier; every other
    direction, unknown ones included, settles with the in-trunk carrier.
    """
    d = _col(direction)
    return F.when(d.isin(2, 3), _col(outtrunk)).otherwise(_col(intrunk))


def detail_settled_carrier(
    direction, intrunk, outtrunk, rules: SettlementRules = DEFAULT_RULES
) -> Column:
    """Carrier a call is settled with under the detail job's rule.

    Directions 1 and 4 settle with the in-trunk carrier, 2 and 3 with the
    out-trunk carrier, and an unknown direction gives the placeholder carrier.
    """
    d = _col(direction)
    return (
        F.when(d.isin(1, 4), _col(intrunk))
        .when(d.isin(2, 3), _col(outtrunk))
        .otherwise(F.lit(rules.unknown_direction_carrier))
    )


def date_text_part(start_date, index: int) -> Column:
    """Part ``index`` (0-based) of a ``dd-MM-yyyy`` date split on '-', as text.

    A missing part is null; leading zeros are kept.
    """
    return F.get(F.split(_col(start_date), "-"), index)


def date_int_part(start_date, index: int) -> Column:
    """Part ``index`` of the date text as an integer, null when not a number."""
    return date_text_part(start_date, index).try_cast("int")


def call_date_number(start_date) -> Column:
    """The call day of a ``dd-MM-yyyy`` text as a ``yyyyMMdd`` integer.

    Null when the text is not a real calendar date.
    """
    d = F.try_to_timestamp(_col(start_date), F.lit("dd-MM-yyyy"))
    return F.when(
        d.isNotNull(),
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int"),
    )


def local_time(text) -> Column:
    """The local time in a yyyyMMddHHmmss text, null when it is no such time.

    It is put together from its parts, so no time zone shifts or loses hours
    when clocks change.
    """
    text = _col(text)
    starts_and_lengths = [(1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2)]
    parts = [F.substring(text, start, n).try_cast("int") for start, n in starts_and_lengths]
    return F.when(
        text.rlike("^[0-9]{12}[0-5][0-9]\\z"),
        F.try_make_timestamp_ntz(*parts[:5], parts[5].cast("decimal(16,6)")),
    )


def receive_month_text(settle_month) -> Column:
    """The first six characters of the cycle id: its ``yyyyMM`` as text."""
    return F.substring(_col(settle_month).cast("string"), 1, 6)


def cycle_month(cycle) -> Column:
    """The ``yyyyMM`` month of a nine-digit cycle id, as an integer."""
    return F.floor(_col(cycle) / 1000).cast("int")


def ceil_minutes(seconds) -> Column:
    """Whole minutes rounded up from seconds; null stays null."""
    return F.ceil(_col(seconds) / F.lit(60.0)).cast("bigint")


def fractional_minutes(seconds) -> Column:
    """Minutes from seconds without rounding."""
    return (_col(seconds) / F.lit(60.0)).cast("double")
