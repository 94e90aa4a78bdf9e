"""Traffic and data-quality reports over the call store.

All are single aggregations (with map-side partial aggregation, so a hot
carrier or a heavily repeated row is combined before the shuffle) or
aggregations followed by a broadcast join to a fixed-size dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intersettle.functions.calls import call_date_number, ceil_minutes, cycle_month
from intersettle.rules import DEFAULT_RULES, SettlementRules
from intersettle.sinks.parquet import materialize


# Checks of the call store, in report order.
QUALITY_CHECKS = [
    "bad_start_date",
    "bad_hour",
    "negative_duration",
    "unknown_direction",
    "null_trans_co",
    "unknown_carrier",
    "null_destination",
    "unknown_destination",
    "settled_early",
    "repeated_row",
]


def known_ids(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Distinct non-null ids of a dimension.

    Its size estimate is the dimension scan's, so Spark broadcasts it while
    the dimension is under the broadcast threshold.
    """
    return df.where(F.col(column).isNotNull()).select(F.col(column).alias(alias)).distinct()


def carrier_monthly(calls: DataFrame) -> DataFrame:
    """Rows, calls, seconds, billed minutes and fees per settled carrier and month."""
    grouped = calls.where(F.col("trans_co").isNotNull()).groupBy("trans_co", "settle_month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("calls").cast("bigint").alias("calls"),
        F.sum("duration").cast("bigint").alias("seconds"),
        F.sum("pre_fee").cast("bigint").alias("pre_fee"),
        F.sum("fee").cast("bigint").alias("fee"),
    )
    return grouped.select(
        "trans_co",
        "settle_month",
        "row_count",
        "calls",
        "seconds",
        ceil_minutes("seconds").alias("billed_minutes"),
        "pre_fee",
        "fee",
    )


def top_carriers(calls: DataFrame, k: int = 10, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """The ``k`` carriers with most seconds per settlement month.

    Seconds are summed per month and carrier first; the ranking window then
    sees one row per carrier of a month, a set bounded by the carrier list.
    """
    tc = F.col("trans_co")
    per_carrier = (
        calls.where(tc.isNotNull() & (tc != rules.unknown_direction_carrier))
        .groupBy("settle_month", "trans_co")
        .agg(F.sum("duration").cast("bigint").alias("seconds"))
    )
    order = Window.partitionBy("settle_month").orderBy(
        F.col("seconds").desc_nulls_last(), F.col("trans_co").asc()
    )
    ranked = per_carrier.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "settle_month", F.col("rank").cast("int"), "trans_co", "seconds"
    )


def late_calls(calls: DataFrame) -> DataFrame:
    """Calls settled after the month they were made, per settle and call month."""
    day = call_date_number(F.col("start_date"))
    month = F.floor(day / 100).cast("int")
    keyed = calls.select("settle_month", "duration", month.alias("call_month"))
    late = keyed.where(
        F.col("call_month").isNotNull() & (F.col("call_month") < cycle_month(F.col("settle_month")))
    )
    return late.groupBy("settle_month", "call_month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("duration").cast("bigint").alias("seconds"),
    )


def hourly_profile(calls: DataFrame) -> DataFrame:
    """Rows, seconds and mean duration per switch and hour of day."""
    return calls.groupBy("switch_id", "start_hh").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("duration").cast("bigint").alias("seconds"),
        (F.sum("duration") / F.count("duration")).cast("double").alias("mean_duration"),
    )


def unknown_carriers(calls: DataFrame, parties: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """Settled carriers the party table does not know, with their traffic."""
    tc = F.col("trans_co")
    candidates = calls.where(tc.isNotNull() & (tc != rules.unknown_direction_carrier))
    unknown = candidates.join(
        known_ids(parties, "cust_id", "_party"), tc == F.col("_party"), "left_anti"
    )
    return unknown.groupBy("trans_co").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("duration").cast("bigint").alias("seconds"),
        F.min("settle_month").alias("first_month"),
        F.max("settle_month").alias("last_month"),
    )


def row_copies(df: DataFrame) -> DataFrame:
    """Each distinct row once with ``copies``, its number of occurrences.

    Grouping by every column treats nulls as equal; partial aggregation
    collapses copies inside each task, so even a row repeated across a third
    of the table is counted without one task receiving all its copies.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def row_digests(columns: list[str]) -> dict[str, Column]:
    """Two columns that are equal just for rows equal in ``columns``, nulls being equal.

    Together they are a 128-bit digest, a fraction of a row to shuffle or keep. It
    includes which columns are null, as hashes pass over nulls.
    """
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return {f"_digest_{i}": F.xxhash64(F.lit(i), nulls, *columns) for i in range(2)}


def distinct_calls(calls: DataFrame, *needed: Column | str) -> DataFrame:
    """The ``needed`` columns of every distinct row; only they and a digest are shuffled."""
    digests = row_digests(calls.columns)
    rows = calls.select(*needed, *[digest.alias(name) for name, digest in digests.items()])
    return rows.dropDuplicates([*digests]).drop(*digests)


def duplicate_files(calls: DataFrame) -> DataFrame:
    """Files holding the same call more than once."""
    digests = row_digests(calls.columns)
    copies = calls.select("file_id", *[digest.alias(name) for name, digest in digests.items()])
    per_file = copies.groupBy("file_id", *digests).agg(F.count(F.lit(1)).alias("copies")).groupBy("file_id").agg(
        F.sum("copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per_file.withColumn(
        "extra_copies", (F.col("row_count") - F.col("distinct_rows")).cast("bigint")
    ).where(F.col("extra_copies") > 0)


def grouped_dedup(grouped_calls: DataFrame) -> DataFrame:
    """The pre-summed call table without exact repeats, with copy counts."""
    return row_copies(grouped_calls)


def failed_checks(
    calls: DataFrame, parties: DataFrame, destinations: DataFrame, rules: SettlementRules = DEFAULT_RULES
) -> DataFrame:
    """Every call with ``_failed``, the array of row checks it fails."""
    known_party = known_ids(parties, "cust_id", "_party")
    known_dest = known_ids(destinations, "destination_id", "_dest")
    flagged = (
        calls.join(known_party, F.col("trans_co") == F.col("_party"), "left")
        .join(known_dest, F.col("s_destination_id") == F.col("_dest"), "left")
    )
    day = call_date_number(F.col("start_date"))
    tc = F.col("trans_co")
    checks: dict[str, Column] = {
        "bad_start_date": day.isNull(),
        "bad_hour": F.col("start_hh").isNull() | ~F.col("start_hh").between(0, 23),
        "negative_duration": F.coalesce(F.col("duration") < 0, F.lit(False)),
        "unknown_direction": F.coalesce(~F.col("direction").between(1, 4), F.lit(True)),
        "null_trans_co": tc.isNull(),
        "unknown_carrier": tc.isNotNull()
        & (tc != rules.unknown_direction_carrier)
        & F.col("_party").isNull(),
        "null_destination": F.col("s_destination_id").isNull(),
        "unknown_destination": F.col("s_destination_id").isNotNull() & F.col("_dest").isNull(),
        "settled_early": F.coalesce(
            cycle_month(F.col("settle_month")) < F.floor(day / 100), F.lit(False)
        ),
    }
    names = F.array_compact(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    )
    return flagged.withColumn("_failed", names).drop("_party", "_dest")


def quality_failures(
    calls: DataFrame, parties: DataFrame, destinations: DataFrame, rules: SettlementRules = DEFAULT_RULES
) -> DataFrame:
    """Failing rows with the name of the check and ``occurrences``, the
    number of stored rows each quarantine row stands for.

    A distinct row appears once per failed check with ``occurrences`` its
    copies, and once under ``repeated_row`` with its copies beyond the first,
    so a row repeated a billion times is still a few quarantine rows.

    Copies are found by a hash of the row. Only rows whose hash occurs more
    than once are then grouped by all columns, which also tells apart
    different rows with one hash; the others are checked as they are read.
    Grouping every row would hold whole rows of a task in memory.
    """
    keyed = calls.withColumn("_key", F.xxhash64(*calls.columns))
    hashes = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("copies"))
    # Stored, so that Spark knows its size and sends a short list to all tasks.
    shared = materialize(hashes.where(F.col("copies") > 1).select("_key"), "repeated-calls")
    single = (
        failed_checks(keyed, parties, destinations, rules)
        .where(F.size("_failed") > 0)
        .join(shared, "_key", "left_anti")
        .drop("_key")
        .withColumn("copies", F.lit(1).cast("bigint"))
    )
    grouped = row_copies(keyed.join(shared, "_key", "left_semi").drop("_key"))
    per_row = single.unionByName(failed_checks(grouped, parties, destinations, rules))
    entry_type = "array<struct<check:string,occurrences:bigint>>"
    row_checks = F.transform(
        "_failed",
        lambda name: F.struct(name.alias("check"), F.col("copies").cast("bigint").alias("occurrences")),
    )
    repeated = F.when(
        F.col("copies") > 1,
        F.array(
            F.struct(
                F.lit("repeated_row").alias("check"),
                (F.col("copies") - 1).cast("bigint").alias("occurrences"),
            )
        ),
    ).otherwise(F.array().cast(entry_type))
    return per_row.select(
        F.explode(F.concat(row_checks.cast(entry_type), repeated)).alias("_entry"),
        *[F.col(c) for c in calls.columns],
    ).select("_entry.check", "_entry.occurrences", *calls.columns)


def quality_counts(failures: DataFrame) -> DataFrame:
    """Failing rows per check, every check listed, zeros included."""
    spark = failures.sparkSession
    checks = spark.createDataFrame([(c,) for c in QUALITY_CHECKS], "check string")
    counts = failures.groupBy("check").agg(F.sum("occurrences").alias("failing_rows"))
    return F.broadcast(checks).join(counts, "check", "left").select(
        "check", F.coalesce(F.col("failing_rows"), F.lit(0)).cast("bigint").alias("failing_rows")
    )


def approx_distinct_callers(calls: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct calling numbers per settled carrier and month (HyperLogLog++)."""
    return (
        calls.where(F.col("trans_co").isNotNull())
        .groupBy("trans_co", "settle_month")
        .agg(F.approx_count_distinct("caller_num", rsd).cast("double").alias("approx_callers"))
    )


def approx_duration_quantiles(calls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of duration per service type.

    Each value is an observed duration whose rank is within n / accuracy of
    the exact rank.
    """
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    grouped = (
        calls.where(F.col("duration").isNotNull())
        .groupBy("service_type")
        .agg(F.count("duration").alias("n"), q.alias("_q"))
    )
    return grouped.select(
        "service_type",
        F.col("n").cast("bigint"),
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def audit_sample(calls: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Each call kept independently with probability ``fraction``.

    A call is drawn by a hash of the seed, its file and its row in the file, so
    a seed gives the same sample however the input is split into tasks.
    ``calls`` must come straight from stored files.
    """
    draw = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    steps = 1_000_000_000
    return calls.where(F.pmod(draw, F.lit(steps)) < round(fraction * steps))
