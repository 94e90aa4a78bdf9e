"""Settlement parties: per-party billing flags and the excluded-party set.

The party table may list a carrier more than once, with different offices or
codes, and may hold rows without an id. Every operator here first reduces it
to one row per non-null id, so that joining calls to it never multiplies
traffic and a null id never empties a NOT IN test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intersettle.rules import DEFAULT_RULES, SettlementRules


def party_flags(parties: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """One row of billing flags per settlement party id.

    pro: some row's code begins with the group prefix (exact case, untrimmed).
    hk: some row is located at Hong Kong. local: some row is at the mainland.
    elsewhere: some row is located anywhere but the mainland.
    """
    is_pro = F.coalesce(
        F.col("cust_code").startswith(rules.group_code_prefix), F.lit(False)
    )
    loc = F.col("cust_location")
    return (
        parties.where(F.col("cust_id").isNotNull())
        .groupBy("cust_id")
        .agg(
            F.bool_or(is_pro).alias("pro"),
            F.coalesce(F.bool_or(loc == rules.hong_kong_bureau), F.lit(False)).alias("hk"),
            F.coalesce(F.bool_or(loc == rules.mainland_bureau), F.lit(False)).alias("local"),
            F.coalesce(
                F.bool_or(loc != rules.mainland_bureau), F.lit(False)
            ).alias("elsewhere"),
            F.count(F.lit(1)).alias("row_count"),
        )
    )


def excluded_parties(
    parties: DataFrame, bureau: int = 1, rules: SettlementRules = DEFAULT_RULES
) -> DataFrame:
    """Party ids excluded from an office's billing.

    A party is excluded when some row of it is a group carrier or is located
    at another office than ``bureau``. This is the distinct union of the two
    sets, computed in one grouping pass.
    """
    is_pro = F.coalesce(
        F.col("cust_code").startswith(rules.group_code_prefix), F.lit(False)
    )
    other_office = F.coalesce(F.col("cust_location") != bureau, F.lit(False))
    return (
        parties.where(F.col("cust_id").isNotNull() & (is_pro | other_office))
        .select("cust_id")
        .distinct()
    )


def party_location_conflicts(parties: DataFrame) -> DataFrame:
    """Parties listed more than once, with the offices and codes of their rows."""
    return (
        parties.where(F.col("cust_id").isNotNull())
        .groupBy("cust_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.array_sort(F.collect_set("cust_location")).alias("locations"),
            F.array_sort(F.collect_set("cust_code")).alias("codes"),
        )
        .where(F.col("row_count") >= 2)
        .withColumn(
            "conflict", (F.size("locations") > 1) | (F.size("codes") > 1)
        )
    )


def with_party_flags(
    df: DataFrame,
    flags: DataFrame,
    carrier_col: str = "trans_co",
    rules: SettlementRules = DEFAULT_RULES,
) -> DataFrame:
    """Attach the party flags of ``carrier_col`` to every row; unknown parties get false.

    ``flags`` has one row per id, so the left join keeps the row count. Its
    size estimate is that of the party table it aggregates, so Spark
    broadcasts it while the party table is under the broadcast threshold and
    shuffles both sides otherwise.
    """
    slim = flags.select(
        F.col("cust_id").alias("_party_id"), "pro", "hk", "local", "elsewhere"
    )
    joined = df.join(slim, F.col(carrier_col) == F.col("_party_id"), "left")
    return joined.drop("_party_id").fillna(
        False, subset=["pro", "hk", "local", "elsewhere"]
    )
