"""Reports over the call store, the destination codes and partner statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intersettle.operators import destinations as dest_ops
from intersettle.operators import graph as graph_ops
from intersettle.operators import peers as peer_ops
from intersettle.operators import terms as term_ops
from intersettle.operators import traffic as ops
from intersettle.session import checkpoint_root, fresh_folder
from intersettle.sinks.parquet import materialize, open_files, passing_tables, write_new
from intersettle.sources.tables import (
    CALL_DETAIL,
    DEST_CODE,
    DOCUMENTS,
    GROUPED_CALLS,
    PEER_ACCOUNT,
    SETTLE_PARTY,
    read_table,
)


def _calls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CALL_DETAIL)


def carrier_monthly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Rows, calls, seconds, billed minutes and fees per carrier and month."""
    return ops.carrier_monthly(_calls(spark, root))


def top_carriers_by_minutes(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The carriers with most seconds in each settlement month."""
    return ops.top_carriers(_calls(spark, root), k)


def late_calls(spark: SparkSession, root: str) -> DataFrame:
    """Calls settled after their call month."""
    return ops.late_calls(_calls(spark, root))


def hourly_load_profile(spark: SparkSession, root: str) -> DataFrame:
    """Traffic per switch and hour of day."""
    return ops.hourly_profile(_calls(spark, root))


def unknown_carriers(spark: SparkSession, root: str) -> DataFrame:
    """Settled carriers missing from the party table."""
    return ops.unknown_carriers(_calls(spark, root), read_table(spark, root, SETTLE_PARTY))


def duplicate_calls(spark: SparkSession, root: str) -> DataFrame:
    """Files that hold the same call more than once."""
    return ops.duplicate_files(_calls(spark, root))


def grouped_calls_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pre-summed rows with their copy counts."""
    return ops.grouped_dedup(read_table(spark, root, GROUPED_CALLS))


def call_store_quality(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Failing rows per check; the failing rows go to a quarantine table
    partitioned by check, each distinct failing row once with the number of
    stored rows it stands for.

    The per-check counts are observed while the quarantine is written, so
    the failures are computed once and not read back.
    """
    from pyspark.sql import Observation

    quarantine = quarantine or fresh_folder(spark, "quality")
    observed = Observation()
    counts = [
        F.coalesce(F.sum(F.when(F.col("check") == name, F.col("occurrences"))), F.lit(0)).alias(name)
        for name in ops.QUALITY_CHECKS
    ]
    with passing_tables(spark):
        failures = ops.quality_failures(
            _calls(spark, root), read_table(spark, root, SETTLE_PARTY), read_table(spark, root, DEST_CODE)
        )
        # Rebalanced by check: adaptive execution merges the sparse failures of
        # many tasks into files of a useful size and splits a check that fails
        # on most rows.
        rebalanced = failures.observe(observed, *counts).hint("rebalance", "check")
        with open_files(spark, len(ops.QUALITY_CHECKS)):
            rebalanced.write.mode("errorifexists").partitionBy("check").parquet(quarantine)
    metrics = observed.get
    return spark.createDataFrame(
        [(name, int(metrics[name])) for name in ops.QUALITY_CHECKS], "check string, failing_rows bigint"
    )


def approx_distinct_callers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct callers per carrier and month."""
    return ops.approx_distinct_callers(_calls(spark, root))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate duration percentiles per service type."""
    return ops.approx_duration_quantiles(_calls(spark, root))


def audit_sample_calls(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A reproducible one-percent sample of stored calls."""
    return ops.audit_sample(_calls(spark, root), fraction, seed)


def destination_at_call_time(spark: SparkSession, root: str) -> DataFrame:
    """The destination version valid on each call day."""
    return dest_ops.destination_at_call_time(_calls(spark, root), read_table(spark, root, DEST_CODE))


def destination_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Traffic per settlement month and valid destination name."""
    return dest_ops.destination_traffic(_calls(spark, root), read_table(spark, root, DEST_CODE))


def enrich_calls(spark: SparkSession, root: str) -> DataFrame:
    """Calls with carrier name and valid destination name."""
    return dest_ops.enrich_calls(
        _calls(spark, root), read_table(spark, root, SETTLE_PARTY), read_table(spark, root, DEST_CODE)
    )


def dest_code_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Destination versions with overlapping validity."""
    return dest_ops.overlapping_versions(read_table(spark, root, DEST_CODE))


def peer_account_clean(spark: SparkSession, root: str) -> DataFrame:
    """Delivered peer statements without repeats, trimmed and typed."""
    return peer_ops.clean_peer_statements(read_table(spark, root, PEER_ACCOUNT))


def peer_account_compare(spark: SparkSession, root: str) -> DataFrame:
    """Partner-declared calls and minutes against ours."""
    return peer_ops.compare_with_peers(_calls(spark, root), read_table(spark, root, PEER_ACCOUNT))


def peer_disputes(spark: SparkSession, root: str) -> DataFrame:
    """Carrier cycles whose declared minutes differ from ours."""
    return peer_ops.disputes(_calls(spark, root), read_table(spark, root, PEER_ACCOUNT))


def top_terms(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Most frequent terms by document count.

    The term counts are stored as Parquet under the session's checkpoint
    folder, so the ranking and the count left over read them without
    rescanning the documents.
    """
    counts = materialize(term_ops.term_counts(read_table(spark, root, DOCUMENTS)), "term-counts")
    return term_ops.rank_terms(counts, k)


def carrier_transit_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected transit networks of carriers."""
    return graph_ops.transit_components(_calls(spark, root))


def sql_over_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the call store and dimensions as views and answer in SQL."""
    _calls(spark, root).select(
        "settle_month", "service_type", "duration", "trans_co", "s_destination_id"
    ).createOrReplaceTempView("call_detail")
    read_table(spark, root, SETTLE_PARTY).select("cust_id", "cust_name").createOrReplaceTempView(
        "settle_party"
    )
    read_table(spark, root, DEST_CODE).select("destination_id", "destination_name").createOrReplaceTempView(
        "dest_code"
    )
    return spark.sql(TRAFFIC_BY_SERVICE_SQL)


# Traffic per settlement month and service type, with how many calls have a
# known carrier and a known destination.
TRAFFIC_BY_SERVICE_SQL = """
SELECT c.settle_month,
       c.service_type,
       count(*) AS call_rows,
       CAST(sum(c.duration) AS BIGINT) AS duration_sum,
       count_if(p.cust_id IS NOT NULL) AS known_carrier_rows,
       count_if(d.destination_id IS NOT NULL) AS known_destination_rows
FROM call_detail c
LEFT JOIN (SELECT DISTINCT cust_id FROM settle_party WHERE cust_id IS NOT NULL) p
       ON c.trans_co = p.cust_id
LEFT JOIN (SELECT DISTINCT destination_id FROM dest_code) d
       ON c.s_destination_id = d.destination_id
GROUP BY c.settle_month, c.service_type
"""


def sink_parquet_append(spark: SparkSession, root: str, max_files: int = 50) -> DataFrame:
    """Append the call store twice to a new folder partitioned by month, each
    append writing at most ``max_files`` files; rows per month afterwards."""
    from intersettle.sinks.parquet import append

    target = fresh_folder(spark, "append")
    calls = _calls(spark, root)
    for _ in range(2):
        append(calls, target, ["settle_month"], max_files)
    return spark.read.parquet(target).groupBy("settle_month").agg(
        F.count(F.lit(1)).alias("row_count")
    ).select(F.col("settle_month").cast("int"), "row_count")


def sink_text(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Export peer statements as JSON lines into a new folder and read them back."""
    peer = read_table(spark, root, PEER_ACCOUNT)
    target = target or fresh_folder(spark, "peer-json")
    write_new(peer, target, num_files=None, fmt="json")
    return spark.read.schema(peer.schema).json(target)


def minutes_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-cycle settled minutes per carrier from past cycles."""
    from intersettle.operators.forecast import carrier_forecasts

    return carrier_forecasts(_calls(spark, root), read_table(spark, root, GROUPED_CALLS))


def call_pattern_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Carriers clustered by hourly and SMS traffic profile, with outliers marked."""
    from intersettle.operators.patterns import carrier_profiles, cluster_carriers

    checkpoint_root(spark)
    return cluster_carriers(carrier_profiles(_calls(spark, root)).checkpoint(), k)
