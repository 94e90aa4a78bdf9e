"""Streaming jobs run over the stored tables as arriving input.

Each function streams one table through its query until all of it is
processed and returns the query's result table. Checkpoints and outputs go
to new folders under the session's checkpoint root; a caller resuming a job
passes the same folders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intersettle.plans.loads import STORE_COLUMNS
from intersettle.session import fresh_folder
from intersettle.sources.tables import CALL_DETAIL, SWITCH_LINES, table_path
from intersettle.streaming import jobs
from intersettle.streaming import silences as watch


def dedup_calls(
    spark: SparkSession, root: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Distinct calls of the call store, deduplicated as a stream."""
    output = output or fresh_folder(spark, "dedup")
    checkpoint = checkpoint or fresh_folder(spark, "dedup-checkpoint")
    jobs.start_dedup(jobs.read_stream(spark, table_path(root, CALL_DETAIL)), output, checkpoint)
    return spark.read.parquet(output).select(*jobs.CALL_COLUMNS)


def carrier_running_totals(
    spark: SparkSession, root: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Running rows, calls and seconds per carrier and month."""
    output = output or fresh_folder(spark, "carrier-totals")
    checkpoint = checkpoint or fresh_folder(spark, "carrier-totals-checkpoint")
    stream = jobs.carrier_totals_stream(jobs.read_stream(spark, table_path(root, CALL_DETAIL)))
    jobs.start_running_totals(stream, output, checkpoint)
    return jobs.latest_totals(spark, output, ["trans_co", "settle_month"]).select(
        "trans_co", "settle_month", "row_count", "calls", "seconds"
    )


def hourly_traffic(
    spark: SparkSession, root: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Running rows and seconds per call hour and carrier."""
    output = output or fresh_folder(spark, "hourly")
    checkpoint = checkpoint or fresh_folder(spark, "hourly-checkpoint")
    stream = jobs.hourly_traffic_stream(jobs.read_stream(spark, table_path(root, CALL_DETAIL)))
    jobs.start_running_totals(stream, output, checkpoint)
    return jobs.latest_totals(spark, output, ["window_start", "trans_co"]).select(
        F.col("window_start").cast("timestamp_ntz"), "trans_co", "row_count", "seconds"
    )


def ingest_switch_lines(
    spark: SparkSession,
    root: str,
    store: str | None = None,
    quarantine: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Switch lines ingested as a stream; returns the stored calls."""
    store = store or fresh_folder(spark, "stream-store")
    quarantine = quarantine or fresh_folder(spark, "stream-quarantine")
    checkpoint = checkpoint or fresh_folder(spark, "stream-ingest-checkpoint")
    lines = jobs.read_stream(spark, table_path(root, SWITCH_LINES))
    jobs.start_ingest(lines, store, quarantine, checkpoint)
    return spark.read.parquet(store).select(*STORE_COLUMNS)


def switch_silences(
    spark: SparkSession, root: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Hours in which a switch is silent, after the whole call store has streamed by."""
    output = output or fresh_folder(spark, "silences")
    checkpoint = checkpoint or fresh_folder(spark, "silences-checkpoint")
    watch.start_silences(jobs.read_stream(spark, table_path(root, CALL_DETAIL)), output, checkpoint)
    return watch.current_silences(spark, output)
