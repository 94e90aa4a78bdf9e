"""Structured Streaming versions of the ingest and running-total jobs.

Every query keeps its progress in a checkpoint folder, so a stopped and
restarted query neither loses nor repeats input:

* Deduplication and ingest append to Parquet through the file sink, whose
  commit log makes each micro-batch appear exactly once.
* Running totals keep their aggregation state in the state store and emit,
  per micro-batch, only the keys that changed (update mode). Each batch's
  changes are written to their own ``batch_id=N`` slice, overwritten if the
  batch is replayed, and the current totals are the latest change per key.
  No watermark is set, so late rows still count.

Every ``start_`` function takes ``every``, a trigger interval with which its query
keeps running until it is stopped. Without it, the query processes what has
arrived since the last run and ends, as a scheduled job does.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from intersettle.functions.calls import local_time
from intersettle.operators import loads as load_ops
from intersettle.operators.traffic import row_digests
from intersettle.plans.loads import STORE_COLUMNS
from intersettle.session import is_file
from intersettle.sources.switch_files import RAW_LAYOUT, rejected_lines

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

CALL_COLUMNS = [
    "caller_num", "caller_zone", "caller_province_id", "caller_country_id", "caller_type",
    "caller_carrier_id", "callee_num", "callee_zone", "callee_province_id", "callee_country_id",
    "callee_type", "callee_carrier_id", "outtrunk_carrier_id", "intrunk_carrier_id", "out_trunk",
    "in_trunk", "start_date", "start_hh", "start_miss", "duration", "service_type", "route_type",
    "switch_id", "file_id", "third_num", "trunk_flag", "bearer_service", "trans_param",
    "destination_id", "ca_dest_id", "sell_dest_id", "db_time", "s_destination_id", "route_id",
    "pre_fee", "fee", "calls", "batchid", "rec_type", "process_time", "settle_month",
    "orig_start_time", "trans_co", "direction",
]


def use_disk_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB (on local disk, checkpointed)
    unless the session already names a state store provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet dataset as a stream of arriving files.

    ``path`` is a folder of Parquet files, or one Parquet file; a single file
    is streamed from its folder with a file-name filter, since a stream
    source watches folders.
    """
    stored = spark.read.parquet(path)
    reader = spark.readStream.schema(stored.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def start_all(writers: list[DataStreamWriter], every: str | None = None) -> list[StreamingQuery]:
    """Start the queries together.

    With a trigger interval such as ``"1 minute"`` they keep running and take in
    what arrives until they are stopped; without one they process everything
    there is now, and the call returns when all have ended.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries = [w.trigger(**trigger).start() for w in writers]
    if not every:
        for query in queries:
            query.awaitTermination()
    return queries


# Deduplication -------------------------------------------------------------


def dedup_calls_stream(calls: DataFrame) -> DataFrame:
    """First copy of every call: rows equal in all columns, nulls equal, are one call.

    The state keeps a digest of every call, not its columns.
    """
    digests = row_digests(CALL_COLUMNS)
    return calls.withColumns(digests).dropDuplicates([*digests]).drop(*digests)


def start_dedup(calls: DataFrame, output: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    use_disk_state(calls.sparkSession)
    writer = (
        dedup_calls_stream(calls)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return start_all([writer], every)[0]


# Running totals -------------------------------------------------------------


def carrier_totals_stream(calls: DataFrame) -> DataFrame:
    """Rows, calls and seconds per settled carrier and settlement month."""
    return (
        calls.where(F.col("trans_co").isNotNull())
        .groupBy("trans_co", "settle_month")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum("calls").cast("bigint").alias("calls"),
            F.sum("duration").cast("bigint").alias("seconds"),
        )
    )


def call_time(calls: DataFrame) -> DataFrame:
    """Calls with ``call_time``, the local time in ``orig_start_time``; rows without one dropped."""
    return calls.withColumn("call_time", local_time("orig_start_time")).where(F.col("call_time").isNotNull())


def hourly_traffic_stream(calls: DataFrame) -> DataFrame:
    """Rows and seconds per call hour and settled carrier."""
    return (
        call_time(calls)
        .where(F.col("trans_co").isNotNull())
        .groupBy(F.window("call_time", "1 hour").alias("w"), "trans_co")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum("duration").cast("bigint").alias("seconds"),
        )
        .select(F.col("w.start").alias("window_start"), "trans_co", "row_count", "seconds")
    )


def changelog_writer(output: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing a batch's changed rows to its own slice."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return write


def start_running_totals(
    aggregated: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_writer(output))
    )
    return start_all([writer], every)[0]


def latest_totals(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """Current totals: the change of the highest batch per key."""
    changes = spark.read.parquet(output)
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return changes.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{c}") for c in values])


# Ingest of switch lines ------------------------------------------------------


def start_ingest(
    lines: DataFrame,
    store: str,
    quarantine: str,
    checkpoint: str,
    write_partitions: int | None = None,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Two queries over the arriving lines, running side by side: valid calls
    appended to the store partitioned by ``settle_month``, invalid lines to the
    quarantine."""
    rows = load_ops.with_settled_carrier(load_ops.parsed_calls(lines)).select(*STORE_COLUMNS)
    if write_partitions:
        # Round-robin, not by month: one month may hold most of a batch.
        rows = rows.repartition(write_partitions)
    store_writer = (
        rows.writeStream.format("parquet")
        .option("path", store)
        .option("checkpointLocation", f"{checkpoint}/store")
        .partitionBy("settle_month")
        .outputMode("append")
    )
    rejects = rejected_lines(lines, RAW_LAYOUT, keep=["file_name"])
    quarantine_writer = (
        rejects.writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .outputMode("append")
    )
    return start_all([store_writer, quarantine_writer], every)
