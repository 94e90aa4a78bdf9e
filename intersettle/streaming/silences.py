"""Hours in which a switch is silent, watched over the stream of stored calls.

A silence is a stretch of more than ``hours`` between two neighbouring call times
of a switch. It often means that a switch file was lost.

What the stream has to remember is small. Time is cut into slots of ``hours``
length, and for each switch and slot only the first and last call time are kept:
no silence fits between two calls of one slot, so these two decide everything.
Minimum and maximum do not depend on the order of arrival, so a late call splits,
shortens or removes a silence reported before, and repeated calls change nothing.
A busy switch is combined inside each task before its few slots meet.

Every micro-batch merges its slots into those of the batch before and writes them
with all silences as a new version. A batch that is replayed after a restart
writes the same version again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from intersettle.session import delete_folder
from intersettle.streaming.jobs import call_time, start_all

DEFAULT_HOURS = 6
SLOTS, SILENCES = "slots", "silences"
#: Finished versions that stay readable while new ones are written.
KEPT_VERSIONS = 3


def call_slots(calls: DataFrame, hours: int) -> DataFrame:
    """First and last call time of each switch in each slot."""
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = F.timestamp_diff("SECOND", start, F.col("call_time"))
    return (
        call_time(calls)
        .groupBy("switch_id", F.floor(seconds / F.lit(hours * 3600)).alias("slot"))
        .agg(F.min("call_time").alias("first_call"), F.max("call_time").alias("last_call"))
    )


def merge_slots(slots: DataFrame) -> DataFrame:
    return slots.groupBy("switch_id", "slot").agg(
        F.min("first_call").alias("first_call"), F.max("last_call").alias("last_call")
    )


def silences(slots: DataFrame, hours: int) -> DataFrame:
    """Stretches of more than ``hours`` between the slots of a switch.

    A switch has a few slots for each day, however many calls it has.
    """
    before = F.lag("last_call").over(Window.partitionBy("switch_id").orderBy("slot"))
    length = F.timestamp_diff("SECOND", F.col("silent_from"), F.col("silent_until"))
    return (
        slots.select("switch_id", before.alias("silent_from"), F.col("first_call").alias("silent_until"))
        .withColumn("seconds", length.cast("bigint"))
        .where(F.col("seconds") > hours * 3600)
    )


def _versions(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the completely written versions under ``folder``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder}/version=*/_SUCCESS")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in fs.globStatus(path) or [])


def version_writer(output: str, hours: int) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that merges a batch and writes the next version."""
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        slots = call_slots(batch, hours)
        earlier = [v for v in _versions(spark, f"{output}/{SLOTS}") if v < batch_id]
        if earlier:
            slots = merge_slots(spark.read.parquet(f"{output}/{SLOTS}/version={earlier[-1]}").unionByName(slots))
        folders = [f"{output}/{kind}/version={batch_id}" for kind in (SLOTS, SILENCES)]
        slots.write.mode("overwrite").parquet(folders[0])
        silences(spark.read.parquet(folders[0]), hours).write.mode("overwrite").parquet(folders[1])
        written.extend(folders)
        while len(written) > 2 * KEPT_VERSIONS:
            delete_folder(spark, written.pop(0))

    return write


def start_silences(
    calls: DataFrame, output: str, checkpoint: str, hours: int = DEFAULT_HOURS, every: str | None = None
) -> StreamingQuery:
    """Watch a stream of stored calls; with ``every``, until it is stopped."""
    writer = (
        calls.select("switch_id", "orig_start_time")
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(version_writer(output, hours))
    )
    return start_all([writer], every)[0]


def current_silences(spark: SparkSession, output: str) -> DataFrame:
    """The silences as the newest finished batch has them."""
    schema = "switch_id int, silent_from timestamp_ntz, silent_until timestamp_ntz, seconds bigint"
    versions = _versions(spark, f"{output}/{SILENCES}")
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{output}/{SILENCES}/version={versions[-1]}")
