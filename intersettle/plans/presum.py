"""The pre-summed call table that the monthly close starts from.

``renew_presummed`` keeps a stored summary in step with the calls. Only months
whose calls changed are summed and written; the folders of other months are not
touched. Whether a month changed is told by its number of calls and a checksum
of them, which needs one scan without a shuffle of calls. A month is marked as
open before its folder is replaced and as done afterwards, so a stopped run's
months are summed again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intersettle.operators.calls import PRESUM_KEYS, presum, presummed_rows, project_calls
from intersettle.operators.close import MEASURES
from intersettle.session import fresh_folder, path_exists
from intersettle.sinks.parquet import replace_slice
from intersettle.sources.tables import CALL_DETAIL, read_table

MONTHS = "_months"
MONTHS_SCHEMA = "settle_month int, run long, row_count long, checksum decimal(38,0)"
COLUMNS = {**PRESUM_KEYS, **dict.fromkeys(MEASURES, "bigint")}


def _month_states(calls: DataFrame) -> dict[int, tuple]:
    """Number of calls and checksum of each month; one small row for each."""
    rows = presummed_rows(calls)
    states = rows.groupBy("settle_month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("checksum"),
    )
    return {r["settle_month"]: (r["row_count"], r["checksum"]) for r in states.collect()}


def renew_presummed(spark: SparkSession, calls: DataFrame, table: str) -> list[int]:
    """Sum the months of ``calls`` (internal call form) that changed since the last run.

    Returns these months. Months without calls any more become empty.
    """
    log = f"{table}/{MONTHS}"
    known, run = {}, 0
    if path_exists(spark, log):
        newest = spark.read.schema(MONTHS_SCHEMA).parquet(log).groupBy("settle_month").agg(
            F.max("run").alias("run"), F.max_by(F.struct("row_count", "checksum"), "run").alias("state")
        )
        for r in newest.collect():
            known[r["settle_month"]] = tuple(r["state"])
            run = max(run, r["run"])
    current = _month_states(calls)
    changed = sorted(m for m in {*known, *current} if known.get(m) != current.get(m, (0, None)))
    if not changed:
        return []

    def mark(number: int, states: dict[int, tuple]) -> None:
        rows = [(m, number, *states.get(m, (0, None))) for m in changed]
        spark.createDataFrame(rows, MONTHS_SCHEMA).coalesce(1).write.mode("append").parquet(log)

    mark(run + 1, dict.fromkeys(changed, (None, None)))
    kept = [m for m in changed if m in current]
    if kept:
        summed = presum(calls.where(F.col("settle_month").isin(kept)))
        summed.hint("rebalance", "settle_month").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("settle_month").parquet(table)
    for month in set(changed) - set(kept):
        nothing = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in COLUMNS.items()))
        replace_slice(nothing, table, {"settle_month": month})
    mark(run + 2, current)
    return changed


def read_presummed(spark: SparkSession, table: str) -> DataFrame:
    schema = ", ".join(f"{c} {t}" for c, t in COLUMNS.items())
    return spark.read.schema(schema).parquet(table).select(*COLUMNS)


def presum_calls(spark: SparkSession, root: str) -> DataFrame:
    """The call store summed by hour, written by month and read back."""
    table = fresh_folder(spark, "presummed")
    renew_presummed(spark, project_calls(read_table(spark, root, CALL_DETAIL)), table)
    return read_presummed(spark, table)
