"""Replacing redelivered switch files in a call store.

A switch sends a file again when the first delivery was damaged or incomplete.
``repair_store`` takes the new lines and makes store and files agree: every
stored call of a delivered file goes, every valid new line comes in.

The store is a table of loads (``intersettle.sinks.loads``). Only loads that hold
a delivered file are written anew, without its calls; the new load replaces them
in one step. A repair that stops halfway leaves the store as it was, and running
a repair twice gives the same store as running it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intersettle.operators.calls import project_calls
from intersettle.operators.close import PARTY_COLUMNS
from intersettle.operators.loads import with_settled_carrier
from intersettle.session import fresh_folder
from intersettle.sinks.loads import (
    LOAD_ID,
    finish_loads,
    loaded_files,
    new_load_id,
    read_loads,
    write_load,
)
from intersettle.sinks.parquet import materialize, passing_tables, replace_slice
from intersettle.sources.switch_files import RAW_LAYOUT, parse_lines, typed_fields
from intersettle.sources.tables import CALL_DETAIL, SWITCH_LINES, read_table

#: The columns of the repaired store: stored calls in the internal call form.
CALL_FORM = {
    **dict.fromkeys(["call_year", "call_month", "call_day", "call_hour", *PARTY_COLUMNS], "int"),
    **dict.fromkeys(["trans_co", "service_type", "direction"], "int"),
    "route_type": "string",
    **dict.fromkeys(["switch_id", "intrunk_carrier_id", "outtrunk_carrier_id", "route_id", "destination_id"], "int"),
    **dict.fromkeys(["settle_month", "calls", "duration", "pre_fee", "fee", "file_id"], "int"),
}
BAD_FILE_ID = "bad_file_id"
MONTH = ["settle_month"]


def _in_form(calls: DataFrame) -> DataFrame:
    return calls.select(*[F.col(c).cast(dtype).alias(c) for c, dtype in CALL_FORM.items()])


def import_calls(spark: SparkSession, calls: DataFrame, store: str) -> None:
    """Fill a new store with stored calls, one load for each month and switch.

    Small loads keep later repairs small, as a repair writes whole loads anew.
    """
    load_id = F.concat_ws("-", F.lit(new_load_id()), "settle_month", "switch_id")
    rows = _in_form(project_calls(calls)).hint("rebalance", "settle_month", "switch_id")
    # Rows of one load lie together, so that a filter on its id skips the others.
    write_load(rows.sortWithinPartitions("settle_month", "switch_id"), store, load_id, MONTH)
    with passing_tables(spark):
        files = materialize(
            calls.groupBy(load_id.alias(LOAD_ID), F.col("file_id").cast("string").alias("file")).agg(
                F.count(F.lit(1)).alias("row_count")
            ),
            "imported-files",
        )
        loads = [(r[LOAD_ID], r["n"]) for r in files.groupBy(LOAD_ID).agg(F.sum("row_count").alias("n")).collect()]
        finish_loads(spark, store, loads, files)


def checked_lines(lines: DataFrame) -> DataFrame:
    """Parsed lines in the call form with ``_reason``: null for valid lines.

    Besides the rules of the layout, the file id must be digits within int range.
    """
    parsed = parse_lines(lines, RAW_LAYOUT, keep=["file_name"]).select(
        "file_name", "line", "_reason", *typed_fields(RAW_LAYOUT)
    )
    numbered = F.col("file_id").rlike("^[0-9]+\\z") & F.col("file_id").try_cast("int").isNotNull()
    calls = with_settled_carrier(parsed)
    return calls.select(
        "file_name",
        "line",
        F.when(F.col("_reason").isNotNull(), F.col("_reason")).when(~numbered, F.lit(BAD_FILE_ID)).alias("_reason"),
        *[F.col(c).try_cast(dtype).alias(c) for c, dtype in CALL_FORM.items()],
    )


def repair_store(spark: SparkSession, lines: DataFrame, store: str, quarantine: str) -> DataFrame:
    """Replace the calls of the files in ``lines`` (file_name, line).

    A file is delivered when a valid line has its file id. Invalid lines go to
    the quarantine. Returns file_id, rows_removed and rows_added of each
    delivered file.
    """
    load_id = new_load_id()
    checked = materialize(checked_lines(lines), "redelivered-lines")
    rejects = checked.where("_reason is not null").select("file_name", "line", F.col("_reason").alias("reason"))
    replace_slice(rejects, quarantine, {LOAD_ID: load_id})

    new = checked.where("_reason is null").select(*CALL_FORM)
    added = new.groupBy(F.col("file_id").cast("string").alias("file")).agg(F.count(F.lit(1)).alias("row_count"))
    held = loaded_files(spark, store)
    stale = held.join(added.select("file"), "file", "left_semi")
    # At most as many loads as there are loads in the table: one for each run or imported slice.
    replaced = [r[LOAD_ID] for r in stale.select(LOAD_ID).distinct().collect()]

    # Rows of a load lie together in the store, so this filter skips the rest.
    staying = read_loads(spark, store, CALL_FORM).where(F.col(LOAD_ID).isin(replaced)).drop(LOAD_ID)
    delivered = added.select(F.col("file").cast("int").alias("file_id"))
    staying = staying.join(delivered, "file_id", "left_anti").select(*CALL_FORM)
    n = write_load(staying.unionByName(new), store, load_id, MONTH)

    other = held.where(F.col(LOAD_ID).isin(replaced)).join(added.select("file"), "file", "left_anti")
    files = other.select("file", "row_count").unionByName(added).groupBy("file").agg(F.sum("row_count").alias("row_count"))
    removed = stale.groupBy("file").agg(F.sum("row_count").alias("rows_removed"))
    report = materialize(
        added.join(removed, "file", "left").select(
            F.col("file").cast("int").alias("file_id"),
            F.coalesce("rows_removed", F.lit(0)).alias("rows_removed"),
            F.col("row_count").alias("rows_added"),
        ),
        "repair-report",
    )
    finish_loads(spark, store, [(load_id, n)], files.withColumn(LOAD_ID, F.lit(load_id)), rejects.count(), replaced)
    return report


def read_calls(spark: SparkSession, store: str) -> DataFrame:
    """The calls of the store, without those of replaced and unfinished loads."""
    return read_loads(spark, store, CALL_FORM).drop(LOAD_ID)


def repair_call_store(spark: SparkSession, root: str) -> DataFrame:
    """Put the delivered switch lines in the place of their files' stored calls."""
    store = fresh_folder(spark, "repaired-store")
    import_calls(spark, read_table(spark, root, CALL_DETAIL), store)
    repair_store(spark, read_table(spark, root, SWITCH_LINES), store, fresh_folder(spark, "quarantine"))
    return read_calls(spark, store)
