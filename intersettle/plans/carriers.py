"""The carrier master: one current row per carrier from delivered carrier files.

Deliveries may overlap, repeat and arrive in any order. The newest entry of a
carrier counts, so merging a delivery again, or an old one late, changes nothing.
The master is a table of loads (``intersettle.sinks.loads``): a merge writes the new
state as one load that replaces the old one in a single step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intersettle.session import fresh_folder
from intersettle.sinks.loads import LOAD_ID, FILES_SCHEMA, finish_loads, live_loads, new_load_id, read_loads, write_load
from intersettle.sinks.parquet import materialize, passing_tables, replace_slice
from intersettle.sources.carrier_csv import MASTER_TYPES, checked_carriers
from intersettle.sources.tables import read_table

#: The master keeps each entry's line, which decides between entries of the same time.
STORED_TYPES = {**MASTER_TYPES, "line": "string"}


def merge_carriers(spark: SparkSession, lines: DataFrame, master: str, quarantine: str) -> None:
    """Merge delivered lines (``line``) into the master table; invalid ones go to the quarantine."""
    load_id = new_load_id()
    with passing_tables(spark):
        checked = materialize(checked_carriers(lines), "carrier-lines")
        rejects = checked.where("reason is not null").select("line", "reason")
        replace_slice(rejects, quarantine, {LOAD_ID: load_id})
        replaced = [r[LOAD_ID] for r in live_loads(spark, master).collect()]  # one at most

        entries = checked.where("reason is null").select(*STORED_TYPES)
        entries = entries.unionByName(read_loads(spark, master, STORED_TYPES).drop(LOAD_ID))
        # Strings compare by their UTF-8 bytes.
        newest = F.max(F.struct("update_time", "line", F.struct(*STORED_TYPES).alias("entry"))).getField("entry")
        current = entries.groupBy(F.col("carrier_id").alias("_id")).agg(newest.alias("entry")).select("entry.*")
        n = write_load(current, master, load_id)
        finish_loads(spark, master, [(load_id, n)], spark.createDataFrame([], FILES_SCHEMA), rejects.count(), replaced)


def read_master(spark: SparkSession, master: str) -> DataFrame:
    """The current row of every carrier."""
    return read_loads(spark, master, STORED_TYPES).select(*MASTER_TYPES)


def load_carrier_master(spark: SparkSession, root: str) -> DataFrame:
    """Load the delivered carrier lines into a new master table."""
    master = fresh_folder(spark, "carrier-master")
    merge_carriers(spark, read_table(spark, root, "carrier_lines"), master, fresh_folder(spark, "quarantine"))
    return read_master(spark, master)
