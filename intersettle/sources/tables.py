"""Readers for the stored tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a root folder.
Reading through ``spark.read.parquet`` keeps filter pushdown, column pruning
and partition pruning available to the optimizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the settlement domain.
CALL_DETAIL = "call_detail"
SWITCH_LINES = "switch_lines"
GROUPED_CALLS = "grouped_calls"
SETTLE_PARTY = "settle_party"
DEST_CODE = "dest_code"
BILLING_CYCLE = "billing_cycle"
ACCOUNT_TYPE = "account_type"
ACCT_ITEM_TYPE = "acct_item_type"
GEN_ITEM = "gen_item"
ACCT_ITEM = "acct_item"
ITEM_AMOUNT = "item_amount"
PEER_ACCOUNT = "peer_account"
DOCUMENTS = "documents"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table from ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read stored calls or any other Parquet dataset by path."""
    return spark.read.parquet(path)
