"""Relational database sinks.

Writes run on the executors; each write task holds one connection, so the
number of partitions written is the number of concurrent connections, and
``batch_size`` rows go per round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

DEFAULT_BATCH_SIZE = 1_000
DEFAULT_MAX_CONNECTIONS = 30


def append(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    max_connections: int | None = None,
) -> None:
    """Append rows to a database table, never replacing it.

    With ``max_connections`` the rows are first narrowed to that many
    partitions (without a shuffle), which caps the concurrent connections.
    """
    out = df.coalesce(max_connections) if max_connections else df
    props = {**(properties or {}), "batchsize": str(batch_size)}
    if max_connections:
        props["numPartitions"] = str(max_connections)
    out.write.mode("append").jdbc(url, table, properties=props)


def append_batched(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None
) -> None:
    """Append in batches of 1,000 rows over at most 30 connections."""
    append(df, url, table, properties, DEFAULT_BATCH_SIZE, DEFAULT_MAX_CONNECTIONS)


def replace(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> None:
    """Empty the table (keeping its definition) and load ``df``."""
    props = {**(properties or {}), "batchsize": str(batch_size), "truncate": "true"}
    df.write.mode("overwrite").jdbc(url, table, properties=props)
