"""Table helpers shared by the text operators: stored intermediates, packed
texts and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intersettle.sinks.parquet import materialize

#: A text as it travels between tasks: its length in bytes and its compressed bytes.
PACKED = "text_bytes long, text_packed binary"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once, into a table under the session's checkpoint folder."""
    return materialize(df, purpose)


def pack(text: bytes) -> bytes:
    return pa.compress(text, codec="zstd", asbytes=True) if text else b""


def unpack(size: int, packed: bytes) -> bytes:
    return pa.decompress(packed, decompressed_size=size, codec="zstd", asbytes=True) if size else b""


def pack_column(column: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Lengths and compressed bytes of a text column; a null text counts as empty."""
    texts = [b"" if t is None else t for t in column.cast(pa.large_binary()).to_pylist()]
    return pa.array([len(t) for t in texts], pa.int64()), pa.array([pack(t) for t in texts], pa.binary())


def unpack_column(sizes: pa.Array, packed: pa.Array) -> pa.Array:
    return pa.array(
        [unpack(n, p) for n, p in zip(sizes.to_pylist(), packed.to_pylist(), strict=True)], pa.large_binary()
    ).cast(pa.large_string())


def packed_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, text_bytes, text_packed): texts compressed for a shuffle.

    Compressed one by one, texts take about half of what Spark's block
    compression leaves of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, packed = pack_column(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, packed], ["doc_id", "text_bytes", "text_packed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id long, {PACKED}"
    )


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that no group of equal ``keys`` is cut.

    Binary and text columns get 64-bit offsets, as a column with 32-bit ones ends
    at 2 GiB and a larger group would come in several pieces.
    """
    large = {pa.binary(): pa.large_binary(), pa.string(): pa.large_string()}

    def merged(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts)
        table = table.cast(pa.schema([f.with_type(large.get(f.type, f.type)) for f in table.schema]))
        whole = table.combine_chunks().to_batches()
        if len(whole) != 1:
            raise ValueError(f"a group of {table.num_rows} rows does not fit one batch")
        return whole[0]

    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        last = tuple(c[-1] for c in columns)
        tail = int(np.argmax(np.logical_and.reduce([c == c[-1] for c in columns])))
        if tail or (held and last != current):
            yield merged([*held, batch.slice(0, tail)])
            held = []
        held.append(batch.slice(tail))
        current = last
    if held:
        yield merged(held)


def group_bounds(batch: pa.RecordBatch, keys: list[str]) -> Iterator[tuple[int, int]]:
    """Row ranges of the groups of equal ``keys`` in a sorted batch."""
    new = np.ones(len(batch), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in (batch.column(k).to_numpy() for k in keys)])
    heads = np.flatnonzero(new)
    return zip(heads.tolist(), [*heads[1:].tolist(), len(batch)], strict=True)


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of an undirected edge list (a, b) of long ids.

    ``component`` is the smallest id reachable. Each round points every node's
    larger neighbours at the smallest id it knows, then does the same with its
    smaller neighbours, until the links are stars around the smallest ids; the
    number of rounds grows with the logarithm of the longest chain. Minima are
    taken by grouped aggregates, so a node with very many links is combined
    inside each task. Nodes without a link to another node do not appear.
    """
    # Every link is kept once, larger id first.
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = stored(small.where("a <> b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now


def look_up(rows: DataFrame, table: DataFrame, key: str, spread: str) -> DataFrame:
    """``rows`` with the ``value`` that ``table`` has for their ``key``, else null.

    ``table`` has one row for each key and, as ``n``, the number of rows that ask for
    it. At most a thousand keys are asked for by over a thousandth of all rows: those
    are sent to all tasks, so no task gets the rows of a frequent key. Rows that need
    no second look are dealt by ``spread``, a text that differs between rows.
    """
    total = table.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = table.where(F.col("n") * 1000 > total).select(F.col(key), F.col("value").alias("_frequent"))
    rest = table.where(F.col("n") * 1000 <= total).select(F.col(key).alias("_key"), F.col("value").alias("_rare"))
    asked = F.when(F.col("_frequent").isNull() & F.col(key).isNotNull(), F.col(key)).otherwise(F.concat(F.lit("-"), spread))
    return (
        rows.join(F.broadcast(frequent), key, "left")
        .withColumn("_key", asked)
        .join(rest, "_key", "left")
        .withColumn("value", F.coalesce("_frequent", "_rare"))
        .drop("_key", "_frequent", "_rare")
    )
