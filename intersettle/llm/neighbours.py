"""Approximate nearest neighbours by inner product, from a forest of random trees.

Each tree halves a sample of the vectors again and again, by their projection on
the direction between two random ones. All vectors are then sorted into the
leaves of every tree. A query walks all trees at once: the leaves wait in one
common queue, in order of how far the query lies on the wrong side of a split on
the way there, and the first ``share`` of them are searched. Within these the
inner products are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intersettle.llm.tables import stored

TREES = 4
DEPTH = 6
#: Share of all leaves that a query searches. Vectors without any structure need
#: about 0.3 for nine tenths of the true neighbours; clustered ones need less.
SHARE = 0.4
#: Most vectors that the trees are grown from; all vectors are indexed.
SAMPLE = 10_000
#: Vectors of one leaf that a task holds; a fuller leaf is searched in parts.
LEAF_ROWS = 20_000


def grow_tree(sample: np.ndarray, depth: int, rng: np.random.Generator) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per level, the directions and thresholds of its splits, left to right."""
    groups, levels = [sample], []
    for _ in range(depth):
        directions, thresholds, halves = [], [], []
        for group in groups:
            pair = group[rng.integers(len(group), size=2)] if len(group) else np.zeros((2, sample.shape[1]))
            direction = pair[0] - pair[1]
            if not direction.any():
                direction = rng.normal(size=sample.shape[1])
            direction /= np.linalg.norm(direction)
            along = group @ direction
            threshold = float(np.median(along)) if len(group) else 0.0
            directions.append(direction)
            thresholds.append(threshold)
            halves += [group[along <= threshold], group[along > threshold]]
        levels.append((np.array(directions), np.array(thresholds)))
        groups = halves
    return levels


def leaves_of(vectors: np.ndarray, forest: list) -> np.ndarray:
    """The leaf of each vector in each tree, numbered through the forest."""
    out = []
    for number, tree in enumerate(forest):
        at = np.zeros(len(vectors), np.int64)
        for directions, thresholds in tree:
            at = 2 * at + (np.einsum("ij,ij->i", vectors, directions[at]) > thresholds[at])
        out.append(at + (number << len(tree)))
    return np.stack(out, axis=1)


def leaves_to_search(queries: np.ndarray, forest: list, share: float) -> np.ndarray:
    """The first leaves of the common queue for each query."""
    waiting = []
    for tree in forest:
        wrong = np.zeros((len(queries), 1))
        for directions, thresholds in tree:
            side = queries @ directions.T - thresholds
            wrong = np.stack([np.maximum(wrong, side), np.maximum(wrong, -side)], axis=2).reshape(len(queries), -1)
        waiting.append(wrong)
    queue = np.concatenate(waiting, axis=1)
    return np.argsort(queue, axis=1, kind="stable")[:, : max(1, math.ceil(share * queue.shape[1]))]


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy()
    return flat.reshape(len(column), -1).astype(np.float64) if len(column) else np.zeros((0, 1))


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors brought to one length by a further component, so that near means a large inner product."""
    rest = np.sqrt(np.maximum(longest**2 - np.einsum("ij,ij->i", vectors, vectors), 0.0))
    return np.concatenate([vectors, rest[:, None]], axis=1)


def nearest(
    vectors: DataFrame, is_query, k: int = 20, trees: int = TREES, depth: int = DEPTH, share: float = SHARE,
    sample: int = SAMPLE, leaf_rows: int = LEAF_ROWS, seed: int = 1,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found for each query.

    ``vectors`` has vec_id and embedding (an array of numbers); ``is_query`` is a
    condition on its columns. Candidates are all rows but the query's own,
    nearest is the largest inner product, and ties go to the smaller vec_id.
    Rows without a vec_id, and vectors that are null, empty, zero or hold a null
    or non-finite component, take no part; nor do those of another length than
    most. A repeated vec_id counts once. Of equal vectors the ``k + 1`` smallest
    ids stand for all, as no others can be among the nearest.
    """
    spark = vectors.sparkSession
    value = F.col("embedding").cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("embedding"), is_query.alias("is_query")).where(
        F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    )
    usable = stored(usable.dropDuplicates(["vec_id"]), "vectors")
    sizes = usable.groupBy(F.size("embedding").alias("n")).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], schema)
    usable = usable.where(F.size("embedding") == sizes["n"])
    longest = usable.agg(F.max(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)))).first()[0]
    drawn = usable.select("embedding").orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(sample).collect()
    points = _lifted(np.array([r["embedding"] for r in drawn], np.float64), longest)
    rng = np.random.default_rng(seed)
    forest = [grow_tree(points, depth, rng) for _ in range(trees)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = leaves_of(_lifted(_matrix(batch.column(1)), longest), forest)
            yield batch.append_column("leaves", pa.array(found.tolist(), pa.list_(pa.int32())))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries = _matrix(batch.column(1))
            found = leaves_to_search(np.concatenate([queries, np.zeros((len(queries), 1))], axis=1), forest, share)
            yield batch.append_column("leaves", pa.array(found.tolist(), pa.list_(pa.int32())))

    placed = "vec_id long, embedding array<double>, leaves array<int>"
    same = Window.partitionBy("embedding").orderBy("vec_id")
    rows = usable.select("vec_id", "embedding").withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy")
    rows = stored(rows.mapInArrow(place, placed), "vector-leaves").select("vec_id", "embedding", F.explode("leaves").alias("leaf"))
    full = {r["leaf"]: r["n"] for r in rows.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")).collect()}
    parts = F.get(F.array(*[F.lit(1 + full.get(i, 0) // leaf_rows) for i in range(trees << depth)]), F.col("leaf"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts).cast("int")).withColumn("asks", F.lit(0))
    queries = usable.where("is_query").select("vec_id", "embedding").mapInArrow(ask, placed)
    queries = queries.select("vec_id", "embedding", F.explode("leaves").alias("leaf")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), parts.cast("int") - 1))
    ).withColumn("asks", F.lit(1))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaf, ids, held = None, None, None
        for batch in batches:
            key = np.stack([batch.column(c).to_numpy() for c in ("leaf", "part", "asks")])
            edges = np.flatnonzero(np.r_[True, (key[:, 1:] != key[:, :-1]).any(axis=0)]) if len(batch) else []
            for lo, hi in zip(edges, [*edges[1:], len(batch)], strict=True):
                block = batch.slice(lo, hi - lo)
                here, matrix = tuple(key[:2, lo]), _matrix(block.column("embedding"))
                if not key[2, lo]:
                    more = block.column("vec_id").to_numpy()
                    ids, held = (np.r_[ids, more], np.r_[held, matrix]) if here == leaf else (more, matrix)
                    leaf = here
                elif here == leaf:
                    asking = block.column("vec_id").to_numpy()
                    for at in range(0, len(asking), 256):
                        yield best(asking[at : at + 256], matrix[at : at + 256], ids, held)

    def best(asking: np.ndarray, queries: np.ndarray, ids: np.ndarray, held: np.ndarray) -> pa.RecordBatch:
        score = queries @ held.T
        score[asking[:, None] == ids[None, :]] = -np.inf
        if len(ids) > k:
            least = np.partition(score, len(ids) - k, axis=1)[:, len(ids) - k]
            q, c = np.nonzero(score >= (least - 1e-9 * longest**2)[:, None])
        else:
            q, c = np.nonzero(score > -np.inf)
        own = asking[q] != ids[c]
        q, c = q[own], c[own]
        exact = np.einsum("ij,ij->i", queries[q], held[c])
        return pa.RecordBatch.from_arrays([pa.array(asking[q]), pa.array(ids[c]), pa.array(exact)], ["query_id", "vec_id", "score"])

    order = ["leaf", "part", "asks"]
    blocks = rows.unionByName(queries).repartition("leaf", "part").sortWithinPartitions(*order)
    found = blocks.mapInArrow(search, "query_id long, vec_id long, score double")
    # Each searched leaf adds about k candidates, so a query's group stays small.
    ranked = F.sort_array(F.collect_set(F.struct((-F.col("score")).alias("far"), "vec_id")))
    return (
        found.groupBy("query_id").agg(F.slice(ranked, 1, k).alias("near"))
        .select("query_id", F.posexplode("near").alias("place", "x"))
        .select("query_id", (F.col("place") + 1).cast("int").alias("rank"), "x.vec_id", (-F.col("x.far")).alias("score"))
    )
