"""Packing of tokenized documents into sequences of a fixed length.

A way to fill a sequence is a configuration: how many pieces of each length it
takes. The fewest sequences for a histogram of lengths are a linear program over
all configurations. Multiplicative weights solve it: every length has a price, a
knapsack finds the configuration worth most, and the lengths it covers get
cheaper. The mix found is rounded down, and what remains is filled best fit
first. Only the histogram, one number per possible length, reaches the driver;
the pieces are then placed by their rank among those of their length.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intersettle.llm.byte_pairs import PATTERN, send_vocabulary
from intersettle.llm.tables import stored
from intersettle.llm.words import slices

#: Knapsacks solved by the multiplicative weights, and how fast prices follow.
ROUNDS = 1500
STEP = 0.3
#: About how many pieces of one length are numbered by one task.
RANKED_ROWS = 200_000


def best_configuration(values: np.ndarray) -> np.ndarray:
    """How many pieces of each length 1..n fill a sequence of length n at the
    highest total value; ``values[i]`` belongs to length i + 1."""
    n = len(values)
    best, last = np.zeros(n + 1), np.zeros(n + 1, np.int64)
    for room in range(1, n + 1):
        total = best[room - 1 :: -1] + values[:room]
        last[room] = total.argmax()
        best[room] = total[last[room]]
    counts = np.zeros(n, np.int64)
    room = n
    while room > 0:
        counts[last[room]] += 1
        room -= int(last[room]) + 1
    return counts


def _filled(left: np.ndarray) -> np.ndarray:
    """The longest piece left and what fits best beside it: one that fills the
    room, else two that do, else the longest that fits."""
    n = len(left)
    left, counts, room = left.copy(), np.zeros(n, np.int64), n
    while room > 0 and len(fits := np.flatnonzero(left[:room])):
        place = int(fits[-1])
        if counts.any() and place != room - 1:
            other = room - fits - 2
            pair = (other >= 0) & (left[other] > (other == fits))
            if pair.any():
                place = int(fits[np.flatnonzero(pair)[-1]])
        counts[place] += 1
        left[place] -= 1
        room -= place + 1
    return counts


def configurations(histogram: np.ndarray, rounds: int = ROUNDS) -> list[tuple[int, np.ndarray]]:
    """(times, configuration) that hold exactly ``histogram[i]`` pieces of length i + 1."""
    n = len(histogram)
    left = histogram.astype(np.int64).copy()
    chosen: list[tuple[int, np.ndarray]] = []

    def take(times: int, counts: np.ndarray) -> None:
        if times > 0 and counts.any():
            chosen.append((int(times), counts))
            left[:] -= times * counts

    whole = np.zeros(n, np.int64)
    whole[-1] = 1
    take(left[-1], whole)
    lengths = np.arange(1, n + 1)
    needed = left > 0
    demand = np.maximum(left, 1)
    least = (left * lengths).sum() / n  # sequences, if nothing were wasted
    covered = np.zeros(n)
    mix: dict[bytes, list] = {}
    for done in range(rounds if needed.any() else 0):
        # A length is worth its space, and more or less as it lags behind or leads.
        price = lengths / n * np.exp(-STEP * (covered / demand - done / rounds))
        counts = np.where(needed, best_configuration(np.where(needed, price, 0.0)), 0)
        covered += counts * least / rounds
        mix.setdefault(counts.tobytes(), [0.0, counts])[0] += least / rounds
    for times, counts in sorted(mix.values(), key=lambda x: -x[0]):
        if (counts * lengths).sum() >= n - 1:
            used = counts > 0
            take(min(int(times), int((left[used] // counts[used]).min())), counts)
    while left.any():  # each turn uses up one length at least
        counts = _filled(left)
        used = counts > 0
        take(int((left[used] // counts[used]).min()), counts)
    return chosen


def places(chosen: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Where the pieces of each length go, in order of their rank: rows of
    length, first rank, first sequence, pieces per sequence and offset."""
    rows, rank, sequence = [], {}, 0
    for times, counts in chosen:
        offset = 0
        for i in np.flatnonzero(counts)[::-1].tolist():
            number = int(counts[i])
            rows.append((i + 1, rank.get(i, 0), sequence, number, offset))
            rank[i] = rank.get(i, 0) + times * number
            offset += number * (i + 1)
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, path: str, length: int = 1024, end: int = 2, with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, token_ids]): tokenized documents in pieces.

    Each document is its token ids and the id ``end``. One of more than
    ``length`` tokens is cut; its first piece takes what the whole pieces leave.
    """
    name = send_vocabulary(docs, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(SparkFiles.get(name), "rb") as lines:
            ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in lines if line.strip())}
        encode = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        for batch in batches:
            for lo, hi in slices(batch.column(1)):
                rows: list[tuple] = []
                for doc, text in zip(batch.column(0)[lo:hi].to_pylist(), batch.column(1)[lo:hi].to_pylist(), strict=True):
                    ids = np.array([*encode(text or ""), end], "<u4")
                    cuts = [0, *range(len(ids) % length or length, len(ids), length), len(ids)]
                    for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        part = ids[a:b].tobytes()
                        rows.append((doc, piece, a, b - a, zlib.crc32(part), part if with_ids else None))
                columns = zip(*rows, strict=True)
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "token_ids"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = docs.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, token_ids binary")
    return pieces if with_ids else pieces.drop("token_ids")


def pack(pieces: DataFrame, length: int = 1024, rounds: int = ROUNDS, ranked_rows: int = RANKED_ROWS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their place in as few
    sequences of at most ``length`` as the method finds, without gaps.

    ``pieces`` has a column ``length`` from 1 to ``length``, and is read several
    times. Equal rows get places of their own.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    table = places(configurations(np.array([counts.get(i, 0) for i in range(1, length + 1)]), rounds))

    # A length may hold most pieces, so each is numbered in several parts.
    others = [c for c in pieces.columns if c not in ("part", "rank")]
    parts = 1 + sum(counts.values()) // ranked_rows
    dealt = pieces.select(*others, F.pmod(F.xxhash64(*[c for c in others if c != "token_ids"]), F.lit(parts)).alias("part"))
    sizes = dealt.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    row = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    ranked = dealt.withColumn("row", row).join(sizes, ["length", "part"]).withColumn("rank", F.col("before") + F.col("row") - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            size, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            _, first, sequence, number, offset = table[np.searchsorted(key, size << 48 | rank, side="right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(sequence + (rank - first) // number), pa.array(offset + (rank - first) % number * size)],
                [*others, "sequence_id", "offset"],
            )

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(*others).schema)
    return ranked.select(*others, "rank").mapInArrow(run, f"{kinds}, sequence_id long, offset long")


def packed_sequences(
    docs: DataFrame, path: str, length: int = 1024, end: int = 2, with_ids: bool = False
) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) tokenized with the rank file ``path``,
    cut into pieces and packed: the columns of ``token_pieces`` and ``pack``.

    A null or empty text is one piece with only the id ``end``. Repeated rows are
    packed again. Other columns are ignored.
    """
    return pack(stored(token_pieces(docs, path, length, end, with_ids), "token-pieces"), length)


def joined_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, token_ids) of pieces packed with their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda a, x: F.concat(a, x["token_ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("token_ids"))
