"""Byte-pair encoding and decoding over a rank file.

A text is split into pieces by the vocabulary's pattern. A piece that is itself
in the vocabulary is resolved by a minimal perfect hash, for all new pieces of a
batch at once. Any other one starts as linked single bytes, and a heap gives the
adjacent pair of lowest rank to join next.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intersettle.llm.words import mix, piece_hashes, slices

_GAP = r"\t-\r\x20\x85\xa0  -     　"
#: Contractions, letters, digits or other signs with the space before them, and white space.
PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_GAP}\p{{L}}\p{{N}}]+|[{_GAP}]+(?![^{_GAP}])|[{_GAP}]+"
)

#: Encoded pieces that a worker remembers, and the longest piece worth it.
REMEMBERED = 400_000
_LONG = 64


class PerfectHash:
    """Places of known 64-bit keys in 0..n-1, one bit vector per level.

    A key that meets another one at its position moves on to the next level.
    The place is the number of bits set before its own. An unknown key gets -1
    or any place, so callers compare what they find there.
    """

    def __init__(self, keys: np.ndarray):
        self.levels = []
        before = 0
        while len(keys):
            at = self._at(keys, len(self.levels), 2 * len(keys) + 1)
            alone = np.bincount(at, minlength=2 * len(keys) + 1) == 1
            self.levels.append((alone, before + np.cumsum(alone) - alone))
            before += int(alone.sum())
            keys = keys[~alone[at]]

    @staticmethod
    def _at(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (alone, rank) in enumerate(self.levels):
            at = self._at(keys[left], level, len(alone))
            hit = alone[at]
            found[left[hit]] = rank[at[hit]]
            left = left[~hit]
        return found


def _hashes(pieces: list[bytes]) -> np.ndarray:
    """Hashes of non-empty byte strings."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    return piece_hashes(np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(lengths) - lengths)


class BytePairs:
    """Encoder and decoder for the vocabulary in ``path`` (base64 token and rank a line)."""

    def __init__(self, path: str, pattern: str = PATTERN):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in lines if line.strip())}
        self.split = regex.compile(pattern).findall
        self.known: dict[str, tuple[int, ...]] = {}

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {r: t for t, r in self.ranks.items()}

    @cached_property
    def whole(self) -> tuple[PerfectHash, list[bytes], list[tuple[int]]]:
        """The hash of all tokens, and each place's token and id."""
        tokens = list(self.ranks)
        keys = _hashes(tokens)
        table = PerfectHash(keys)
        placed, ids = [b""] * len(tokens), [(0,)] * len(tokens)
        for token, place in zip(tokens, table.places(keys).tolist(), strict=True):
            placed[place], ids[place] = token, (self.ranks[token],)
        return table, placed, ids

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Join the bytes of a piece, lowest rank first and leftmost among equals."""
        rank = self.ranks.get
        n = len(piece)
        end = list(range(1, n + 1))  # of the part that starts here; 0 once it has been joined
        before = list(range(-1, n - 1))  # start of the part on the left
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (r := rank(piece[i : end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if (left := before[i]) >= 0 and (r := rank(piece[left:stop])) is not None:
                heapq.heappush(heap, (r, left, stop))
        out, i = [], 0
        while i < n:
            out.append(self.ranks[piece[i : end[i]]])
            i = end[i]
        return tuple(out)

    def _resolve(self, pieces: list[str]) -> dict[str, tuple[int, ...]]:
        table, placed, ids = self.whole
        raw = [p.encode() for p in pieces]
        places = table.places(_hashes(raw)).tolist()
        return {
            p: ids[at] if placed[at] == b else self.merge(b) for p, b, at in zip(pieces, raw, places, strict=True)
        }

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; new pieces of all of them are resolved together."""
        split = [self.split(t) for t in texts]
        new = [p for p in set(chain.from_iterable(split)) if p not in self.known]
        if new:
            self.known.update(self._resolve(new))
        get = self.known.__getitem__
        ids = [np.fromiter(chain.from_iterable(map(get, pieces)), "<u4") for pieces in split]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for piece in new:
            if len(piece) > _LONG:
                self.known.pop(piece, None)
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_LOADED: dict[str, BytePairs] = {}


def vocabulary(name: str) -> BytePairs:
    """The vocabulary of a rank file that was sent with the job, read once by each worker."""
    if name not in _LOADED:
        _LOADED[name] = BytePairs(SparkFiles.get(name))
    return _LOADED[name]


def send_vocabulary(df: DataFrame, path: str) -> str:
    """Send a rank file to all executors; returns the name they find it by."""
    df.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, n_tokens, token_ids) for every row of ``docs`` (doc_id, text).

    ``path`` is a rank file; ``token_ids`` has the ids as little-endian unsigned
    32-bit integers. Names of special tokens in a text are ordinary text. A null
    or empty text has no tokens. Other columns are ignored.
    """
    name = send_vocabulary(docs, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = vocabulary(name)
        for batch in batches:
            for lo, hi in slices(batch.column(1)):
                part = batch.slice(lo, hi - lo)
                ids = pairs.encode([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(map(len, ids), pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary())],
                    ["doc_id", "n_tokens", "token_ids"],
                )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, n_tokens long, token_ids binary")


def decode_texts(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` (doc_id, n_tokens, token_ids) with ``decoded``, the bytes its tokens stand for."""
    name = send_vocabulary(encoded, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = vocabulary(name)
        for batch in batches:
            texts = [pairs.decode(np.frombuffer(i or b"", "<u4")) for i in batch.column(2).to_pylist()]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    encoded = encoded.select("doc_id", "n_tokens", "token_ids")
    return encoded.mapInArrow(run, "doc_id long, n_tokens long, token_ids binary, decoded binary")
