"""Periodic runs: stretches of words that repeat themselves, such as "buy now buy now buy now".

A run is a longest stretch of at least ``min_length`` words that holds its
smallest period at least twice. Runs are found in two steps.

Splitting: every word of a run occurs in it at least twice. A word that occurs
only once in its segment is therefore in no run and splits the segment; the parts
are counted anew, until nothing splits any more. Most text is gone after this.

Lag scan: in what is left, words are compared with the words ``lag`` places
further on. Short lags are compared everywhere. A run with a longer lag holds a
gram that recurs after exactly that lag, so longer lags are compared only where
grams do recur. The time needed grows little faster than the text, however
repetitive it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intersettle.llm.words import mix, slices, split_words

MIN_LENGTH = 12
RUNS = "array<struct<start:long,length:long,period:long>>"
#: Lags below this are compared at every place.
_SHORT = 8
#: Splitting ends when a round frees less than this share of the words; the scan copes with any rest.
_LEAST_SHARE = 1 / 64
_PRIMES = (2**31 - 1, 2**31 - 19)
_CHUNK = 1 << 20


def surviving_segments(words: np.ndarray, segment: np.ndarray, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may be in a run, and a number for each one's segment.

    ``segment`` tells words of different texts apart and grows along the words.
    """
    places = np.arange(len(words))
    while len(places):
        order = np.lexsort((words[places], segment))
        sorted_words, sorted_segments = words[places][order], segment[order]
        same = (sorted_words[1:] == sorted_words[:-1]) & (sorted_segments[1:] == sorted_segments[:-1])
        repeated = np.zeros(len(places), bool)
        repeated[order[1:]] = same
        repeated[order[:-1]] |= same
        before = len(places)
        places, segment = places[repeated], segment[repeated]
        if not len(places):
            break
        new = np.ones(len(places), bool)
        new[1:] = (places[1:] != places[:-1] + 1) | (segment[1:] != segment[:-1])
        segment = np.cumsum(new) - 1
        long_enough = np.bincount(segment)[segment] >= min_length
        places, segment = places[long_enough], segment[long_enough]
        if before - len(places) <= before * _LEAST_SHARE:
            break
    return places, segment


class _Matches:
    """How far words match at a distance, by two hashes of all beginnings of the text."""

    def __init__(self, words: np.ndarray) -> None:
        self.n = len(words)
        self.hashes = []
        for prime in _PRIMES:
            power = np.ones(self.n + 1, np.int64)
            base, done = 1_000_003, 1
            while done <= self.n:
                step = pow(base, done, prime)
                power[done : 2 * done] = power[:done][: self.n + 1 - done] * step % prime
                done *= 2
            total = np.zeros(self.n + 1, np.int64)
            np.cumsum((words % np.uint64(prime)).astype(np.int64) * power[:-1] % prime, out=total[1:])
            self.hashes.append((prime, power, total % prime))

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the words at ``a`` and at ``b`` (further on) are the same for ``length`` words."""
        out = np.ones(len(a), bool)
        for prime, power, total in self.hashes:
            first = (total[a + length] - total[a]) % prime * power[b - a] % prime
            out &= first == (total[b + length] - total[b]) % prime
        return out

    def forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from ``a`` and ``b`` on."""
        low, high = np.zeros(len(a), np.int64), self.n - b
        while (open_ := low < high).any():
            middle = (low + high + 1) // 2
            same = self.equal(a, b, middle)
            low, high = np.where(open_ & same, middle, low), np.where(open_ & ~same, middle - 1, high)
        return low

    def backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words right before ``a`` and ``b``."""
        low, high = np.zeros(len(a), np.int64), a.copy()
        while (open_ := low < high).any():
            middle = (low + high + 1) // 2
            same = self.equal(a - middle, b - middle, middle)
            low, high = np.where(open_ & same, middle, low), np.where(open_ & ~same, middle - 1, high)
        return low


def _short_lags(words: np.ndarray, min_length: int) -> Iterator[np.ndarray]:
    for lag in range(1, min(_SHORT, len(words))):
        same = np.zeros(len(words) - lag + 2, np.int8)
        same[1:-1] = words[:-lag] == words[lag:]
        edge = np.diff(same)
        starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) + lag
        kept = ends - starts >= max(min_length, 2 * lag)
        yield np.stack([starts[kept], ends[kept], np.full(kept.sum(), lag)], axis=1)


def _long_lags(words: np.ndarray, min_length: int, found: list[np.ndarray]) -> None:
    """Add the runs with lags from ``_SHORT`` on to ``found``.

    For lags from ``2 * gram`` to below ``4 * gram``, every run has a gram that
    starts at a multiple of ``gram`` and recurs after the lag.
    """
    n, gram = len(words), _SHORT // 2
    matches = _Matches(words)
    hashes = words
    width = 1
    while 4 * gram <= n:
        while width < gram:
            hashes = mix(hashes[:-width] * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[width:])
            width *= 2
        _, group = np.unique(hashes, return_inverse=True)
        keys = np.sort(group * n + np.arange(len(group)))
        anchors = np.arange(0, len(group), gram)
        # Where a run with a shorter period covers a gram and its copy, the lag is a multiple of that period.
        known = np.concatenate(found)
        known = known[np.argsort(known[:, 0], kind="stable")]
        ends = np.concatenate([[0], np.maximum.accumulate(known[:, 1])]) if len(known) else np.zeros(1, np.int64)
        covered = ends[np.searchsorted(known[:, 0], anchors, side="right")]
        first = np.maximum(anchors + 2 * gram, covered - gram + 1)
        last = np.minimum(anchors + 4 * gram, n)
        low = np.searchsorted(keys, group[anchors] * n + np.minimum(first, last))
        count = np.searchsorted(keys, group[anchors] * n + last) - low
        level = []
        at = 0
        while at < len(anchors):
            # As many anchors at once as have about a million recurrences.
            upto = at + max(1, int(np.searchsorted(np.cumsum(count[at:]), _CHUNK, side="right")))
            c = count[at:upto]
            a = np.repeat(anchors[at:upto], c)
            which = np.repeat(low[at:upto] - np.cumsum(c) + c, c) + np.arange(c.sum())
            b = keys[which] % n
            starts, stops = a - matches.backward(a, b), b + matches.forward(a, b)
            kept = stops - starts >= np.maximum(min_length, 2 * (b - a))
            level.append(np.unique(np.stack([starts[kept], stops[kept], (b - a)[kept]], axis=1), axis=0))
            at = upto
        found.extend(level)
        gram *= 2


def find_runs(words: np.ndarray, text: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """Rows (start, end, period) of all runs, by start and period.

    ``words`` are hashes of the words of several texts, ``text`` their text's number.
    """
    places, segment = surviving_segments(words, text, min_length)
    if not len(places):
        return np.zeros((0, 3), np.int64)
    # Between segments stands a value that occurs nowhere else, so nothing matches across.
    gap = np.cumsum(np.concatenate([[0], (np.diff(segment) != 0)]))
    line = np.arange(len(places)) + gap
    values = mix(np.arange(1, len(places) + gap[-1] + 1, dtype=np.uint64) * np.uint64(0x9FB21C651E98DF25))
    values[line] = words[places]
    origin = np.zeros(len(values), np.int64)
    origin[line] = places
    found = list(_short_lags(values, min_length)) or [np.zeros((0, 3), np.int64)]
    _long_lags(values, min_length, found)
    runs = np.concatenate(found)
    # A stretch found at several lags has the smallest one as its period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    runs = np.stack([origin[runs[:, 0]], origin[runs[:, 1] - 1] + 1, runs[:, 2]], axis=1)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(column: pa.Array, min_length: int) -> tuple[pa.Array, pa.Array]:
    """Runs of each text, and its words without the repetitions."""
    found = split_words(column)
    first = found.first
    runs = find_runs(found.hashes, found.doc_of_word(), min_length)
    dropped = np.zeros(len(found.hashes) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 1], -1)
    kept = np.cumsum(dropped[:-1]) == 0
    doc = np.searchsorted(first, runs[:, 0], side="right") - 1
    parts = [pa.array(v, pa.int64()) for v in (runs[:, 0] - first[doc], runs[:, 1] - runs[:, 0], runs[:, 2])]
    offsets = pa.array(np.searchsorted(doc, np.arange(len(column) + 1)), pa.int32())
    lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(parts, ["start", "length", "period"]))
    # The kept words' bytes, each with a space behind it; the last space of a text is left out.
    starts, ends = found.starts[kept], found.ends[kept]
    width = ends - starts + 1
    stops = np.cumsum(width)
    source = np.repeat(starts - stops + width, width) + np.arange(int(stops[-1]) if len(stops) else 0)
    data = np.concatenate([found.data, [np.uint8(32)]])[np.minimum(source, len(found.data))]
    data[stops - 1] = 32
    bounds = np.concatenate([[0], stops])[np.concatenate([[0], np.cumsum(kept)])[first]]
    texts = [data[lo : max(lo, hi - 1)].tobytes() for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
    return lists, pa.array(texts, pa.large_binary()).cast(pa.large_string())


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Periodic runs of each document and its text without their repetitions.

    Returns doc_id, ``runs`` (start, length and period in words, by start and
    period) and ``collapsed_text``: of every run the first period stays, words are
    joined by one space. Words are separated by spaces and the control characters
    tab to carriage return. A null or empty text has no runs and stays empty;
    repeated rows are returned as often as they come; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(1)):
                part = batch.slice(lo, hi - lo)
                runs, texts = _collapsed(part.column(1), min_length)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), runs, texts.cast(pa.string())], ["doc_id", "runs", "collapsed_text"]
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id long, runs {RUNS}, collapsed_text string")
