"""Phrases whose words stand together more often than chance would have it.

Texts are parsed into chunks: a new chunk begins where the hash of two neighbouring
words ends in zero bits, so repeated passages fall into the same chunks wherever
they stand, and no list of phrases needs to know their positions. A chunk also
holds the next words after it, as many as a phrase may reach over the cut; a phrase
belongs to the chunk in which it starts, so none counts twice. The distinct chunks
with their frequencies are the dictionary; phrases are counted inside it, weighted.

Pairs of words are counted first, by hash, as most of them are rare and their texts
would fill the shuffle. A phrase is then counted by its text only where all its pairs
are frequent enough. This is looked up in a bitmap of a fixed size: a wrong hit costs
work but never changes a count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intersettle.llm.tables import stored
from intersettle.llm.words import mix, piece_hashes, slices, text_bytes

MIN_COUNT = 100
LONGEST = 5
TOP = 2000
#: Chunks begin at one of so many word pairs on average.
CHUNK_WORDS = 16
#: Hashes by which pairs are counted; a multiple of ``PAIR_BITS``. Few pairs share one, and it takes five bytes.
PAIR_HASHES = 1 << 40
#: Bits of the bitmap of frequent pairs: 16 MB, however many pairs there are.
PAIR_BITS = 1 << 27
#: Shares in which the phrases of a language are ranked first.
SHARES = 100
_BITMAP = 32768  # bits in one bitmap of Spark's bitmap functions

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9]] = True
_END = np.zeros(256, bool)
_END[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True


class _Pieces:
    """Words of texts: ``data[starts:ends]`` each, ``left`` words from each one to the end of its piece."""

    def __init__(self, column: pa.Array) -> None:
        data, offsets = text_bytes(column)
        self.data, offsets = _LOWER[data[offsets[0] : offsets[-1]]], offsets - offsets[0]
        n = len(self.data)
        inside = ~(_SPACE | _END)[self.data]
        joined = np.zeros(n + 1, bool)
        joined[1:n] = inside[1:] & inside[:-1]
        joined[offsets] = False
        self.starts = np.flatnonzero(inside & ~joined[:n])
        self.ends = np.flatnonzero(inside & ~joined[1:]) + 1
        self.text = np.searchsorted(offsets, self.starts, side="right") - 1
        breaks = np.concatenate([[0], np.cumsum(_END[self.data])])[self.starts]
        last = np.ones(len(self.starts), bool)
        last[:-1] = (breaks[1:] != breaks[:-1]) | (self.text[1:] != self.text[:-1])
        stops = np.flatnonzero(last) + 1
        self.left = stops[np.searchsorted(stops, np.arange(len(self.starts)), side="right")] - np.arange(len(self.starts))
        self.hashes = piece_hashes(self.data, self.starts, inside)

    def pairs(self) -> np.ndarray:
        """Hash of each word with its next one; meaningless for the last word of a piece."""
        return mix(self.hashes * np.uint64(0xC2B2AE3D27D4EB4F) + np.concatenate([self.hashes[1:], self.hashes[:1]]))

    def phrases(self, first: np.ndarray, length: np.ndarray) -> pa.Array:
        """The text of ``length`` words from each word of ``first`` on, joined by single spaces."""
        width = self.ends - self.starts + 1
        at = np.concatenate([[0], np.cumsum(width)])
        source = np.repeat(self.starts - at[:-1], width) + np.arange(at[-1])
        line = np.concatenate([self.data, [np.uint8(32)]])[source]
        line[at[1:] - 1] = 32
        begin, size = at[first], at[first + length] - at[first] - 1
        offsets = np.concatenate([[0], np.cumsum(size)])
        out = line[np.repeat(begin - offsets[:-1], size) + np.arange(offsets[-1])]
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())


def _cuts(pieces: _Pieces) -> np.ndarray:
    """Whether a chunk may begin at a word: decided by it and the next word of its piece."""
    return (pieces.pairs() % np.uint64(CHUNK_WORDS) == 0) & (pieces.left > 1)


def chunk_dictionary(docs: DataFrame, longest: int = LONGEST) -> DataFrame:
    """(lang, chunk, freq): the distinct chunks of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(1)):
                pieces = _Pieces(batch.column(1).slice(lo, hi - lo))
                n = len(pieces.starts)
                if not n:
                    continue
                begins = _cuts(pieces)
                begins[0] = True
                begins[1:] |= pieces.left[:-1] == 1
                first = np.flatnonzero(begins)
                own = np.diff(np.concatenate([first, [n]]))
                # Two more words at least, for they show where the next chunk begins.
                length = np.minimum(own + max(longest - 1, 2), pieces.left[first])
                lang = batch.column(0).slice(lo, hi - lo).take(pa.array(pieces.text[first]))
                yield pa.RecordBatch.from_arrays([lang, pieces.phrases(first, length)], ["lang", "chunk"])

    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    chunks = docs.select(lang, F.col("text").cast("string").alias("text")).mapInArrow(run, "lang string, chunk string")
    return chunks.groupBy("lang", "chunk").agg(F.count(F.lit(1)).alias("freq"))


def _own(pieces: _Pieces, chunks: int) -> np.ndarray:
    """Whether a word is in its chunk's own part, which ends where the next chunk begins: at the first cut after the first word."""
    heads = np.searchsorted(pieces.text, np.arange(chunks))
    cuts = _cuts(pieces)
    cuts[heads] = False
    seen = np.cumsum(cuts)
    return seen == np.concatenate([[0], seen])[heads][pieces.text]


def frequent_pairs(dictionary: DataFrame, min_count: int) -> np.ndarray:
    """A bitmap, ``PAIR_BITS`` bits in all, of the hashes of all pairs with ``min_count`` occurrences in any languages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = _Pieces(batch.column(0))
            if not len(pieces.starts):
                continue
            first = np.flatnonzero(_own(pieces, len(batch)) & (pieces.left > 1))
            pairs = (pieces.pairs()[first] % np.uint64(PAIR_HASHES)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), batch.column(1).take(pa.array(pieces.text[first]))], ["pair", "freq"])

    counts = dictionary.select("chunk", "freq").mapInArrow(run, "pair long, freq long").groupBy("pair").agg(F.sum("freq").alias("freq"))
    # Spark numbers bitmaps from 1, and bits from 1 to _BITMAP within them.
    bits = counts.where(F.col("freq") >= min_count).select((F.col("pair") % PAIR_BITS + 1).alias("bit"))
    parts = bits.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")
    )
    out = np.zeros(PAIR_BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        at = (row["part"] - 1) * _BITMAP // 8
        out[at : at + _BITMAP // 8] = np.frombuffer(row["bits"], np.uint8)
    return out


def count_phrases(dictionary: DataFrame, longest: int, pairs: np.ndarray) -> DataFrame:
    """(lang, words, phrase, freq) of all words and of the phrases whose pairs are all in the bitmap ``pairs``.

    A phrase counts in the chunk in whose own part it starts.
    """
    sent = dictionary.sparkSession.sparkContext.broadcast(pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = _Pieces(batch.column(1))
            n = len(pieces.starts)
            if not n:
                continue
            alive = _own(pieces, len(batch))
            bit = pieces.pairs() % np.uint64(PAIR_BITS)
            known = (sent.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
            for length in range(1, longest + 1):
                if length > 1:
                    alive = alive & (pieces.left >= length)
                    alive[: max(n - length + 1, 0)] &= known[length - 2 : n - 1]
                first = np.flatnonzero(alive)
                rows = pa.array(pieces.text[first])
                columns = [
                    batch.column(0).take(rows),
                    pa.array(np.full(len(first), length, np.int32)),
                    pieces.phrases(first, np.full(len(first), length)),
                    batch.column(2).take(rows),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "words", "phrase", "freq"])

    found = dictionary.select("lang", "chunk", "freq").mapInArrow(run, "lang string, words int, phrase string, freq long")
    return found.groupBy("lang", "words", "phrase").agg(F.sum("freq").alias("freq"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Letters A-Z are folded. Pieces end at ``.,;:!?`` and line breaks; words are
    separated by spaces and tabs. A phrase of 2 to ``longest`` words within a piece
    counts with ``a >= min_count`` occurrences. Cut in two parts that occur ``l``
    and ``r`` times among the language's ``n`` words, it scores ``1000*a*n/(l*r)``,
    rounded down; its lowest cut counts. A phrase that occurs only inside a longer
    one is left out. Null texts are empty, a null language is ``und``, repeated rows
    count each time, and other columns are ignored.
    """
    dictionary = stored(chunk_dictionary(docs, longest), "chunks")
    counted = count_phrases(dictionary, longest, frequent_pairs(dictionary, min_count))
    # Rare words are kept for the size of their language.
    frequent = stored(counted.where((F.col("words") == 1) | (F.col("freq") >= min_count)), "words-and-phrases")
    sizes = frequent.where("words = 1").groupBy("lang").agg(F.sum("freq").alias("n"))
    frequent = frequent.where(F.col("freq") >= min_count)
    candidates = frequent.where("words > 1").withColumn("w", F.split("phrase", " "))

    # Every part of a frequent phrase is as frequent, so its count is at hand.
    part = lambda start, length: F.array_join(F.slice("w", start, length), " ")
    cuts = candidates.select(
        "lang", "phrase", F.col("freq").alias("a"), "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    ).select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.size("w") - F.col("k")).alias("right"))
    counts = lambda side, name: frequent.select("lang", F.col("phrase").alias(side), F.col("freq").alias(name))
    big = lambda name: F.col(name).cast("decimal(38,0)")
    scored = (
        cuts.join(counts("left", "l"), ["lang", "left"])
        .join(counts("right", "r"), ["lang", "right"])
        .join(sizes, "lang")
        .withColumns({"over": (big("a") * big("n") * 1000).cast("decimal(38,0)"), "under": (big("l") * big("r")).cast("decimal(38,0)")})
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("cut"))
    )

    inner = F.explode(
        F.expr("flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), i -> array_join(slice(w, i, m), ' '))))")
    )
    inside = (
        candidates.where("words > 2")
        .select("lang", "freq", inner.alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("freq").alias("longer"))
    )
    kept = scored.join(inside, ["lang", "phrase"], "left").where("longer is null or longer < a")
    # The first of each share of a language's phrases, then the first of these: no task ranks a whole language.
    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    ranked = kept.withColumn("share", share)
    for keys in (["lang", "share"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
