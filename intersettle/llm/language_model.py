"""Scores of documents under a word-pair language model of the corpus itself.

The probability of a word after another one is smoothed towards its frequency:

    p(w | v) = (n(v w) + PULL * p(w)) / (n(v) + PULL),   p(w) = (n(w) + 1) / (N + V + 1)

with counts from the training documents, N tokens and V distinct ones. The model
is a trie that starts with the predicted word and goes on to the word before it.
It is divided by predicted word, so no task holds all of it: every occurrence of
a word travels to the part that knows the word, is looked up there, and the
logarithms are added up by document, in one packed reply for each block of documents. Since each token of a text is also the
context of one other, n(v) can be subtracted where the word v itself is looked up.

A part stores its levels as Elias-Fano sequences, with a two-byte quantised
value table beside them, in one memory-mapped scratch file. Contexts are searched
relative to their word.
"""

from __future__ import annotations

import tempfile
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intersettle.llm.tables import group_bounds, pack, stored, unpack, whole_groups
from intersettle.llm.words import mix, slices, split_words

#: Weight of a word's overall frequency against the counts after its context.
PULL = 300.0
#: Bytes of text whose words make one part of the model, about two million words.
PART_BYTES = 10 << 20

_END = np.uint64(0x5EED0FD0C5E7D000)
_BLOCK = 4096


class EliasFano:
    """A sorted sequence of 64-bit numbers in about two bits each plus low bytes."""

    def __init__(self, values: np.ndarray, scratch):
        self.n = len(values)
        top = int(values[-1]) if self.n else 0
        spare = max((top // max(self.n, 1)).bit_length() - 1, 0)
        self.low_bytes = min(-(-spare // 8), 7)
        high = (values >> np.uint64(8 * self.low_bytes)).astype(np.int64)
        bits = np.zeros((int(high[-1]) if self.n else 0) + self.n + 1, np.uint8)
        bits[high + np.arange(self.n)] = 1
        bits = np.packbits(bits)
        blocks = np.add.reduceat(np.bitwise_count(bits).astype(np.int64), np.arange(0, len(bits), _BLOCK))
        self.before = np.r_[0, np.cumsum(blocks)]
        low = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.low_bytes]
        self.bits, self.low = mapped(bits, scratch), mapped(np.ascontiguousarray(low), scratch)

    def part(self, start: int, end: int) -> np.ndarray:
        """The numbers at places ``start`` to ``end``."""
        if start >= end:
            return np.zeros(0, np.uint64)
        first = int(np.searchsorted(self.before, start, side="right")) - 1
        last = int(np.searchsorted(self.before, end, side="left"))
        ones = np.flatnonzero(np.unpackbits(self.bits[first * _BLOCK : last * _BLOCK]))
        at = np.arange(start, end)
        high = ones[at - self.before[first]] + first * _BLOCK * 8 - at
        low = np.zeros((end - start, 8), np.uint8)
        low[:, : self.low_bytes] = self.low[start:end]
        return (high.astype(np.uint64) << np.uint64(8 * self.low_bytes)) | low.view("<u8").reshape(-1)

    def find(self, wanted: np.ndarray, step: int = 1 << 18) -> np.ndarray:
        """Place of each number of a sorted list, or -1: a search for successors
        that decodes one stretch of the sequence after another."""
        out = np.full(len(wanted), -1, np.int64)
        for start in range(0, self.n, step):
            values = self.part(start, min(start + step, self.n))
            lo, hi = np.searchsorted(wanted, values[0]), np.searchsorted(wanted, values[-1], side="right")
            at = np.searchsorted(values, wanted[lo:hi])
            hit = values[at] == wanted[lo:hi]
            out[lo:hi][hit] = at[hit] + start
        return out


def mapped(values: np.ndarray, scratch) -> np.ndarray:
    """Append an array to a scratch file and map it from there."""
    if not values.size:
        return values
    at = scratch.seek(0, 2)
    values.tofile(scratch)
    scratch.flush()
    return np.memmap(scratch, values.dtype, "r", at, values.shape)


class Quantised:
    """Values as two-byte steps between the smallest and the largest."""

    def __init__(self, values: np.ndarray, scratch):
        self.least = float(values.min(initial=0.0))
        self.step = max(float(values.max(initial=0.0)) - self.least, 1e-9) / 65535
        self.codes = mapped(np.round((values - self.least) / self.step).astype(np.uint16), scratch)

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return self.codes[places] * self.step + self.least


class PairTrie:
    """Two levels: words, and for each word the words seen before it."""

    def __init__(self, words, frequency, after_word, pair_word, pair_context, pair_count, scratch):
        """``pair_*`` are sorted by word and context; ``frequency`` is p(w), ``after_word`` log10(n(w) + PULL)."""
        self.words = EliasFano(words, scratch)
        self.pairs = EliasFano((pair_word.astype(np.uint64) << np.uint64(32)) | pair_context, scratch)
        self.unseen = Quantised(np.log10(PULL * frequency) - after_word, scratch)
        self.seen = Quantised(np.log10(pair_count + PULL * frequency[pair_word]) - after_word[pair_word], scratch)

    def score(self, place: np.ndarray, context: np.ndarray) -> np.ndarray:
        """Terms of sorted (place of the word, context) pairs."""
        found = self.pairs.find((place.astype(np.uint64) << np.uint64(32)) | context)
        out = self.unseen[place]
        out[found >= 0] = self.seen[found[found >= 0]]
        return out


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Per slice of (doc_id, text): document ids, held-out marks, and for each token
    its document's index, its hash and the hash before it. Each text ends in an end token."""
    for batch in batches:
        for lo, hi in slices(batch.column(1)):
            words = split_words(batch.column(1).slice(lo, hi - lo), lower=True)
            ids = batch.column(0).slice(lo, hi - lo).to_numpy()
            held = np.array([zlib.crc32(str(i).encode()) % 7 == 2 for i in ids.tolist()])
            tokens = np.insert(words.hashes, words.first[1:], _END)
            doc = np.repeat(np.arange(hi - lo), words.counts() + 1)
            before = np.r_[_END, tokens[:-1]]
            yield ids, held, doc, tokens, before


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each token hash occurs in the training documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, held, doc, tokens, _ in _tokens(batches):
            word, n = np.unique(tokens[~held[doc]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    return docs.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _send(docs: DataFrame, parts: int, frequent) -> DataFrame:
    """The tokens of many documents for one part of the model, packed in one row.
    ``frequent`` is a broadcast pair of sorted word hashes and their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_back: list[tuple[np.ndarray, ...]] = []
        size = 0
        for found in _tokens(batches):
            held_back.append(found)
            size += len(found[3])
            if size > 1 << 21:
                yield packed(held_back)
                held_back, size = [], 0
        if held_back:
            yield packed(held_back)

    def packed(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        first = np.cumsum([0, *(len(f[0]) for f in found)])
        ids, held = (np.concatenate([f[i] for f in found]) for i in (0, 1))
        doc = np.concatenate([f[2] + a for f, a in zip(found, first[:-1], strict=True)]).astype(np.uint32)
        tokens, before = (np.concatenate([f[i] for f in found]) for i in (3, 4))
        # A very frequent word is spread over the parts by the word before it.
        deal, often = tokens, frequent.value[0]
        if len(often):
            place = np.minimum(np.searchsorted(often, tokens), len(often) - 1)
            deal = np.where(often[place] == tokens, mix(tokens ^ before), tokens)
        part = (deal % np.uint64(parts)).astype(np.uint16 if parts <= 1 << 16 else np.uint32)
        order = np.lexsort((tokens, part))
        edges = np.searchsorted(part[order], np.arange(parts + 1))
        rows = []
        for p in np.flatnonzero(np.diff(edges)).tolist():
            at = order[edges[p] : edges[p + 1]]
            words, runs = np.unique(tokens[at], return_counts=True)
            documents, local = np.unique(doc[at], return_inverse=True)
            kind = np.uint16 if len(documents) < 1 << 16 else np.uint32
            blob = b"".join(
                x.tobytes() for x in (
                    words, runs.astype(np.uint32), (before[at] >> np.uint64(32)).astype(np.uint32), local.astype(kind),
                    ids[documents], held[documents],
                )
            )
            rows.append((p, int(ids[0]), len(words), len(at), len(documents), len(blob), pack(blob)))
        names = ["part", "block", "words", "tokens", "documents", "size", "packed"]
        kinds = [pa.int32(), pa.int64()] + [pa.int32()] * 3 + [pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return docs.mapInArrow(run, "part int, block long, words int, tokens int, documents int, size long, packed binary")


def _received(row: dict) -> tuple[np.ndarray, ...]:
    """Word, context, document id and held-out mark of each token of a packed row."""
    data, at = unpack(row["size"], row["packed"]), 0

    def take(kind, n: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(data, kind, n, at)
        at += out.nbytes
        return out

    words, runs = take(np.uint64, row["words"]), take(np.uint32, row["words"])
    context = take(np.uint32, row["tokens"])
    local = take(np.uint16 if row["documents"] < 1 << 16 else np.uint32, row["tokens"])
    ids, held = take(np.int64, row["documents"]), take(bool, row["documents"])
    return np.repeat(words, runs), context, ids[local], held[local]


#: What a part says about a document, one array each.
_SUMS = {"held_out": bool, "n_tokens": np.uint32, "n_known": np.uint32, "base_score": np.float64, "score": np.float32}


def _replies(block: np.ndarray, docs: np.ndarray, sums: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    """The sums of a part, packed in one row for each block of documents that asked."""
    order = np.lexsort((docs, block))
    edges = np.flatnonzero(np.r_[True, np.diff(block[order]) != 0, True]) if len(order) else np.zeros(1, int)
    rows = []
    for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        at = order[lo:hi]
        # Ids are sent as steps, which pack better.
        blob = np.diff(docs[at], prepend=0).tobytes()
        blob += b"".join(x[at].astype(kind).tobytes() for x, kind in zip(sums, _SUMS.values(), strict=True))
        rows.append((int(block[at[0]]), len(at), len(blob), pack(blob)))
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["block", "documents", "size", "packed"])


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document of a block from the replies of all parts."""
    for batch in whole_groups(batches, ["block"]):
        for lo, hi in group_bounds(batch, ["block"]):
            found: list[list[np.ndarray]] = [[] for _ in range(1 + len(_SUMS))]
            for row in batch.slice(lo, hi - lo).to_pylist():
                data, at = unpack(row["size"], row["packed"]), 0
                for i, kind in enumerate([np.int64, *_SUMS.values()]):
                    values = np.frombuffer(data, kind, row["documents"], at)
                    at += values.nbytes
                    found[i].append(np.cumsum(values) if i == 0 else values)
            docs, place = np.unique(np.concatenate(found[0]), return_inverse=True)
            sums = [np.bincount(place, np.concatenate(f), len(docs)) for f in found[1:]]
            columns = [docs, sums[0] > 0, sums[1].astype(np.int64), sums[2].astype(np.int64), sums[3], sums[4]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", *_SUMS])


def score_part(
    words: np.ndarray, context: np.ndarray, doc: np.ndarray, held: np.ndarray, total: int, distinct: int,
    frequent: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, ...]:
    """Sums by document over the tokens of one part of the model."""
    known, word = np.unique(words, return_inverse=True)
    count = np.bincount(word[~held], minlength=len(known))
    _, here, there = np.intersect1d(known, frequent[0], assume_unique=True, return_indices=True)
    count[here] = frequent[1][there]
    frequency = (count + 1) / (total + distinct + 1)
    pairs, pair = np.unique((word.astype(np.uint64) << np.uint64(32)) | context, return_inverse=True)
    trained = np.bincount(pair[~held], minlength=len(pairs))
    kept = trained > 0
    place, before = (pairs >> np.uint64(32)).astype(np.int64), pairs & np.uint64(0xFFFFFFFF)
    with tempfile.TemporaryFile() as scratch:
        trie = PairTrie(known, frequency, np.log10(count + PULL), place[kept], before[kept], trained[kept], scratch)
        score = trie.score(place, before)[pair]
        del trie
    docs, at = np.unique(doc, return_inverse=True)
    add = lambda x: np.bincount(at, x, len(docs))
    marks = np.zeros(len(docs), bool)
    marks[at] = held
    return docs, marks, np.bincount(at, minlength=len(docs)), add(count[word] > 0).astype(np.int64), add(np.log10(frequency)[word]), add(score)


def score_documents(docs: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for ``docs`` (doc_id, text).

    Documents with ``crc32(doc_id) % 7 == 2`` are held out from training.
    ``base_score`` is the log10 probability by word frequency alone, ``score``
    that of the model, with values rounded to the steps of its tables. A text
    ends in an end token, so a null or empty one has that token only. Rows that
    repeat a doc_id are added up as one document, rows without a doc_id are left
    out, and other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.where("doc_id IS NOT NULL")
    parts = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes
    counts = stored(word_counts(docs), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    # Words that would fill an eighth of a part by themselves: at most eight for each part.
    rows = counts.where(F.col("n") * 8 > total / parts).collect() if parts > 1 else []
    words, n = np.array([r["word"] for r in rows], np.int64).view(np.uint64), np.array([r["n"] for r in rows], np.int64)
    order = np.argsort(words)
    frequent = docs.sparkSession.sparkContext.broadcast((words[order], n[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, ["part"]):
            for lo, hi in group_bounds(batch, ["part"]):
                rows = batch.slice(lo, hi - lo).to_pylist()
                tokens = [_received(row) for row in rows]
                asked = np.repeat([row["block"] for row in rows], [len(t[0]) for t in tokens])
                words, context, doc, held = (np.concatenate(c) for c in zip(*tokens, strict=True))
                del tokens, rows
                first = np.unique(doc, return_index=True)[1]
                found, *sums = score_part(words, context, doc, held, total, distinct, frequent.value)
                yield _replies(asked[first], found, tuple(sums))

    dealt = _send(docs, parts, frequent).repartition(parts, "part").sortWithinPartitions("part")
    replies = dealt.mapInArrow(run, "block long, documents int, size long, packed binary")
    sums = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    add = lambda c: F.sum(c).alias(c)
    return (
        replies.repartition("block").sortWithinPartitions("block").mapInArrow(_added_up, sums)
        .groupBy("doc_id", "held_out")
        .agg(add("n_tokens"), add("n_known"), add("base_score"), add("score"))
        .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
    )
