"""Removal of passages that an earlier document already has.

Every window of ``window`` consecutive words that also starts in a document
with a smaller doc_id is found exactly, and the words it covers are removed:

1. The minimiser of a window is the smallest hash among its ``GRAM``-word runs.
   Consecutive windows mostly share it, and equal windows always do.
2. A minimiser that occurs in one document only cannot mark a repeat. Its
   windows stay at home; just the minimisers are counted.
3. The other runs of windows travel as one packed string each to the bucket of
   their minimiser. Equal strings are combined on the way.
4. In the bucket, the windows of all strings are sorted, which gives each
   window the smallest document that has it. A minimiser with very many strings
   is divided into several buckets by the hash of the string. The smallest
   documents of its windows are then combined over all its buckets first, and
   each bucket is told those of the windows it has.
5. The verdicts return to the documents that hold the string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intersettle.llm.tables import packed_documents, stored, unpack_column, whole_groups
from intersettle.llm.words import Words, gram_hashes, slices, split_words, window_minimum

#: Words in the runs whose smallest hash names the bucket.
GRAM = 16
#: Strings of one minimiser for which a further bucket is opened.
BUCKET_ROWS = 50_000


def window_runs(words: Words, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows with one minimiser: the text, the first
    window's word (from the text's start), the number of windows, the minimiser."""
    mini = window_minimum(gram_hashes(words.hashes, gram), window - gram + 1)
    whole = words.words_left()[: len(mini)] >= window
    text = words.doc_of_word()[: len(mini)]
    at = np.flatnonzero(whole)
    if not len(at):
        return at, at, at, mini[:0]
    mini, text = mini[at], text[at]
    head = np.ones(len(at), bool)
    head[1:] = (mini[1:] != mini[:-1]) | (text[1:] != text[:-1])
    heads = np.flatnonzero(head)
    return text[heads], at[heads] - words.first[text[heads]], np.diff(np.r_[heads, len(at)]), mini[heads]


def _runs(docs: DataFrame, window: int, gram: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(1)):
                text, first, n, mini = window_runs(split_words(batch.column(1).slice(lo, hi - lo)), window, gram)
                ids = batch.column(0).slice(lo, hi - lo).take(pa.array(text))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(first, pa.int32()), pa.array(n, pa.int32()), pa.array(mini.view(np.int64))],
                    ["doc_id", "first", "n", "minimiser"],
                )

    return docs.mapInArrow(run, "doc_id long, first int, n int, minimiser long")


def _strings(wanted: DataFrame, window: int) -> DataFrame:
    """The words of each wanted run of windows as one string."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = unpack_column(batch.column(1), batch.column(2))
            for lo, hi in slices(texts):
                words = split_words(texts.slice(lo, hi - lo))
                data = words.data.tobytes()
                out: list[tuple] = []
                runs = batch.column(3).slice(lo, hi - lo).to_pylist()
                for i, doc in enumerate(batch.column(0).slice(lo, hi - lo).to_pylist()):
                    for r in runs[i]:
                        a = int(words.first[i]) + r["first"]
                        b = a + r["n"] + window - 1
                        string = b" ".join(data[words.starts[a] : words.ends[b - 1]].split())
                        out.append((doc, r["first"], r["minimiser"], r["buckets"], string))
                columns = zip(*out, strict=True) if out else [()] * 5
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary()]
                names = ["doc_id", "first", "minimiser", "buckets", "string"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    schema = "doc_id long, first int, minimiser long, buckets int, string binary"
    strings = wanted.select("doc_id", "text_bytes", "text_packed", "runs").mapInArrow(run, schema)
    strings = strings.withColumn("digest", F.xxhash64("string"))
    return strings.withColumn("bucket", F.pmod("digest", "buckets").cast("int"))


def _windows(strings: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each window of the strings."""
    words = split_words(strings)
    hashes = gram_hashes(words.hashes, window)
    at = np.flatnonzero(words.words_left()[: len(hashes)] >= window)
    return words.doc_of_word()[at], hashes[at]


def smallest_documents(batch: pa.RecordBatch, window: int) -> list[np.ndarray]:
    """For each string, the smallest document with each of its windows; rows are
    strings of whole buckets (minimiser, bucket, digest, string, doc_id). A row
    without a string says which document is the smallest with the window ``digest``."""
    row, hashes = _windows(batch.column("string"), window)
    told = np.flatnonzero(batch.column("string").is_null().to_numpy(zero_copy_only=False))
    at = np.r_[row, told]
    hashes = np.r_[hashes, batch.column("digest").to_numpy()[told].view(np.uint64)]
    mini, doc = (batch.column(c).to_numpy()[at] for c in ("minimiser", "doc_id"))
    order = np.lexsort((doc, hashes, mini))
    head = np.ones(len(order), bool)
    head[1:] = (hashes[order][1:] != hashes[order][:-1]) | (mini[order][1:] != mini[order][:-1])
    smallest = np.empty(len(order), np.int64)
    smallest[order] = doc[order][head][np.cumsum(head) - 1]
    return np.split(smallest[: len(row)], np.searchsorted(row, np.arange(1, len(batch))))


def _over_buckets(strings: DataFrame, window: int) -> DataFrame:
    """(minimiser, bucket, digest, string, doc_id): the smallest document of each
    window of the divided minimisers, for each bucket that has the window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(3)):
                part = batch.slice(lo, hi - lo)
                row, hashes = _windows(part.column(3), window)
                keys = [part.column(i).to_numpy()[row] for i in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, keys), pa.array(hashes.view(np.int64))], ["minimiser", "bucket", "doc_id", "digest"]
                )

    divided = strings.where("buckets > 1").select("minimiser", "bucket", "doc_id", "string")
    windows = divided.mapInArrow(run, "minimiser long, bucket int, doc_id long, digest long")
    smallest = windows.groupBy("minimiser", "digest", "bucket").agg(F.min("doc_id").alias("doc_id"))
    smallest = smallest.groupBy("minimiser", "digest").agg(F.min("doc_id").alias("doc_id"), F.collect_list("bucket").alias("in"))
    return smallest.select("minimiser", F.explode("in").alias("bucket"), "digest", F.lit(None).cast("binary").alias("string"), "doc_id")


def _verdicts(strings: DataFrame, window: int) -> DataFrame:
    """(minimiser, bucket, digest, smallest): the smallest document of each window of each string."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, ["minimiser", "bucket"]):
            found = smallest_documents(batch, window)
            ends = np.cumsum([0, *map(len, found)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))
            verdicts = pa.RecordBatch.from_arrays([*batch.columns[:3], lists], ["minimiser", "bucket", "digest", "smallest"])
            yield verdicts.filter(batch.column("string").is_valid())

    distinct = strings.groupBy("minimiser", "bucket", "digest", "string").agg(F.min("doc_id").alias("doc_id"))
    rows = distinct.unionByName(_over_buckets(strings, window))
    dealt = rows.repartition("minimiser", "bucket").sortWithinPartitions("minimiser", "bucket")
    return dealt.mapInArrow(run, "minimiser long, bucket int, digest long, smallest array<long>")


def _without_repeats(docs: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = unpack_column(batch.column(1), batch.column(2)).cast(pa.large_binary()).to_pylist()
            kept, n_words, n_removed = [], [], []
            for text, repeats in zip(texts, batch.column(3).to_pylist(), strict=True):
                words = text.split()
                n_words.append(len(words))
                if repeats:
                    change = np.zeros(len(words) + 1, np.int64)
                    at = np.unique(np.concatenate([np.array(r, np.int64) for r in repeats]))
                    change[at] += 1
                    np.add.at(change, at + window, -1)
                    keep = np.cumsum(change[:-1]) == 0
                    words = [w for w, k in zip(words, keep.tolist(), strict=True) if k]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return docs.select("doc_id", "text_bytes", "text_packed", "repeats").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept_text string"
    )


def remove_repeats(
    docs: DataFrame, window: int = 50, gram: int = GRAM, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) for every row of ``docs`` (doc_id, text).

    Removes each word covered by a window of ``window`` consecutive words that
    also starts in a document with a smaller doc_id, judged on the texts as they
    came. ``kept_text`` has the other words, joined by single spaces. Null,
    empty and short texts lose nothing; nor do rows without a doc_id, which also
    take nothing from others. Rows that repeat a doc_id count as one document
    and should have the same text. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = docs.where("doc_id IS NOT NULL")
    runs = stored(_runs(known, window, gram), "window-runs")
    shared = (
        runs.groupBy("minimiser")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count(F.lit(1)).alias("rows"))
        .where("low < high")
        .select("minimiser", (1 + F.floor(F.col("rows") / bucket_rows)).cast("int").alias("buckets"))
    )
    wanted = (
        runs.join(stored(shared, "shared-minimisers"), "minimiser")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("first", "n", "minimiser", "buckets")).alias("runs"))
    )
    strings = stored(_strings(packed_documents(known).join(wanted, "doc_id"), window), "window-strings")
    verdicts = stored(_verdicts(strings, window), "window-verdicts")
    earlier = F.filter(
        F.transform("smallest", lambda low, i: F.when(low < F.col("doc_id"), F.col("first") + i)), lambda x: x.isNotNull()
    )
    repeats = (
        strings.drop("string")
        .join(verdicts, ["minimiser", "bucket", "digest"])
        .select("doc_id", earlier.alias("at"))
        .where(F.size("at") > 0)
        .groupBy("doc_id")
        .agg(F.collect_list("at").alias("repeats"))
    )
    return _without_repeats(packed_documents(docs).join(repeats, "doc_id", "left"), window)
