"""Exact Jaccard join of documents on word shingles.

One minus the Jaccard similarity is a metric, so documents can be joined in
regions around pivots:

1. Documents with the same shingle set form a class, and only the smallest id
   of each class goes on.
2. Two linked sets must share one of their first ``n - ceil(t * n) + 1``
   shingles in any common order. Rare shingles come first: a table of
   ``2 ** SKETCH_BITS`` counters, filled from all documents, tells which
   shingles are common. It only orders them and cannot lose a link.
3. Documents that share such a shingle, and whose sizes allow a link, are put
   into the region of a pivot, the smallest of them. A document on the border
   of several regions goes to each. Counts of its shingles by range of hashes
   show cheaply which members of a region cannot have a partner there; only the
   texts of the others travel.
4. Each region joins its documents exactly: distances to one member after
   another are computed, and by the triangle inequality only documents whose
   distances to every such member differ by at most ``1 - t`` can be linked. The
   search ends when all remaining candidates are already connected, so a large
   group of near copies takes few steps. Regions above ``REGION_SIZE`` members
   are divided into blocks whose pairs are joined as regions of their own.
5. The links found connect the classes to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intersettle.llm.tables import components, group_bounds, packed_documents, stored, unpack_column, whole_groups
from intersettle.llm.words import Words, gram_hashes, mix, slices, split_words

#: Counters that tell common shingles from rare ones; 4 MB whatever the input's size.
SKETCH_BITS = 20
#: Most documents whose shingle sets one task holds at once.
REGION_SIZE = 4000

_CHUNKS = 64
_REGION = ["pivot", "block_a", "block_b"]


def shingle_sets(words: Words, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer
    words than ``length`` has all of them as its one shingle."""
    grams = gram_hashes(words.hashes, length)
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= length:
            yield np.unique(grams[a : b - length + 1])
        elif b > a:
            yield mix(gram_hashes(words.hashes[a:b], int(b - a)) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def shares(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall in each of ``2 ** k`` equal ranges of hashes, about
    three to six in each. The counts fit a byte: hashes spread evenly."""
    bits = max(len(shingles) // 3, 1).bit_length() - 1
    ranges = shingles >> np.uint64(64 - bits) if bits else np.zeros(len(shingles), np.uint64)
    return np.bincount(ranges.astype(np.int64), minlength=1 << bits).astype(np.uint8)


def have_partner(sizes: np.ndarray, counts: list[np.ndarray], percent: int) -> np.ndarray:
    """Which members of a region may be linked with another one.

    Two sets have at most as many shingles in common as the smaller counts of
    their ranges add up to, so no link is lost.
    """
    found = np.zeros(len(sizes), bool)
    widths = np.array([len(c) for c in counts])
    for width in np.unique(widths):
        # A linked set has the same number of ranges, or twice as many.
        rows = np.flatnonzero((widths == width) | (widths == 2 * width))
        table = np.array([c if len(c) == width else c.reshape(-1, 2).sum(axis=1) for c in (counts[r] for r in rows)], np.uint8)
        n = sizes[rows]
        for i in range(len(rows)):
            if found[rows[i]]:
                continue
            near = np.flatnonzero(100 * np.minimum(n, n[i]) >= percent * np.maximum(n, n[i]))
            common = np.minimum(table[near], table[i]).sum(axis=1, dtype=np.int64)
            linked = near[100 * common >= percent * (n[near] + n[i] - common)]
            if len(linked) > 1:  # itself and others
                found[rows[linked]] = True
    return found


def _with_partner(members: DataFrame, percent: int) -> DataFrame:
    """Drop the members of each region that cannot be linked with any other of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, _REGION):
            sizes = batch.column("n_shingles").to_numpy()
            counts = [np.frombuffer(c, np.uint8) for c in batch.column("counts").to_pylist()]
            keep = np.concatenate([have_partner(sizes[lo:hi], counts[lo:hi], percent) for lo, hi in group_bounds(batch, _REGION)])
            yield batch.filter(pa.array(keep)).select([*_REGION, "doc_id"])

    dealt = members.select(*_REGION, "doc_id", "n_shingles", "counts").repartition(*_REGION).sortWithinPartitions(*_REGION)
    return dealt.mapInArrow(run, "pivot long, block_a int, block_b int, doc_id long")


def shingle_levels(docs: DataFrame, length: int) -> np.ndarray:
    """How common the shingles of each counter are, in half powers of two above the median."""
    size = (1 << SKETCH_BITS) // _CHUNKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for lo, hi in slices(batch.column(0)):
                words = split_words(batch.column(0).slice(lo, hi - lo), lower=True)
                grams = gram_hashes(words.hashes, length)[words.words_left()[: max(len(words.hashes) - length + 1, 0)] >= length]
                total += np.bincount(_counter(grams), minlength=len(total))
        if total.any():
            yield chunks(enumerate(total.reshape(_CHUNKS, size)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                totals[chunk] = totals.get(chunk, 0) + np.frombuffer(counts, np.int64)
        if totals:
            yield chunks(totals.items())

    def chunks(parts) -> pa.RecordBatch:
        ids, counts = zip(*parts, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), pa.array([c.tobytes() for c in counts], pa.binary())], ["chunk", "counts"])

    schema = "chunk int, counts binary"
    sums = docs.select("text").mapInArrow(count, schema).repartition(_CHUNKS // 4, "chunk").mapInArrow(add, schema)
    total = np.zeros((_CHUNKS, size), np.int64)
    for row in sums.collect():
        total[row["chunk"]] = np.frombuffer(row["counts"], np.int64)
    total = total.reshape(-1)
    return np.floor(2 * np.log2(np.maximum(total / max(np.median(total), 1), 1))).astype(np.uint8)


def profiles(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, counts, keys): each document's set size,
    a 128-bit digest of its set, its ``shares``, and the shingles of which a
    linked set has one too."""
    levels = docs.sparkSession.sparkContext.broadcast(shingle_levels(docs, length))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lo, hi in slices(batch.column(1)):
                for s in shingle_sets(split_words(batch.column(1).slice(lo, hi - lo), lower=True), length):
                    scrambled = mix(s)
                    n = len(s)
                    order = np.lexsort((scrambled, levels.value[_counter(s)]))[: n - -(-n * percent // 100) + 1]
                    rows.append((n, int(scrambled.sum(dtype=np.uint64)), int(mix(scrambled).sum(dtype=np.uint64)), shares(s).tobytes(), s[order]))
            n, a, b, counts, keys = zip(*rows, strict=True) if rows else [()] * 5
            signed = lambda x: np.array(x, np.uint64).view(np.int64)
            ends = np.cumsum([0, *map(len, keys)])
            flat = signed(np.concatenate(keys)) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(signed(a)), pa.array(signed(b)), pa.array(counts, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))],
                ["doc_id", "n_shingles", "set_a", "set_b", "counts", "keys"],
            )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, counts binary, keys array<long>")


def regions(keys: DataFrame, percent: int) -> DataFrame:
    """(pivot, doc_id): the regions in which each document may have a link.

    ``keys`` (key, n_shingles, doc_id) is dealt out by key and sorted, so each
    task passes over its rows once and remembers only the last of them. Rows of
    a key are cut where the size grows by more than a link allows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # key, size, pivot and whether the pivot has been emitted
        for batch in batches:
            if not len(batch):
                continue
            key, size, doc = (batch.column(i).to_numpy() for i in range(3))
            cut = np.ones(len(key), bool)
            cut[1:] = (key[1:] != key[:-1]) | (100 * size[:-1] < percent * size[1:])
            if last is not None:
                cut[0] = key[0] != last[0] or 100 * last[1] < percent * size[0]
            heads = np.flatnonzero(cut)
            run_of = np.cumsum(cut) - 1
            pivots = doc[heads]
            if not cut[0]:
                run_of, pivots = run_of + 1, np.r_[last[2], pivots]
            pivot = pivots[run_of]
            members = np.unique(np.stack([pivot[~cut], doc[~cut]]), axis=1)
            centres = np.unique(members[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.r_[members[0], centres]), pa.array(np.r_[members[1], centres])], ["pivot", "doc_id"]
            )
            last = key[-1], size[-1], pivot[-1]

    dealt = keys.repartition("key").sortWithinPartitions("key", "n_shingles", "doc_id")
    return dealt.mapInArrow(run, "pivot long, doc_id long").distinct()


def region_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the members of one region as all its links would."""
    n = len(ids)
    sizes = np.array([len(s) for s in sets])
    shingles, which = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(which, kind="stable")
    owners, starts = owner[order], np.searchsorted(which[order], np.arange(len(shingles) + 1))
    first = np.cumsum(np.r_[0, sizes])
    part = np.arange(n)  # the component of each member so far
    bounds: list[np.ndarray] = []
    links = []
    slack = 1 - percent / 100 + 1e-9
    for i in range(n):
        if (part == part[0]).all():
            break
        open_ = part != part[i]
        open_[:i] = False
        open_ &= (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
        for d in bounds[-16:]:
            open_ &= np.abs(d - d[i]) <= slack
        if not open_.any():
            continue
        mine = which[first[i] : first[i + 1]]
        counts = starts[mine + 1] - starts[mine]
        at = np.repeat(starts[mine] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        common = np.bincount(owners[at], minlength=n)
        union = sizes + sizes[i] - common
        bounds.append(1 - common / union)
        for j in np.flatnonzero((100 * common >= percent * union) & open_):
            if part[j] != part[i]:
                links.append((int(ids[i]), int(ids[j])))
                part[part == part[j]] = part[i]
    return links


def _links(members: DataFrame, length: int, percent: int) -> DataFrame:
    """(a, b): links inside regions; ``members`` has region columns, doc_id and packed texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, _REGION):
            ids = batch.column("doc_id").to_numpy()
            links: list[tuple[int, int]] = []
            for start, end in group_bounds(batch, _REGION):
                part = batch.slice(start, end - start)
                texts = unpack_column(part.column("text_bytes"), part.column("text_packed"))
                sets: list[np.ndarray] = []
                for lo, hi in slices(texts):
                    sets += shingle_sets(split_words(texts.slice(lo, hi - lo), lower=True), length)
                links += region_links(ids[start:end], sets, percent)
            a, b = zip(*links, strict=True) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    dealt = members.select(*_REGION, "doc_id", "text_bytes", "text_packed")
    dealt = dealt.repartition(*_REGION).sortWithinPartitions(*_REGION, "doc_id")
    return dealt.mapInArrow(run, "a long, b long")


def _in_blocks(members: DataFrame, region_size: int) -> DataFrame:
    """Add the block pair that joins each member: (0, 0) in a region that one
    task can hold, else one for each other block of the region."""
    blocks = F.ceil(2 * F.col("n") / region_size).cast("int")
    sizes = members.groupBy("pivot").agg(F.count(F.lit(1)).alias("n"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return (
        members.join(sizes, "pivot")
        .withColumn("blocks", F.when(F.col("n") <= region_size, 1).otherwise(blocks))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("pivot", "doc_id", F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b"))
    )


def near_duplicates(
    docs: DataFrame, length: int = 5, percent: int = 80, region_size: int = REGION_SIZE
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Two documents are linked when their sets of ``length``-word shingles (A-Z
    lower-cased) have a Jaccard similarity of at least ``percent`` hundredths;
    ``component_id`` is the smallest doc_id reachable by links. A text with
    fewer words has one shingle; a null, empty or blank one has none, links with
    nothing and is its own component. Rows that repeat a doc_id with the same
    text are kept and share their component. A row without a doc_id takes the
    component of a document with the same shingles, else null. Other columns are
    ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = stored(profiles(docs, length, percent), "shingle-sets")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = sets.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("class_id"))
    classes = stored(classes, "set-classes")
    keys = sets.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi").select(
        F.explode("keys").alias("key"), "n_shingles", "doc_id"
    )
    members = stored(regions(keys, percent), "regions")
    one_each = sets.dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", "counts")
    members = stored(_with_partner(_in_blocks(members, region_size).join(one_each, "doc_id"), percent), "regions")
    placed = members.join(packed_documents(docs).dropDuplicates(["doc_id"]), "doc_id")
    joined = components(_links(placed, length, percent))
    named = classes.join(joined, F.col("class_id") == F.col("node"), "left").select(
        *same_set, F.coalesce("component", "class_id").alias("component_id")
    )
    return sets.drop("keys", "counts").join(named, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
