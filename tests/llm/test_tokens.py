"""Tokenization, packing and the language model against libraries and direct computation."""

from __future__ import annotations

import collections
import math
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from intersettle.llm.byte_pairs import BytePairs, decode_texts, encode_texts
from intersettle.llm.language_model import PULL, EliasFano, score_documents
from intersettle.llm.packing import configurations, joined_sequences, packed_sequences

#: The split pattern that the vocabulary was made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def made_up_texts() -> list[str]:
    draw = random.Random(5)
    texts = ["", "  a  b\n\n c\x1c\x1d x\x85y z", "aaaa" * 500, "é💥 'll I'd 12³ <|endoftext|>", " \n ", "\x00\x01", "über die Brücke"]
    return texts + ["".join(draw.choice("abc etaoin'st\n\t1é.-") for _ in range(300)) for _ in range(60)]


def test_token_ids_equal_the_libraries():
    pairs, texts = BytePairs(ranks()), made_up_texts()
    own = pairs.encode(texts)
    public = tiktoken.Encoding("public", pat_str=PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})
    other = Tokenizer.from_file(ranks().replace(".tiktoken", ".json"))
    other.encode_special_tokens = True
    assert [i.tolist() for i in own] == [public.encode_ordinary(t) for t in texts]
    assert [i.tolist() for i in own] == [e.ids for e in other.encode_batch(texts, add_special_tokens=False)]


def test_texts_survive_the_round_trip(spark):
    rows = [*enumerate(made_up_texts()), (900, None)]
    encoded = encode_texts(spark.createDataFrame(rows, "doc_id long, text string"), ranks())
    found = {r["doc_id"]: r for r in decode_texts(encoded, ranks()).collect()}
    assert {i: bytes(r["decoded"]).decode() for i, r in found.items()} == {i: t or "" for i, t in rows}
    assert found[900]["n_tokens"] == 0


def test_packing_places_every_token(spark):
    texts = {i: t * (1 + i % 4) for i, t in enumerate(made_up_texts())} | {900: None}
    packed = packed_sequences(spark.createDataFrame([*texts.items()], "doc_id long, text string"), ranks(), length=256, with_ids=True)
    rows = packed.collect()
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0) and len(r["token_ids"]) == 4 * r["length"]
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    total = sum(ends.values())
    assert max(ends.values()) <= 256
    rooms: list[int] = []  # first fit, longest piece first
    for length in sorted((r["length"] for r in rows), reverse=True):
        place = next((i for i, room in enumerate(rooms) if room >= length), None)
        if place is None:
            rooms.append(256 - length)
        else:
            rooms[place] -= length
    assert len(ends) <= len(rooms)
    pairs = BytePairs(ranks())
    for i, text in texts.items():
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(r["token_ids"] for r in pieces), "<u4").tolist()
        assert ids == [*pairs.encode([text or ""])[0].tolist(), 2]
        assert all(r["length"] == 256 for r in pieces[1:])
    assert sum(len(r["token_ids"]) for r in joined_sequences(packed).collect()) == 4 * total


def test_configurations_use_up_the_histogram():
    histogram = np.random.default_rng(4).integers(0, 40, size=64)
    chosen = configurations(histogram, rounds=200)
    assert (sum(times * counts for times, counts in chosen) == histogram).all()
    assert all((counts * np.arange(1, 65)).sum() <= 64 for _, counts in chosen)


def test_elias_fano_finds_what_it_holds(tmp_path):
    values = np.unique(np.random.default_rng(6).integers(0, 1 << 50, size=5000).astype(np.uint64))
    with open(tmp_path / "levels", "w+b") as scratch:
        sequence = EliasFano(values, scratch)
        assert (sequence.part(0, len(values)) == values).all() and (sequence.part(17, 99) == values[17:99]).all()
        asked = np.sort(np.r_[values[::7], values[::5] + np.uint64(1)])
        found = sequence.find(asked, step=300)
    assert (found == np.where(np.isin(asked, values), np.searchsorted(values, asked), -1)).all()


@pytest.mark.parametrize("part_bytes", [1 << 20, 600])
def test_scores_match_direct_counts(spark, part_bytes):
    draw = random.Random(8)
    texts = {i: " ".join(draw.choice("the The a of to dog cat runs sees".split()) for _ in range(draw.randint(0, 60))) for i in range(80)}
    texts |= {500: None, 501: "", 502: "unheard words"}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in texts.items()}
    train = [t for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2]
    single = collections.Counter(w for t in train for w in t)
    double = collections.Counter(p for t in train for p in zip([None, *t], t, strict=False))
    total, size = sum(single.values()), len(single)
    usual = lambda w: (single[w] + 1) / (total + size + 1)
    found = {r["doc_id"]: r for r in score_documents(spark.createDataFrame([*texts.items()], "doc_id long, text string"), part_bytes).collect()}
    assert set(found) == set(texts)
    for i, words in tokens.items():
        r = found[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(single[w] > 0 for w in words), total)
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 7 == 2)
        assert math.isclose(r["base_score"], sum(math.log10(usual(w)) for w in words), rel_tol=1e-9)
        model = sum(math.log10((double[v, w] + PULL * usual(w)) / (single[v] + PULL)) for v, w in zip([None, *words], words, strict=False))
        assert abs(r["score"] - model) < 1e-3 * len(words)
