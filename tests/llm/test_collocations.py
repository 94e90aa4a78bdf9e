"""Collocations against brute force."""

from __future__ import annotations

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from intersettle.llm.collocations import chunk_dictionary, collocations, count_phrases, frequent_pairs


def brute_force(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, size = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", text):
            words = re.findall("[^ \t]+", piece)
            size[lang] += len(words)
            for n in range(1, 6):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = collections.Counter()
        for p, a in candidates.items():
            for m in range(2, len(p)):
                for i in range(len(p) - m + 1):
                    inside[p[i : i + m]] = max(inside[p[i : i + m]], a)
        scored = []
        for p, a in candidates.items():
            if 100 * inside[p] < 100 * a:
                cuts = [(1000 * a * size[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, size[lang], -score))
    return sorted(out)


def made_up_documents() -> list[tuple]:
    """Made-up texts with set phrases, shared passages, every separator and odd rows."""
    draw = random.Random(11)
    words = [f"w{i}" for i in range(30)] + ["É", "ß", "New", "York", "the"]
    phrases = ["New York City", "as soon as possible", "a a a a", "kick the bucket now and"]
    passage = " ".join(draw.choice(words) for _ in range(80))
    rows = []
    for i in range(300):
        parts = []
        for _ in range(draw.randint(1, 30)):
            parts.append(draw.choice(phrases) if draw.random() < 0.3 else draw.choice(words))
            parts.append(draw.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " ; ", "!?", "\v", "\f", ":"]))
        rows.append((i, "".join(parts) + (passage if i % 3 == 0 else ""), draw.choice(["en", "en", "de", None])))
    rows += [(900, None, "en"), (901, "", None), (902, " . ", "xx"), (903, "one word", "yy"), (904, "same " * 5000, "zz")]
    return rows + rows[:9]


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_match_brute_force(spark, top):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    docs = docs.selectExpr("*", "1 as n", "'x' as phrase", "2 as freq")
    expected = brute_force(rows, 20, top)
    assert len(expected) > 20
    assert sorted(tuple(r) for r in collocations(docs, min_count=20, top=top).collect()) == expected


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def test_only_words_and_frequent_pairs_are_counted_by_text(spark):
    docs = spark.createDataFrame(made_up_documents(), "doc_id long, text string, lang string")
    dictionary = chunk_dictionary(docs.withColumn("lang", F.lit("en"))).cache()
    counted = count_phrases(dictionary, 2, frequent_pairs(dictionary, 20))
    assert counted.where("words = 1 and freq < 20").count() > 0
    assert counted.where("words = 2 and freq >= 20").count() > 0
    assert counted.where("words = 2 and freq < 20").count() == 0


def test_fewer_words_than_the_longest_phrase(spark):
    docs = spark.createDataFrame([(1, "two words", "en")], "doc_id long, text string, lang string")
    assert [tuple(r) for r in collocations(docs, min_count=1).collect()] == [("en", 1, "two words", 1, 1, 1, 2, 2000)]
