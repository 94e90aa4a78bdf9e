"""Periodic runs against brute force."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest

from intersettle.llm.periodic_runs import collapse_runs, find_runs


def brute_force(words: list[str], min_length: int = 12) -> list[tuple[int, int, int]]:
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - lag:
            end = start
            while end < len(words) - lag and words[end] == words[end + lag]:
                end += 1
            if end - start + lag >= max(min_length, 2 * lag):
                found.setdefault((start, end + lag), lag)
            start = end + 1
    return sorted((start, end - start, lag) for (start, end), lag in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts() -> list[str | None]:
    """Made-up texts: random ones over few words, planted runs, and classic repetitive sequences."""
    draw = random.Random(5)
    texts: list[str | None] = [None, "", " \t ", "one", "same " * 11, "same " * 12, "a b " * 6, "a b " * 5 + "a"]
    for size in (2, 2, 3, 5, 40):
        for _ in range(12):
            texts.append(" ".join(f"w{draw.randrange(size)}" for _ in range(draw.randint(10, 150))))
    for _ in range(40):
        text = [f"w{draw.randrange(60)}" for _ in range(draw.randint(20, 200))]
        root = [f"w{draw.randrange(9)}" for _ in range(draw.randint(1, 40))]
        at = draw.randrange(len(text))
        texts.append(" ".join(text[:at] + (root * 9)[: draw.randint(len(root), 4 * len(root) + 12)] + text[at:]))
    morse, fibonacci = ["a"], (["a"], ["a", "b"])
    while len(morse) < 512:
        morse += ["b" if w == "a" else "a" for w in morse]
        fibonacci = (fibonacci[1], fibonacci[1] + fibonacci[0])
    texts += [" ".join(morse), " ".join(fibonacci[0][:600]), ("x " * 20 + "y ") * 6, ("x " * 7 + "y ") * 9 + "x " * 30]
    return texts


def test_runs_and_collapsed_texts_match_brute_force(spark):
    texts = made_up_texts()
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_force(words)
        assert [tuple(r) for r in got[i]["runs"]] == runs, text
        assert got[i]["collapsed_text"] == collapsed(words, runs), text


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("kind", ["one word", "long blocks", "two blocks"])
def test_time_does_not_grow_with_the_square_of_the_length(kind):
    n = 300_000
    i = np.arange(n)
    words = {"one word": i * 0, "long blocks": (i % 1001 == 0).astype(int), "two blocks": i % (n // 2)}[kind]
    start = time.time()
    runs = find_runs(words.astype(np.uint64) + np.uint64(7), np.zeros(n, int))
    assert time.time() - start < 60
    assert (runs[:, 1] - runs[:, 0]).max() == n
