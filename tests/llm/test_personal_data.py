"""Personal data in texts against a direct search, and what the trees add to it.

All addresses and numbers are made up for these tests.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from intersettle.llm.personal_data import KINDS, accepted_from, base_spans, find_personal_data, redact


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def direct_search(text: str) -> list[tuple[int, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m.group()))


def test_spans_by_format_equal_a_direct_search(spark):
    draw = random.Random(7)
    parts = ["a.b@c.de", "@", "é💥", "\n", " ", ", ", "+1 (389) 555-5010", "10.0.0.1", "1.2.3.4.5", "300.1.1.1", "4111 1111 1111 1111", "-", "7", "+", "x"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(40))) for _ in range(300)]
    texts.append("".join(draw.choice(parts) for _ in range(6000)))
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = rows.select("doc_id", base_spans(F.col("text")).alias("spans"), redact(F.col("text"), base_spans(F.col("text"))).alias("left")).collect()
    for r in found:
        want = direct_search(texts[r["doc_id"]])
        assert [tuple(s) for s in r["spans"]] == want
        left, at = "", 0
        for start, kind, end in want:
            if start >= at:
                left += texts[r["doc_id"]][at:start] + f"<{KINDS[kind]}>"
            at = max(at, end)
        assert r["left"] == left + texts[r["doc_id"]][at:]


def test_common_national_numbers_are_found_and_serial_numbers_stay(spark):
    rows = [(i, f"please phone +1 ({200 + i}) 555-{1000 + i} today") for i in range(300)]
    rows += [(1000 + i, f"serial id: {10_000_000 + 7919 * i}/a of the machine") for i in range(300)]
    rows += [(2000 + i, f"please phone ({200 + i}) 555-{3000 + i} today") for i in range(300)]
    rows += [(5000, "from 10.0.0.1 please phone (212) 555-0199 today"), (5001, None), (5002, "")]
    found = {r["doc_id"]: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all([KINDS[s["kind"]] for s in found[i]["spans"]] == ["phone"] for i in [*range(300), *range(2000, 2300)])
    assert not any(found[i]["spans"] for i in [*range(1000, 1300), 5001, 5002])
    assert [KINDS[s["kind"]] for s in found[5000]["spans"]] == ["ip", "phone"]


def test_scores_are_accepted_while_unknown_spans_look_confirmed():
    assert accepted_from([(90, 50, 100), (80, 50, 100), (20, 0, 900)], 0.99) == 80
    assert accepted_from([(90, 60, 6), (40, 40, 4000)], 0.99) == 90
    assert accepted_from([(90, 10, 0), (10, 0, 500)], 0.99) == 90
    assert accepted_from([(50, 0, 10)], 0.99) is None
