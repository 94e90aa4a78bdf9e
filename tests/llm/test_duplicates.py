"""Near copies, repeated passages and recurring lines against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from intersettle.llm.line_templates import _lines, drop_recurring_lines
from intersettle.llm.near_duplicates import near_duplicates
from intersettle.llm.repeats import _verdicts, remove_repeats
from intersettle.llm.tables import components, whole_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_documents() -> list[tuple]:
    """Made-up texts: originals, exact and near copies, shared passages, and odd rows."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    text = lambda n: [draw.choice(words) for _ in range(n)]
    passage, originals = text(70), [text(draw.randint(60, 200)) for _ in range(12)]
    texts = [" ".join(t) for t in originals]
    for t in originals[:6]:
        for edits in (0, 1, 2, 5, 9):
            copy = list(t)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = "edited"
            texts.append("\n".join([" ".join(copy[:20]), " ".join(copy[20:]).upper() if edits == 1 else " ".join(copy[20:])]))
    texts += [" ".join([*text(30), *passage, *text(30)]) for _ in range(5)]
    texts += [None, "", " \t\n", "one two", "one  two", "ein Satz é ü", "same " * 300, "same " * 200]
    return [(i * 3, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_documents(), "doc_id long, text string")


def expected_groups(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("region_size", [4000, 3])
def test_near_duplicates_match_brute_force(documents, region_size):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(documents, region_size=region_size).collect()}
    assert found == expected_groups(made_up_documents())


@pytest.mark.parametrize("bucket_rows", [50_000, 2])
def test_repeated_passages_match_brute_force(documents, bucket_rows):
    rows = [(i, WORD.findall(t or "")) for i, t in made_up_documents()]
    first: dict[tuple, int] = {}
    for i, words in rows:
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k : k + 50]), i)
    expected = {}
    for i, words in rows:
        gone = {k + j for k in range(len(words) - 49) if first[tuple(words[k : k + 50])] < i for j in range(50)}
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    found = remove_repeats(documents, bucket_rows=bucket_rows).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in found} == expected
    assert sum(n for _, n, _ in expected.values()) > 300


def test_groups_of_more_than_two_gigabytes_stay_whole():
    size = 1_100_000_000
    value = pa.Array.from_buffers(pa.binary(), 1, [None, pa.py_buffer(np.array([0, size], np.int32)), pa.py_buffer(np.zeros(size, np.uint8))])
    batches = [pa.RecordBatch.from_arrays([pa.array([7]), value], ["key", "value"]) for _ in range(2)]
    assert [len(b) for b in whole_groups(iter(batches), ["key"])] == [2]


def test_buckets_of_one_passage_agree_on_its_first_document(spark):
    passage = " ".join(f"w{i}" for i in range(50))
    rows = [(1, 8, i % 8, i, f"a{i} {passage} b{i}".encode(), 100 - i) for i in range(64)]
    strings = spark.createDataFrame(rows, "minimiser long, buckets int, bucket int, digest long, string binary, doc_id long")
    found = {r["digest"]: r["smallest"] for r in _verdicts(strings, 50).collect()}
    assert found == {i: [100 - i, 37, 100 - i] for i in range(64)}


def test_empty_table_and_clashing_columns(spark):
    rows = spark.createDataFrame([], "doc_id long, text string, key int, pivot int, lines_dropped int")
    assert near_duplicates(rows).collect() == remove_repeats(rows).collect() == drop_recurring_lines(rows).collect() == []


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (99, 99)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(edges).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 100: 99}


def test_recurring_lines_go_and_copied_documents_stay(spark):
    own = lambda i: f"only document {chr(97 + i % 26)}{'x' * (i // 26)} says this here"
    rows = [(i, f"{own(i)} first\nPage {i} of the handbook\n{own(i)} last") for i in range(30)]
    rows += [(100 + i, "A copied report begins\nwith lines that it keeps\nin every copy") for i in range(30)]
    rows += [(200, None), (201, ""), (202, "Page 7 of the handbook")]
    found = {r["doc_id"]: r for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i]["text"] == f"{own(i)} first\n{own(i)} last" and found[i]["lines_dropped"] == 1 for i in range(30))
    assert all(found[i]["text"] == dict(rows)[i] and not found[i]["lines_dropped"] for i in dict(rows) if i >= 100)


def kept_texts(spark, texts: list[str]) -> list[str]:
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in drop_recurring_lines(rows).orderBy("doc_id").collect()]


def own_line(i: int) -> str:
    return f"{chr(97 + i % 26)}{chr(97 + i // 26)} is told in this document and in no other one of them"


def test_blocks_go_from_all_documents_and_near_copies_stay(spark):
    block = "We use cookies on this site for you\nto remember what you chose\nand to count our visitors"
    texts = [f"{own_line(i)}\n{block}" for i in range(20)] + [f"{own_line(0)}\n{block}"] * 100
    report = [f"{own_line(100 + k)} as reported" for k in range(12)]
    copies = ["\n".join([*report[: i % 12], own_line(200 + i), *report[i % 12 + 1 :]]) for i in range(24)]
    # Very many other lines of the same length and beginning, each with words of its own.
    letters = lambda n: str(n).translate(str.maketrans("0123456789", "abcdefghij"))
    crowd = ["\n".join("We use cookies " + " ".join(letters(n) + w for w in "pqrst") for n in range(9000))]
    assert kept_texts(spark, texts + copies + crowd) == [own_line(i) for i in range(20)] + [own_line(0)] * 100 + copies + crowd


def test_short_lines_recur_too(spark):
    assert kept_texts(spark, [f"{own_line(i)}\nRead more\nShare" for i in range(12)]) == [own_line(i) for i in range(12)]


def test_rows_of_figures_stay(spark):
    texts = [f"{own_line(i)}\n{i} {7 * i} {90 - i}\n{i}" for i in range(12)]
    assert kept_texts(spark, texts) == texts


def test_any_space_parts_the_words_of_a_recurring_line(spark):
    spaces = [" ", "\t", "\v", "\f", "\r", " \t "]
    texts = [f"{own_line(i)}\n \t\r\n{spaces[i % 6]}Read{spaces[i % 6]}more\r" for i in range(12)]
    assert kept_texts(spark, texts) == [f"{own_line(i)}\n \t\r" for i in range(12)]


def test_lines_repeat_no_work_on_their_whole_text(documents, capsys):
    _lines(documents).explain()
    for_each_line, for_each_text = capsys.readouterr().out.split("Generate ")
    assert "text#" not in for_each_line and "text#" in for_each_text
    assert "lambda" not in for_each_line + for_each_text
