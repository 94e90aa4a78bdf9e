"""Quality rules, personal data, page rendering and vector search on small made-up input."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

import pytest

from intersettle.llm.html_text import page_texts, render
from intersettle.llm.neighbours import nearest
from intersettle.llm.personal_data import KINDS, find_personal_data, redact
from intersettle.llm.quality import quality_verdicts


def test_quality_statistics_and_outliers(spark):
    draw = np.random.default_rng(1)
    prose = lambda: " ".join("abcdefgh"[: draw.integers(2, 8)] + str(draw.integers(999)) for _ in range(80))
    rows = [(i, prose(), "en", "web") for i in range(300)]
    junk = " ".join(f"w{i}$$$###" for i in range(80))
    odd = [(900, junk, "en", "web"), (901, None, None, None), (902, "a b", "en", None), (903, "x\ny y\nx\n \n" + prose(), None, "web"),
           (904, "one two three four five six " * 5, "en", "web")]
    found = {r["doc_id"]: r for r in quality_verdicts(spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string")).collect()}
    assert len(found) == 305 and all(found[i]["kept"] for i in range(300))
    assert not found[900]["kept"] and not found[900]["base_failed"] and found[900]["n_symbols"] == 480
    assert found[901]["base_failed"] and found[901]["n_words"] == 0 and not found[901]["kept"]
    assert found[903]["n_dup_lines"] == 1 and found[903]["kept"]
    assert found[904]["n_repeat_words"] == 30 and found[904]["base_failed"]


def test_personal_data_by_format(spark):
    # Made-up addresses and numbers, written for this test.
    rows = [
        (1, "é x a@b.co_x@d.com y +1 (389) 555-5010, 10.0.0.255 and 10.0.0.256."),
        (2, "card 4111 1111-1111 1111 but 4111111111111112 fails"),
        (3, None), (4, ""), (5, "a" * 30_000 + "1" * 30_000 + "+1" + "-" * 9_000),
    ]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).withColumn("left", redact(F.col("text"), F.col("spans")))
    found = {r["doc_id"]: r for r in found.collect()}
    texts = dict(rows)
    spans = lambda i: [(KINDS[s["kind"]], texts[i][s["start"] : s["end"]]) for s in found[i]["base_spans"]]
    assert spans(1) == [("email", "a@b.co"), ("email", "_x@d.com"), ("phone", "+1 (389) 555-5010"), ("ip", "10.0.0.255")]
    assert spans(2) == [("card", "4111 1111-1111 1111")]
    assert found[3]["base_spans"] == found[4]["base_spans"] == found[5]["base_spans"] == []
    assert found[1]["left"] == "é x <email><email> y <phone>, <ip> and 10.0.0.256."


def test_trees_add_numbers_without_a_country_code(spark):
    # Made-up phone numbers and serial numbers to learn from.
    rows = [(i, f"please phone +1 ({200 + i % 700}) 555-{1000 + i} today") for i in range(300)]
    rows += [(1000 + i, f"serial id: {10_000_000 + 7919 * i}/a of the machine") for i in range(300)]
    rows += [(5000, "please phone (212) 555-0199 today")]
    found = {r["doc_id"]: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [KINDS[s["kind"]] for s in found[5000]["spans"]] == ["phone"]
    assert not any(found[1000 + i]["spans"] for i in range(300))


def test_pages_are_laid_out(spark):
    page = (
        "<title>no</title><h1>Head</h1><p>One <b>two</b>\nthree<p>Four<br>five<ul><li>a<li>b<ol start=3><li>x</ol></ul>"
        "<div hidden>no</div><p style='display:none'>no</p><table><tr><th>Name<th>Sum<tr><td>long name<td>1</table><pre>\n  a  b</pre>1 &lt; 2"
    )
    assert render(page) == (
        "Head\n\nOne two three\n\nFour\nfive\n\n- a\n- b\n  3. x\n\nName       Sum\nlong name  1\n\n  a  b\n\n1 < 2"
    )
    for broken in ("<", "<a", "<a href='x>y", "<!-- x", "</li></td>", "<table><td><table><td>x", "<div>" * 20_000):
        assert isinstance(render(broken), str)
    rows = spark.createDataFrame([(1, "u", "<p>x"), (2, None, None), (2, None, None)], "page_id long, url string, html string")
    assert sorted(r["text"] for r in page_texts(rows).collect()) == ["", "", "x"]
    assert not re.search("<", render("<b" + " c" * 1000 + ">"))


def test_the_word_hidden_in_a_value_hides_nothing():
    assert render('<div title="A hidden gem of a town">old town</div>') == "old town"
    assert render("<div title='style=display:none' data-style='display:none'>shown</div>") == "shown"
    for unseen in ("class=a HIDDEN", "hidden=''", 'title="a b" style="color: red; Display : none"', "style=visibility:hidden"):
        assert render(f"a<div {unseen}>no</div>") == "a"


def test_small_sources_are_judged_by_their_language_and_by_all(spark):
    draw = np.random.default_rng(4)
    prose = lambda: " ".join("abcdefgh"[: draw.integers(2, 8)] + str(draw.integers(999)) for _ in range(80))
    junk = " ".join(f"w{i}$$$###" for i in range(80))
    rows = [(i, prose(), "en", None) for i in range(300)]
    rows += [(900, junk, "en", "rare"), (901, junk, "en", "rare"), (902, prose(), "en", "rare"), (903, junk, "fr", "web"), (904, prose(), "fr", "web")]
    found = quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert sorted(r["doc_id"] for r in found if not r["kept"]) == [900, 901, 903] and len(found) == 305


def test_trees_learn_from_rare_examples(spark):
    # Made-up phone numbers, few among many serial numbers.
    rows = [(i, f"please phone +1 ({200 + i % 700}) 555-{1000 + i} today") for i in range(60)]
    rows += [(10_000 + i, f"serial id: {10_000_000 + 7919 * i}/a of the machine") for i in range(3000)]
    rows += [(5000, "please phone (212) 555-0199 today")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), examples=200).where("doc_id >= 5000 AND size(spans) > 0")
    assert [(r["doc_id"], KINDS[r["spans"][0]["kind"]]) for r in found.collect()] == [(5000, "phone")]


def test_nearest_vectors(spark):
    draw = np.random.default_rng(2)
    points = draw.normal(size=(600, 8)) + 4 * draw.normal(size=(12, 8))[np.arange(600) % 12]
    points[50:90] = points[50]  # copies of one vector
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1020, [None] * 8), (1040, []), (None, [1.0] * 8)]
    found = nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    got: dict[int, list] = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q in range(0, 600, 20):
        score = points @ points[q]
        best = [i for i in np.lexsort((np.arange(600), -score.round(9))).tolist() if i != q][:20]
        assert len(got[q]) == 20 and q not in got[q]
        hits += len(set(best) & set(got[q]))
    assert set(got) == set(range(0, 600, 20)) and hits >= 0.9 * 600


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<html><head><title>t</title><p>Hello", "Hello"),
        ("<head><meta charset=x><style>p{}</style>Hello<p>you", "Hello\n\nyou"),
        ("<head><template><p>no</p></template><script>x</script></head><div>yes", "yes"),
        ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td>f<td>g", "a  b  c\n   d  e\nf  g"),
        ("<table><tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d", "a  b\n   c\n   d"),
        ("<table><tr><td>" + "x" * 60 + "<td>1<tr><td>y<td>2", "x" * 60 + "  1\ny" + " " * 61 + "2"),
        ("<table><tr><td>" + "x" * 300 + "<td>1<tr><td>y<td>2", "x" * 300 + "\n" + " " * 202 + "1\ny" + " " * 201 + "2"),
        ("<table><tr><th colspan=2>long head<th>z<tr><td>a<td>b<td>c", "long head  z\na  b       c"),
    ],
)
def test_open_heads_and_wide_and_tall_cells_lose_no_text(page, text):
    assert render(page) == text
