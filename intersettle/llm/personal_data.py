"""Personal data in texts: fixed formats, and spans found by boosted trees.

Four kinds are found by their format: mail addresses, IP addresses, card
numbers and international phone numbers. Further ones are written differently,
for instance a phone number without its country code. Generators propose
everything that might be one, overlapping spans included; boosted trees judge each
proposal by its format and by what stands around it.

The trees learn from the same documents. Spans found by format are the confirmed
examples, described without what makes the format certain (the plus sign and
country code). A proposal is unknown, not wrong: it may well be personal data. The
trees are fitted on as many of either, so their score says how much more often a
proposal's looks are seen among confirmed spans. The score from which on proposals of
a kind are accepted is set on a fifth of all rows, held back from training: where
confirmed spans are, the unknown ones with the same looks are taken for right, and
their number tells how many right ones to expect at any other score.

Positions and overlaps are running sums and maxima, computed in blocks, and
surroundings are read from short pieces of the text, so that the time grows in
proportion to the number of matches, however long a text is.

All of it is built-in expressions and Spark's own tree learner.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intersettle.llm.quality import let
from intersettle.llm.tables import stored

KINDS = ["email", "ip", "card", "phone"]

#: Most examples that the trees are fitted on.
EXAMPLES = 20_000
#: Least expected share of right ones among accepted spans, on examples held back.
PRECISION = 0.99

_PIECE = 256
_BLOCK = 128

# A match begins at the start of a run of its characters or where the last match
# ended, and gives nothing back, so that long runs are read once.
_MAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Numbers begin and end where a group of digits does, at the next such place after
# seven digits or at the last one before twenty, so spans with a date or another
# number beside them are proposed with and without it. Four dotted numbers are an IP
# address or nothing.
_GROUPS = r"(?<![0-9A-Za-z])(?<![0-9][.-])(?![0-9]+(?:\.[0-9]+){3}(?![0-9]))(?=([0-9](?:[\x20().-]{0,2}[0-9]){6,18}%s(?![0-9]|[.-][0-9])))"
_PROPOSED = [
    (_GROUPS % "?", 1),
    (_GROUPS % "", 1),
    (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+", 0),
]

_WORDS = [
    r"(?i)(?:tel|phone|call|fax|mobil|handy)[^0-9]*$",
    r"(?i)(?:card|visa|credit|karte|carte|tarjeta)[^0-9]*$",
    r"(?i)(?:mail|contact|write|@)[^0-9]*$",
    r"(?i)(?:version|no|nr|id|isbn|order|page|art)[.:#\x20]*$",
]


#: What the trees see of a proposal, in this order.
_FEATURES = [
    "digits", "groups", "first group", "last group", "longest group", "dots", "hyphens", "spaces", "brackets",
    "check digit", "mail", "domain dots", "letter after", "sign before", *(f"words {i}" for i in range(len(_WORDS))),
]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` (associative) over the first i + 1 of ``values``, for each i.

    An appended array is copied, so blocks are combined first, then their last values.
    """
    add = lambda a, x: F.array_append(a, F.coalesce(combine(F.get(a, F.size(a) - 1), x), x))
    scan = lambda v: F.aggregate(v, F.array().cast("array<int>"), add)
    heads = lambda v: F.sequence(F.lit(1), F.greatest(F.size(v), F.lit(1)), F.lit(_BLOCK))
    after = lambda block, before: F.transform(block, lambda x: F.coalesce(combine(before, x), x))

    def joined(blocks: Column) -> Column:
        lasts = scan(F.transform(blocks, lambda b: F.get(b, F.size(b) - 1)))
        return let(lasts, lambda t: F.flatten(F.transform(blocks, lambda b, i: after(b, F.get(t, i - 1)))))

    return let(values, lambda v: let(F.transform(heads(v), lambda i: scan(F.slice(v, i, F.lit(_BLOCK)))), joined))


def _pieces(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PIECE}}}"), F.lit(0))


def _between(pieces: Column, start: Column, end: Column) -> Column:
    """The text from ``start`` to ``end``, read from its pieces alone."""
    piece = lambda i: F.coalesce(F.get(pieces, i), F.lit(""))
    first, last = F.floor(start / _PIECE).cast("int"), F.floor(end / _PIECE).cast("int")
    across = F.concat(
        F.substring(piece(first), start % _PIECE + 1, F.lit(_PIECE)),
        F.array_join(F.slice(pieces, first + 2, F.greatest(last - first - 1, F.lit(0))), ""),
        F.substring(piece(last), F.lit(1), end % _PIECE),
    )
    return F.when(first == last, F.substring(piece(first), start % _PIECE + 1, end - start)).otherwise(across)


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """(start, end, match) of each match of ``pattern``, in code points, end exclusive.
    With ``group`` 1, the pattern looks ahead at a group and matches nothing itself."""

    def places(found: Column, gaps: Column) -> Column:
        width = (lambda m: F.lit(0)) if group else F.length
        steps = F.transform(found, lambda m, i: F.get(gaps, i) + width(m))
        start = lambda m, e: e - width(m) - 1
        one = lambda m, e: F.struct(start(m, e).alias("start"), (start(m, e) + F.length(m)).alias("end"), m.alias("match"))
        return let(running(steps, lambda a, b: a + b), lambda e: F.transform(found, lambda m, i: one(m, F.get(e, i))))

    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    # An empty match at the very start would not split the text: a line feed goes first.
    led = F.concat(F.lit("\n"), text)
    return let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
        lambda found: F.when(
            F.size(found) > 0, let(F.transform(F.split(led, pattern, -1), F.length), lambda g: places(found, g))
        ).otherwise(none),
    )


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def value(i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(F.transform(places, value), F.lit(0), lambda a, b: a + b) % 10 == 0


def base_spans(text: Column) -> Column:
    """Spans (start, kind, end) of the four fixed formats; ``kind`` is a place in ``KINDS``."""
    n = lambda m: F.length(_digits(m["match"]))
    valid = [
        (_MAIL, lambda m: F.lit(True)),
        (_IP, lambda m: m["match"].rlike(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$")),
        (_CARD, lambda m: n(m).between(12, 19) & let(_digits(m["match"]), _luhn)),
        (_PHONE, lambda m: n(m).between(9, 15)),
    ]
    spans = lambda kind: lambda m: F.struct(m["start"], F.lit(kind).alias("kind"), m["end"])
    found = [F.transform(F.filter(_matches(text, p), ok), spans(k)) for k, (p, ok) in enumerate(valid)]
    return F.sort_array(F.concat(*found))


def _features(pieces: Column, m: Column) -> Column:
    """The ``_FEATURES`` of a span. An international number is described like
    the same number without its plus sign and country code."""
    before = _between(pieces, F.greatest(m["start"] - 30, F.lit(0)), m["start"])
    after = _between(pieces, m["end"], m["end"] + 1)
    plain = F.regexp_replace(_between(pieces, m["start"], m["end"]), r"^\+[0-9]{1,3}[\x20.(-]*", "")

    def described(x: Column) -> Column:
        match, before = x["match"], x["before"]
        sizes = F.transform(F.filter(F.split(match, "[^0-9]+"), lambda g: g != ""), F.length)
        count = lambda signs: F.regexp_count(match, F.lit(signs))
        mail = match.rlike(r"@|[(\[]at[)\]]")
        values = lambda g: F.array(
            *[
                v.cast("double")
                for v in (
                    F.length(_digits(match)), F.size(g), F.coalesce(F.get(g, F.lit(0)), F.lit(0)),
                    F.coalesce(F.get(g, F.size(g) - 1), F.lit(0)), F.coalesce(F.array_max(g), F.lit(0)),
                    count(r"\."), count("-"), count(r"\x20"), count("[()]"),
                    F.coalesce(F.length(_digits(match)) >= 12, F.lit(False)) & let(F.concat(F.lit("0"), _digits(match)), _luhn),
                    mail, F.when(mail, F.regexp_count(match, F.lit(r"\.[A-Za-z]"))).otherwise(0),
                    x["after"].rlike("[A-Za-z0-9]"), before.rlike("[=:\"#$/_-]$"),
                    *[before.rlike(w) for w in _WORDS],
                )
            ]
        )
        return let(sizes, values)

    return let(F.struct(plain.alias("match"), before.alias("before"), after.alias("after")), described)


def _proposals(text: Column, base: Column) -> Column:
    """(start, kind, end) of the proposed spans outside the ``base`` spans, in order."""

    def kind(m: Column) -> Column:
        card = F.length(_digits(m["match"])).between(12, 19) & let(_digits(m["match"]), _luhn)
        return F.when(m["match"].rlike("@|at"), 0).when(card, 2).when(F.length(_digits(m["match"])) <= 15, 3)

    span = lambda m: F.struct(m["start"], kind(m).cast("int").alias("kind"), m["end"])
    proposed = F.concat(*[F.transform(_matches(text, p, g), span) for p, g in _PROPOSED])
    proposed = F.filter(proposed, lambda p: p["kind"].isNotNull())

    def free(spans: Column) -> Column:
        """Proposals that no base span before them reaches and none after them starts in."""
        reach = running(F.transform(spans, lambda x: F.when(x["proposed"], 0).otherwise(x["end"])), F.greatest)
        heads = F.transform(F.reverse(spans), lambda x: F.when(x["proposed"], 2**31 - 1).otherwise(x["start"]))
        limits = F.struct(reach.alias("reach"), F.reverse(running(heads, F.least)).alias("next"))
        outside = lambda x, i, at: x["proposed"] & (F.get(at["reach"], i) <= x["start"]) & (F.get(at["next"], i) >= x["end"])
        new = lambda x, i: ~x.eqNullSafe(F.get(spans, i - 1))
        return let(limits, lambda at: F.filter(spans, lambda x, i: outside(x, i, at) & new(x, i)))

    tagged = lambda spans, new: F.transform(
        spans, lambda s: F.struct(s["start"], F.lit(new).alias("proposed"), s["kind"], s["end"])
    )
    plain = lambda spans: F.transform(spans, lambda x: F.struct(x["start"], x["kind"], x["end"]))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return let(
        proposed,
        lambda new: F.when(
            F.size(new) > 0, plain(let(F.sort_array(F.concat(tagged(base, False), tagged(new, True))), free))
        ).otherwise(none),
    )


def tree_score(model: GBTClassificationModel, features: Column) -> Column:
    """The model's probability as a column expression over an array of features."""

    def node(n) -> Column:
        if n.getClass().getSimpleName() == "LeafNode":
            return F.lit(float(n.prediction()))
        rule = n.split()
        return F.when(F.get(features, F.lit(rule.featureIndex())) <= rule.threshold(), node(n.leftChild())).otherwise(node(n.rightChild()))

    margin = sum(
        (w * node(t._java_obj.rootNode()) for w, t in zip(model.treeWeights, model.trees, strict=True)), F.lit(0.0)
    )
    return 1 / (1 + F.exp(-2 * margin))


def fit_trees(
    docs: DataFrame, examples: int = EXAMPLES, precision: float = PRECISION
) -> tuple[GBTClassificationModel, dict[int, float]] | None:
    """Boosted trees and, by kind, the score from which on a proposal is accepted.

    None without confirmed spans or without proposals. A kind of which no confirmed
    span was held back has no score.
    """
    described = lambda spans, label: F.transform(
        spans, lambda m: F.struct(m["start"], m["end"], m["kind"], F.lit(label).alias("label"))
    )
    found = docs.select("doc_id", "text", base_spans(F.col("text")).alias("base"))
    found = found.withColumn("all", F.concat(described(F.col("base"), 1.0), described(_proposals(F.col("text"), F.col("base")), 0.0)))
    spans = let(_pieces(F.col("text")), lambda t: F.transform("all", lambda m: F.struct(m.alias("m"), _features(t, m).alias("features"))))
    rows = found.where(F.size("all") > 0).select("doc_id", F.explode(spans).alias("p"))
    rows = rows.select(F.xxhash64("doc_id", "p.m.start", "p.m.end").alias("draw"), "p.m.kind", "p.m.label", "p.features")
    rows = stored(rows, "span-proposals")
    held_back = F.pmod("draw", F.lit(5)) == 0
    drawn = [rows.where(~held_back & (F.col("label") == x)).orderBy("draw", "features").limit(examples // 2) for x in (0.0, 1.0)]
    fitting = stored(drawn[0].unionByName(drawn[1]), "span-examples")
    if fitting.select("label").distinct().count() < 2:
        return None
    fitting = fitting.withColumn("vector", array_to_vector("features")).coalesce(2)
    learner = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=8, maxDepth=3, seed=1, maxMemoryInMB=64)
    model = learner.fit(fitting)
    score = F.floor(100 * tree_score(model, F.col("features"))).alias("score")
    bins = rows.where(held_back).groupBy("kind", score).agg(F.sum("label").alias("confirmed"), F.count(F.lit(1)).alias("n")).collect()
    limits = {k: accepted_from([(r["score"], r["confirmed"], r["n"] - r["confirmed"]) for r in bins if r["kind"] == k], precision) for k in range(len(KINDS))}
    return model, {k: x / 100 for k, x in limits.items() if x is not None}


def accepted_from(bins: list[tuple[int, float, float]], precision: float) -> int | None:
    """The lowest score from which on at least ``precision`` of the unknown spans are
    expected to be right, from (score, confirmed, unknown) counts.

    Right unknown spans have the scores of confirmed ones, so there are as many for each
    confirmed one everywhere. Their ratio is lowest where no wrong ones are among them;
    it is sought among scores that at least half of the confirmed spans reach.
    """
    total = sum(c for _, c, _ in bins)
    confirmed = unknown = 0.0
    reached = []
    for score, c, u in sorted(bins, reverse=True):
        confirmed, unknown = confirmed + c, unknown + u
        if c:
            reached.append((score, confirmed, unknown))
    ratio = min((u / c for _, c, u in reached if 2 * c >= total), default=0.0)
    return min((s for s, c, u in reached if ratio * c >= precision * u), default=None)


def find_personal_data(docs: DataFrame, examples: int = EXAMPLES, precision: float = PRECISION) -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans``, arrays of (start, kind, end) in order.

    ``spans`` has the base spans and the accepted proposals, none of which overlaps
    another span: of overlapping proposals the one with the highest score stays, then
    the longest, then the first. ``kind`` is a place in ``KINDS``, positions are code
    points and ends are exclusive. A null or empty text has none. All rows and columns
    of ``docs`` (doc_id, text and any others but these two) are kept.
    """
    docs = docs.drop("base_spans", "spans")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    fitted = fit_trees(docs.select("doc_id", text.alias("text")), examples, precision)
    found = docs.withColumn("base_spans", base_spans(text))
    if fitted is None or not fitted[1]:
        return found.withColumn("spans", F.col("base_spans"))
    model, limits = fitted
    limit = lambda kind: F.get(F.array(*[F.lit(limits.get(k, 2.0)) for k in range(len(KINDS))]), kind)

    new, rated = F.col("_new_spans"), F.col("_rated_spans")

    def rate(pieces: Column) -> Column:
        score = lambda m: let(_features(pieces, m), lambda f: tree_score(model, f))
        return F.transform(new, lambda m: F.struct(score(m).alias("score"), m.alias("m")))

    # A span has at most 19 digits, and two proposals begin at each.
    near = lambda i: F.slice(rated, F.greatest(i - 39, F.lit(1)), F.lit(80))
    rank = lambda x: F.struct(x["score"], x["m"]["end"] - x["m"]["start"], -x["m"]["start"])
    beaten = lambda x, y: (y["m"]["start"] < x["m"]["end"]) & (y["m"]["end"] > x["m"]["start"]) & (rank(y) > rank(x))
    best = F.filter(rated, lambda x, i: ~F.exists(near(i), lambda y: beaten(x, y)))
    found = found.withColumn("_new_spans", _proposals(text, F.col("base_spans")))
    found = found.withColumn("_rated_spans", F.when(F.size(new) > 0, let(_pieces(text), rate)))
    found = found.withColumn("_rated_spans", F.filter(rated, lambda x: x["score"] >= limit(x["m"]["kind"])))
    added = F.when(F.size(rated) > 0, F.transform(best, lambda x: x["m"]))
    spans = F.when(added.isNull(), F.col("base_spans")).otherwise(F.sort_array(F.concat("base_spans", added)))
    return found.withColumn("spans", spans).drop("_new_spans", "_rated_spans")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; where
    spans overlap, the first one stands for all."""
    name = lambda kind: F.get(F.array(*[F.lit(f"<{k}>") for k in KINDS]), kind)

    def replaced(pieces: Column, reach: Column) -> Column:
        before = lambda i: F.coalesce(F.get(reach, i - 1), F.lit(0))
        part = lambda x, i: F.when(x["start"] >= before(i), F.concat(_between(pieces, before(i), x["start"]), name(x["kind"])))
        rest = _between(pieces, F.get(reach, F.size(reach) - 1), F.size(pieces) * _PIECE)
        return F.concat(F.array_join(F.transform(spans, part), ""), rest)

    ends = running(F.transform(spans, lambda x: x["end"]), F.greatest)
    return F.when(F.size(spans) > 0, let(_pieces(text), lambda p: let(ends, lambda e: replaced(p, e)))).otherwise(text)
