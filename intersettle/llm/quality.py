"""Quality rules: fixed limits on a document's statistics, then robust outliers.

The second rule asks how unusual a document is among those of its language and
source. Its statistics are turned into ratios, and each group gets a minimum
covariance determinant estimate: starting from medians, mean and covariance are
taken again and again over the ``CORE`` share of documents that lie nearest, so
that junk does not shape the measure by which it is judged. Documents too far
off by Mahalanobis distance are rejected. Everything is built-in expressions
and grouped aggregates, so a group may hold any share of all documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intersettle.llm.tables import stored

SPACE = r"[\x20\x09-\x0D]+"

#: Share of a group's documents that mean and covariance are taken from.
CORE = 0.75
#: Squared distance, in units of a normal document's, from which on a document is
#: rejected. With four statistics a normal one exceeds it once in two million times.
LIMIT = 35.0
#: Fewest documents of a language and source that are measured by themselves;
#: smaller groups are measured with their language, and then with all documents.
GROUP_SIZE = 200

_STEPS = 3
#: Ratios and the least deviation that counts as one unit, which also keeps the
#: covariance of a group without any variation invertible.
_RATIOS = {"word_length": 0.05, "symbols": 0.04, "same_lines": 0.05, "repeats": 0.05}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than space and tab to carriage return."""
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def words_in_repeats(words: Column, length: int = 5) -> Column:
    """How many words lie in a run of ``length`` words that occurs twice or more."""

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(length), F.coalesce(F.get(at, i + 1) - p, F.lit(length))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeated(runs: Column) -> Column:
        pairs = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = lambda s: F.filter(
            s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]).eqNullSafe(True) | (x["h"] == F.get(s, i + 1)["h"]).eqNullSafe(True)
        )
        return let(F.sort_array(F.transform(let(pairs, again), lambda x: x["i"])), covered)

    def count(words: Column) -> Column:
        run = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)])
        runs = F.transform(F.sequence(F.lit(0), F.size(words) - length), run)
        return let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), repeated(r)).otherwise(0))

    return let(words, lambda w: F.when(F.size(w) > length, count(w)).otherwise(0)).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        words_in_repeats(w).alias("n_repeat_words"),
    )
    return docs.withColumns(
        {
            "_words": let(words_of(text), counts),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        }
    ).withColumns({c: F.col(f"_words.{c}") for c in ("n_words", "word_chars", "n_repeat_words")}).drop("_words")


def _ratios(df: DataFrame) -> DataFrame:
    """The measured ratios, in units of their least deviation. Some average words
    are added to each text, as the ratios of a short one say little."""
    words = F.col("n_words") + 50
    ratios = {
        "word_length": F.log((F.col("word_chars") + 250) / words),
        "symbols": F.sqrt(F.col("n_symbols") / (F.col("word_chars") + 250)),
        "same_lines": F.sqrt(F.col("n_dup_lines") / words),
        "repeats": F.col("n_repeat_words") / words,
    }
    return df.withColumns({f"x{i}": ratios[k] / _RATIOS[k] for i, k in enumerate(_RATIOS)})


def _distance(df: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance, from the centre m* and factor l** of the row."""
    for i in range(len(_RATIOS)):
        rest = sum((F.col(f"l{i}{j}") * F.col(f"z{j}") for j in range(i)), F.lit(0.0))
        df = df.withColumn(f"z{i}", (F.col(f"x{i}") - F.col(f"m{i}") - rest) / F.col(f"l{i}{i}"))
    return df.withColumn("distance", sum((F.col(f"z{i}") * F.col(f"z{i}") for i in range(len(_RATIOS))), F.lit(0.0)))


def _factored(groups: DataFrame) -> DataFrame:
    """Cholesky factor l** of the covariance c**, one unit of variance added."""
    for i in range(len(_RATIOS)):
        for j in range(i + 1):
            rest = sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            value = F.coalesce(F.col(f"c{i}{j}"), F.lit(0.0)) + (1.0 if i == j else 0.0) - rest
            groups = groups.withColumn(f"l{i}{j}", F.sqrt(value) if i == j else value / F.col(f"l{j}{j}"))
    return groups


def robust_groups(measured: DataFrame, core: float = CORE, steps: int = _STEPS) -> DataFrame:
    """(grp, m*, l**): a minimum covariance determinant estimate for each ``grp`` of ``measured``."""
    d = range(len(_RATIOS))
    zero = {f"c{i}{j}": F.lit(0.0) for i in d for j in range(i + 1)}
    start = measured.groupBy("grp").agg(*[F.percentile_approx(f"x{i}", 0.5).alias(f"m{i}") for i in d])
    spread = measured.join(start, "grp").groupBy("grp", *[f"m{i}" for i in d]).agg(
        *[F.pow(1.4826 * F.percentile_approx(F.abs(F.col(f"x{i}") - F.col(f"m{i}")), 0.5), 2).alias(f"c{i}{i}") for i in d]
    )
    groups = stored(_factored(spread.withColumns({k: v for k, v in zero.items() if k not in spread.columns})), "quality-groups")
    for _ in range(steps):
        away = _distance(measured.join(groups, "grp")).select("grp", "distance", *[f"x{i}" for i in d])
        cut = away.groupBy("grp").agg(F.percentile_approx("distance", core).alias("cut"))
        inner = away.join(stored(cut, "quality-cuts"), "grp").where("distance <= cut")
        moments = inner.groupBy("grp").agg(
            *[F.avg(f"x{i}").alias(f"m{i}") for i in d],
            *[F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i in d for j in range(i + 1)],
        )
        groups = stored(_factored(moments), "quality-groups")
    return groups


def quality_verdicts(docs: DataFrame, limit: float = LIMIT, group_size: int = GROUP_SIZE) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text, lang, source): its
    statistics, ``base_failed``, the squared ``distance`` and ``kept``.

    ``base_failed``: fewer than 10 words, or more than a fifth of the words in
    repeated 5-word runs. ``distance`` is measured within the document's language
    and source; null values there form a group like any other. A null text has
    no words and fails. An empty table gives an empty result. Other columns are
    ignored, and repeated rows are judged alike.
    """
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    columns = [F.col("doc_id"), F.col("text"), F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source")]
    found = text_statistics(docs.select(*columns)).drop("text").withColumn("base_failed", base)
    found = stored(_ratios(found), "text-statistics")
    sound = found.where("NOT base_failed")
    sizes = sound.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    by_lang = sizes.groupBy("lang").agg(F.sum("n").alias("n_lang"), F.min("n").alias("n_least"))
    rare_lang = by_lang.agg((F.min("n_lang") < group_size).alias("rare_lang"))
    by_source = F.when(F.col("n") >= group_size, F.concat(F.lit("source "), F.to_json(F.struct("lang", "source"))))
    with_lang = F.when(F.col("n_lang") >= group_size, F.concat(F.lit("language "), F.to_json(F.struct("lang"))))
    # A document shapes every group that it belongs to and that some document is judged by.
    shapes = F.array_compact(F.array(by_source, F.when(F.col("n_least") < group_size, with_lang), F.when(F.col("rare_lang"), F.lit("all"))))
    names = stored(
        sizes.join(by_lang.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang"))).crossJoin(rare_lang).select(
            F.col("lang").alias("_lang"), F.col("source").alias("_source"),
            F.coalesce(by_source, with_lang, F.lit("all")).alias("grp"), shapes.alias("shapes"),
        ),
        "quality-names",
    )
    named = sound.join(names, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")))
    named = named.drop("_lang", "_source")
    groups = robust_groups(named.select(F.explode("shapes").alias("grp"), *[f"x{i}" for i in range(len(_RATIOS))]))
    judged = _distance(named.join(groups, "grp"))
    result = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    passed = judged.select(*result, "distance", (F.col("distance") <= limit).alias("kept"))
    failed = found.where("base_failed").select(*result, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return passed.unionByName(failed)
