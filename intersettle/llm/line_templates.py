"""Removal of lines that recur across documents, variable parts aside.

Lines are sorted into a tree of fixed depth: by their number of tokens, then by
their first ``LEAD`` tokens, with a wildcard for tokens that hold digits. In a
leaf, a token that enough documents have at its place is constant and any other
one is a variable field, which gives each line its template. A template recurs
when enough different documents have it.

Exact copies of a document count once. Near copies share nearly all their lines
with each other, which does not make these lines boilerplate: only documents with
enough text of their own count.

Everything is built-in expressions, and every count is combined inside tasks
before it travels, so one line may make up any share of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intersettle.llm.quality import let
from intersettle.llm.tables import stored

#: Leading tokens that lead to a leaf.
LEAD = 3
#: Different documents from which on a template recurs.
DOCUMENTS = 10
#: Least share of a document's characters outside the lines it has in common with
#: ``DOCUMENTS`` others, for it to count. Near copies have less.
OWN = 0.2

_FIELD = "<*>"
#: Characters between words, other than the space and the end of a line.
_SPACES = "\t\v\f\r"


def _masked(token: Column) -> Column:
    return F.when(token.rlike("[0-9]"), _FIELD).otherwise(token)


def _tokens(words: Column) -> Column:
    return F.transform(words, _masked)


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, chars, place, length, tokens, leaf): one row for each line with tokens."""
    spaced = F.col("text")
    for space in _SPACES:
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    # Digest and length are taken before the lines part, or they would be taken for each line.
    texts = docs.select("doc_id", F.xxhash64("text").alias("digest"), F.length("text").alias("chars"), spaced.alias("text"))
    lines = texts.select("doc_id", "digest", "chars", F.posexplode(F.split("text", "\n")).alias("place", "line")).where(F.trim("line") != "")
    tokens = F.array_remove(F.split("line", " "), "")
    lines = lines.select("doc_id", "digest", "chars", "place", F.length("line").alias("length"), tokens.alias("tokens"))
    lead = [_masked(F.get("tokens", F.lit(i))) for i in range(LEAD)]
    return lines.withColumn("leaf", F.xxhash64(F.size("tokens"), *lead))


def _common(lines: DataFrame, key: str, documents: int) -> DataFrame:
    """The values of ``key`` that at least so many different documents have."""
    return lines.select(key, "digest").distinct().groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= documents).select(key)


def _templates(inside: DataFrame, documents: int) -> DataFrame:
    """(line, template) of the lines of which half of the tokens are constant words."""
    kinds = inside.select("leaf", "line", "tokens", "digest").distinct().groupBy("leaf", "line", "tokens").agg(F.count(F.lit(1)).alias("n"))
    kinds = stored(kinds, "line-kinds")
    places = kinds.select("leaf", "line", "n", F.posexplode("tokens").alias("at", "token")).where((F.col("at") >= LEAD) & (F.col("token") != _FIELD))
    places = places.select("line", "n", F.xxhash64("leaf", "at", "token").alias("word"))
    constants = places.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= documents).select("word")
    fixed = places.join(constants, "word").groupBy("line").agg(F.bit_xor("word").alias("words"), F.count(F.lit(1)).alias("fixed"))
    lead = F.size(F.filter(F.slice("tokens", 1, LEAD), lambda t: t != _FIELD))
    firm = 2 * (lead + F.coalesce("fixed", F.lit(0))) >= F.size("tokens")
    return kinds.join(fixed, "line", "left").where(firm).select("line", F.xxhash64("leaf", "words").alias("template"))


def drop_recurring_lines(docs: DataFrame, documents: int = DOCUMENTS) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, and ``lines_dropped``.

    A line recurs when at least ``documents`` different documents, near copies
    aside, have its template and half of its tokens are constant words. A document of
    which no line would be left is kept as it is. Null and empty texts stay as they
    are. All rows and columns of ``docs`` (doc_id, text and any others but
    lines_dropped) are kept.
    """
    docs = docs.drop("lines_dropped")
    lines = _lines(docs.select("doc_id", "text").where("text IS NOT NULL"))
    inside = lines.join(stored(_common(lines, "leaf", documents), "line-leaves"), "leaf").withColumn("tokens", _tokens(F.col("tokens")))
    inside = stored(inside.withColumn("line", F.xxhash64("tokens")), "leaf-lines")
    found = inside.join(stored(_templates(inside, documents), "line-templates"), "line")
    found = stored(found.select("doc_id", "digest", "chars", "place", "length", "template"), "template-lines")
    shared = found.join(stored(_common(found, "template", documents), "common-templates"), "template")
    own = F.col("chars") - F.sum("length")
    counting = (
        shared.select("digest", "chars", "place", "length").distinct()
        .groupBy("digest", "chars").agg(own.alias("own")).where(F.col("own") >= OWN * F.col("chars")).select("digest")
    )
    recurring = _common(shared.join(stored(counting, "counting-documents"), "digest"), "template", documents)
    dropped = (
        shared.join(stored(recurring, "recurring-templates"), "template")
        .groupBy(F.col("doc_id").alias("_doc"), F.col("digest").alias("_digest"))
        .agg(F.collect_set("place").alias("_places"))
    )

    def left(lines: Column) -> Column:
        return F.filter(lines, lambda x, i: ~F.array_contains("_places", i))

    def result(lines: Column) -> Column:
        kept = F.array_join(lines, "\n")
        return F.when(kept.rlike(r"[^\x20\x09-\x0D]"), kept)

    joined = docs.join(dropped, docs["doc_id"].eqNullSafe(F.col("_doc")) & (F.xxhash64(docs["text"]) == F.col("_digest")), "left")
    joined = joined.withColumn("_kept", F.when(F.col("_places").isNotNull(), let(left(F.split("text", "\n")), result)))
    columns = [F.coalesce("_kept", "text").alias("text") if c == "text" else F.col(c) for c in docs.columns]
    count = F.when(F.col("_kept").isNotNull(), F.size("_places")).otherwise(0).cast("long")
    return joined.select(*columns, count.alias("lines_dropped"))
