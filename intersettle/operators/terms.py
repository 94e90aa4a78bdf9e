"""Most frequent terms by document count, as a search engine's terms aggregation.

Terms are the maximal runs of Unicode letters and digits in a text,
lower-cased; a document counts once per term. Each document's distinct terms
are exploded and counted with partial aggregation (``term_counts``). The
ranking (``rank_terms``) reads those counts twice, for the top ``k`` and for
the count left over (all term counts minus the top ``k`` counts), so callers
store or checkpoint the counts first and the documents are scanned once.

``explode_outer`` with a null filter after it is used instead of ``explode``:
for ``explode`` the optimizer infers a "has terms" filter and pushes it
below the re-spreading of the input, which would run the text work twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intersettle.operators.joins import attach_row
from intersettle.operators.parallelism import spread

# Anything between terms: runs of characters that are neither letters nor digits.
SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"


def terms_of(text: Column) -> Column:
    """Distinct lower-cased terms of a text; a null text has none.

    The text is cut at separators, the terms are joined with single spaces
    and lower-cased in one call (lower-casing never yields a space, so each
    term is lower-cased exactly as on its own), then cut at the spaces.
    """
    found = F.split(text, SEPARATOR_PATTERN)
    lowered = F.split(F.lower(F.array_join(found, " ")), " ")
    return F.coalesce(
        F.array_distinct(F.array_remove(lowered, "")), F.array().cast("array<string>")
    )


def term_counts(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """(term, doc_count): the number of documents containing each term."""
    per_doc = spread(documents.select(text_col)).select(terms_of(F.col(text_col)).alias("_terms"))
    return (
        per_doc.select(F.explode_outer("_terms").alias("term"))
        .where(F.col("term").isNotNull())
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("doc_count"))
    )


def rank_terms(counts: DataFrame, k: int = 10) -> DataFrame:
    """Ranks 1..k of terms by documents containing them, ties by term, with
    the document count of all terms ranked below ``k``."""
    top = counts.orderBy(F.col("doc_count").desc(), F.col("term").asc()).limit(k)
    total = counts.agg(F.sum("doc_count").alias("_all_pairs"))
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("doc_count").desc(), F.col("term").asc())),
    )
    top_sum = top.agg(F.sum("doc_count").alias("_top_pairs"))
    other = attach_row(total, top_sum).select(
        (F.coalesce(F.col("_all_pairs"), F.lit(0)) - F.coalesce(F.col("_top_pairs"), F.lit(0)))
        .cast("bigint")
        .alias("other_doc_count")
    )
    return attach_row(ranked, other).select(
        F.col("rank").cast("int"), "term", F.col("doc_count").cast("bigint"), "other_doc_count"
    )


def top_terms(documents: DataFrame, k: int = 10, text_col: str = "text") -> DataFrame:
    """``rank_terms`` over ``term_counts``, without storing the counts."""
    return rank_terms(term_counts(documents, text_col), k)
