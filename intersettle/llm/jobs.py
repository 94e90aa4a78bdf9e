"""Queries over a folder of tables, one for each text operator.

Each applies its operator to a whole table and returns the operator's result,
with texts and files reduced to digests that can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intersettle.llm import near_duplicates as near
from intersettle.llm import (
    byte_pairs,
    collocations,
    html_text,
    language_model,
    line_templates,
    neighbours,
    packing,
    periodic_runs,
    personal_data,
    quality,
    repeats,
    web_archives,
)
from intersettle.session import fresh_folder
from intersettle.sources.tables import read_table


def rank_file() -> str:
    """The byte-pair vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    kept = repeats.remove_repeats(read_table(spark, tables, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies of each document: 5-word shingles, Jaccard similarity of 0.8 or more."""
    return near.near_duplicates(read_table(spark, tables, "documents"), length=5, percent=80)


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in each document: counts by kind and the spans as kind:start:end."""
    found = personal_data.find_personal_data(read_table(spark, tables, "documents"))
    kinds = F.array(*[F.lit(k) for k in personal_data.KINDS])
    count = lambda k: F.size(F.filter("base_spans", lambda s: s["kind"] == k)).cast("long")
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{k}") for i, k in enumerate(personal_data.KINDS)],
        F.sha2(joined("base_spans").cast("binary"), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics of each document and whether the quality rules keep it."""
    return quality.quality_verdicts(read_table(spark, tables, "documents"))


def byte_pair_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Token ids of each document and the text they decode to, as digests."""
    encoded = byte_pairs.encode_texts(read_table(spark, tables, "documents"), rank_file())
    decoded = byte_pairs.decode_texts(encoded, rank_file())
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return packing.packed_sequences(read_table(spark, tables, "documents"), rank_file(), length=1024, end=2)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The visible text of each web page."""
    return html_text.page_texts(read_table(spark, tables, "pages"))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How probable each document is under a model of the corpus, and by word frequency alone."""
    return language_model.score_documents(read_table(spark, tables, "documents"))


def documents_without_recurring_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Each document without the lines that recur across documents."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    return neighbours.nearest(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of each document: their number, the longest one, and digests of
    all runs and of the text without repetitions."""
    found = periodic_runs.collapse_runs(docs)
    longest = F.reduce(
        F.slice("runs", 2, F.greatest(F.size("runs") - 1, F.lit(0))),
        F.get("runs", F.lit(0)),
        lambda best, r: F.when(r["length"] > best["length"], r).otherwise(best),
    )
    line = lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        digest(F.array_join(F.transform("runs", line), "")).alias("runs_sha256"),
        digest(F.col("collapsed_text")).alias("collapsed_sha256"),
    )


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 phrases of each language whose words are most bound to each other."""
    return collocations.collocations(read_table(spark, tables, "documents"))


def archived_pages(spark: SparkSession, arc_folder: str) -> DataFrame:
    """Convert an archive whose HTTP heads carry an ``X-Page-Id`` to WARC, and list its pages.

    The page with the smallest id stays the response of all pages with its payload.
    """
    page = lambda head: F.regexp_extract(head, "(?i)\r\nX-Page-Id: *([0-9-]+)", 1).try_cast("long")
    target = fresh_folder(spark, "warc")
    web_archives.convert_arc(spark, arc_folder, target, first_by=page(F.col("http_headers")))
    pages = web_archives.resolved_responses(web_archives.read_warc(spark, target))
    return pages.select(
        page(F.col("http_headers")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page(F.col("first.http_headers")).alias("refers_to"),
    )
