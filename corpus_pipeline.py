"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept and, but for the last
one, returns documents with the same columns. ``run`` applies them in order and
stores what each returns, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intersettle.llm.jobs import rank_file
from intersettle.llm.line_templates import drop_recurring_lines
from intersettle.llm.near_duplicates import near_duplicates
from intersettle.llm.packing import packed_sequences
from intersettle.llm.personal_data import find_personal_data, redact
from intersettle.llm.quality import quality_verdicts
from intersettle.llm.tables import stored
from intersettle.sources.tables import read_table


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with a new text and, where they have one, its number of characters."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_sound_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    kept = quality_verdicts(docs).where("kept").select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def remove_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that recur across documents out of the texts."""
    return _with_text(drop_recurring_lines(docs).drop("lines_dropped"), F.col("text"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once.
    Documents without an id cannot be told apart and stay."""
    named = docs.where("doc_id IS NOT NULL")
    first = near_duplicates(named).where("doc_id = component_id").select(F.col("doc_id").alias("_first"))
    kept = named.join(first, F.col("doc_id") == F.col("_first"), "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id IS NULL"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    found = find_personal_data(docs)
    return _with_text(found, F.when(F.col("text").isNotNull(), redact(F.col("text"), F.col("spans")))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 1024 tokens."""
    return packed_sequences(docs, rank_file(), length=1024, end=2)


STAGES = [
    ("quality rules", keep_sound_documents),
    ("line dedup", remove_recurring_lines),
    ("near duplicates", keep_one_of_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
