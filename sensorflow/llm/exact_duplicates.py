"""Exact de-duplication of texts by progressively finer groups, with built-in functions only.

Texts can only be equal when their lengths are, then when their first characters hash alike, then when
the digest of the whole text is the same. Every step groups only what the step before left in a group
of several, and works on short signature rows; texts are read once and never shuffled. Lengths and first
characters are only counted, never gathered, so a length that very many texts have is no single task's work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.batches import keep_marked, materialise

HEAD_CHARS = 256


def normal_text(text: Column | str) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Find documents whose texts are equal apart from the length and kind of white space.

    Reads ``doc_id`` (unique) and ``text``; other columns are ignored. Null texts equal empty ones.
    Returns one row per document: ``doc_id``, ``keep_id`` (the smallest id among equal texts),
    ``group_size``, ``kept`` and ``text_sha256`` (hex digest of the normalised text).
    """
    text = F.col("normal")
    signed = materialise(documents.select("doc_id", normal_text("text").alias("normal")).select(
        "doc_id", F.length(text).alias("length"), F.xxhash64(F.substring(text, 1, HEAD_CHARS)).alias("head"),
        F.sha2(text, 256).alias("text_sha256")))
    left = signed
    for keys in (["length"], ["length", "head"]):
        left = keep_marked(left, left.groupBy(*keys).count().where("count > 1"), keys)
    groups = left.groupBy("text_sha256").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("members")).where(
        "members > 1")
    keep = F.coalesce("first_id", "doc_id")
    return signed.join(groups, "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("members", F.lit(1)).alias("group_size"),
        (F.col("doc_id") == keep).alias("kept"), "text_sha256")
