"""The corpus operators with their standard parameters, over a folder of tables.

Each function takes (spark, data_dir), where data_dir holds ``documents``, ``labels``, ``pages`` and
``embeddings`` as Parquet, and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.exact_duplicates import exact_duplicates
from sensorflow.llm.filter_audit import audit_filters, failed_filters
from sensorflow.llm.licenses import find_licenses
from sensorflow.llm.mixing import mix_sources
from sensorflow.llm.near_duplicates import near_duplicates
from sensorflow.llm.neighbours import nearest_neighbours
from sensorflow.llm.quality import score_quality
from sensorflow.llm.token_files import token_file_index, write_token_file
from sensorflow.llm.toxicity import score_toxicity
from sensorflow.llm.url_filter import filter_urls, hosts_with_name_parts
from sensorflow.session import scratch_dir, table_path

MIN_QUALITY = 0.7
MIN_TOXICITY = 0.5


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents into a bit-packed token file and index what it holds."""
    path = scratch_dir(spark, "tokens")
    write_token_file(_table(spark, data_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"))
    return token_file_index(spark, path)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of all documents, with a quarter of the ids held out of training."""
    scores = score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), _fold(4) != 2)
    return scores.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(_table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page, with the hosts listed whose names speak of unwanted content."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, hosts_with_name_parts(pages)).select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes, beside the source's size and target."""
    mix, report = mix_sources(_table(spark, data_dir, "documents"))
    return mix.withColumn("source", F.get("sources", F.lit(0))).join(
        F.broadcast(report.withColumnRenamed("source", "name")), F.expr("source <=> name")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by near-equal shingle sets."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group with equal text."""
    return exact_duplicates(_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of all documents, with a fifth of the ids held out of training."""
    scores = score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), _fold(5) != 0)
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= MIN_TOXICITY).cast("int").alias("predicted"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each language in every order of applying them."""
    labels = _table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    tested = failed_filters(_table(spark, data_dir, "documents")).join(labels, "doc_id", "left")
    return audit_filters(tested.withColumnRenamed("lang", "part"), list("ABCDE"))
