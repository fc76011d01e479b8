"""Corpus pipeline: from raw documents to token ids of a clean, de-duplicated and weighted mix.

``STAGES`` lists the stages in order. Each takes (spark, docs, sf_dir), where ``docs`` is what the stage
before kept and ``sf_dir`` the folder of tables, and returns a DataFrame; all but the last return the
columns of ``documents``. ``run`` writes every stage's result to the shared checkpoint folder and hands
the next stage what was written, so a lost executor never costs more than one stage's work.

Null and empty texts are no toxic ones and equal each other, so the first of them stays; texts without words are
near copies of nothing, are used once by the mix and add nothing to it, and have no ids if empty. Repeated and
tied rows go by ``doc_id``, extra columns are passed on, and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.exact_duplicates import exact_duplicates
from sensorflow.llm.mixing import mix_sources
from sensorflow.llm.near_duplicates import near_duplicates
from sensorflow.llm.pieces import encode_documents
from sensorflow.llm.queries import MIN_TOXICITY, tokenizer_path
from sensorflow.llm.toxicity import score_toxicity
from sensorflow.session import scratch_dir, table_path

# Few, because the Python workers that keep them also serve all other stages.
CACHED_WORDS = 60_000


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity classifier doesn't reject."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    toxic = score_toxicity(docs, labels, F.lit(True)).where(F.col("score") >= MIN_TOXICITY)
    return docs.join(toxic.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group with equal text."""
    copies = exact_duplicates(docs).where("not kept")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    copies = near_duplicates(docs).where("doc_id <> component_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use every document as often as the mix of sources asks for: not at all, once, or repeated."""
    mix, _ = mix_sources(docs)
    used = mix.where("copies > 0").select("doc_id", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return docs.join(used.select("doc_id"), "doc_id").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the mix with the SentencePiece vocabulary and check it by decoding."""
    return encode_documents(docs, tokenizer_path("piece_bpe_32k.model"), CACHED_WORDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_to_weights),
    ("piece ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return what the last one wrote."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
