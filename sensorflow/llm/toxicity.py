"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Texts that nobody marked as toxic are not known to be clean. The classifier therefore treats them as a
mixture: with the share of toxic texts known, the error on clean texts is the error on unlabelled texts
less the part that toxic ones among them cause. That estimate is kept from falling below zero, where a
flexible model would only be learning the sample by heart (non-negative positive-unlabelled learning).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.batches import materialise

MAX_TRAINING_TEXTS = 8_000
# Confirmed texts that must hold a term before it can count, however many there are.
MIN_TEXTS = 3
PENALTY = 2e-4
STEM_BYTES = 5
_BREAKS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> set[bytes]:
    """Distinct lower-case words of a text, and the stems of longer ones marked by a hyphen."""
    words = set((text or "").lower().encode().translate(_BREAKS).split())
    return words | {w[:STEM_BYTES] + b"-" for w in words if len(w) > STEM_BYTES}


def fit_positive_unlabelled(rows: np.ndarray, columns: np.ndarray, positive: np.ndarray, width: int, prior: float,
                            steps: int = 400, rate: float = 0.3, penalty: float = PENALTY) -> np.ndarray:
    """Fit a linear classifier to the non-negative risk and return its weights, the last one the bias.

    ``rows`` and ``columns`` tell which text holds which term, ``positive`` which texts are confirmed.
    ``penalty`` draws the weights of terms to zero, so that those seen in a few texts decide little alone.
    """
    weights = np.zeros(width + 1)
    weights[-1] = np.log(prior / (1 - prior))
    share = np.where(positive, 1 / max(1, positive.sum()), 1 / max(1, (~positive).sum()))
    first, second = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(rows, weights[columns], len(positive)) + weights[-1]
        p = 1 / (1 + np.exp(-margin))
        loss_if_clean = np.logaddexp(0, margin) * share
        clean_risk = loss_if_clean[~positive].sum() - prior * loss_if_clean[positive].sum()
        clean_slope = np.where(positive, -prior, 1) * share * p
        slope = np.where(positive, prior * share * (p - 1), 0) + clean_slope if clean_risk >= 0 else -clean_slope
        gradient = np.append(np.bincount(columns, slope[rows], width), slope.sum())
        gradient[:-1] += penalty * weights[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        weights -= rate * (1 - (step - 1) / steps) * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return weights


def score_toxicity(documents: DataFrame, labels: DataFrame, trainable: Column, max_texts: int = MAX_TRAINING_TEXTS) -> DataFrame:
    """Score every document with the probability that its text is toxic.

    Learns from texts that ``labels`` (``doc_id``, ``toxic`` 0, 1 or null) confirm as toxic and from
    unlabelled ones, both only where ``trainable``, a condition on ``doc_id``, holds; from at most
    ``max_texts`` of each, picked by a hash of the id. Labels of 0 only serve to estimate how common toxic
    texts are. Only ``text`` feeds the score, and null texts count as empty. Without confirmed texts every
    score is 0. Returns ``doc_id`` and ``score``, one row per document.
    """
    texts, order = documents.select("doc_id", "text"), F.xxhash64(F.lit(5), "doc_id")
    counted = labels.where(trainable & F.col("toxic").isNotNull()).agg(F.count("*"), F.sum("toxic")).first()
    confirmed = labels.where(trainable & (F.col("toxic") == 1)).select("doc_id").distinct().orderBy(order, "doc_id").limit(max_texts)
    share = max_texts / max(max_texts, texts.count())
    sample = (texts.join(F.broadcast(confirmed), "doc_id").withColumn("positive", F.lit(True)).unionByName(
        texts.where(trainable & (F.pmod(order, F.lit(1_000_000)) < int(1_000_000 * share))).withColumn("positive", F.lit(False))))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"positive": batch["positive"], "doc_id": batch["doc_id"], "terms": [list(terms(t)) for t in batch["text"]]})

    weights: dict[bytes, float] = {}
    bias = -np.inf
    if counted[1]:
        held = materialise(sample.mapInPandas(find, "positive boolean, doc_id long, terms array<binary>")).select(
            "positive", "doc_id", F.explode("terms").alias("term"))
        all_rows = held.select("positive", "doc_id").distinct().toPandas()
        toxic, other = max(1, all_rows["positive"].sum()), max(1, (~all_rows["positive"]).sum())
        prior = min(counted[1] / counted[0], 0.99)
        # A term of toxic texts only is 1 / prior times as frequent there as in all, any other word about once.
        lift = (F.count_if("positive") / toxic) / ((F.count_if(~F.col("positive")) + 1) / other)
        chosen = held.groupBy("term").agg(F.count_if("positive").alias("texts"), lift.alias("lift")).where(
            (F.col("texts") >= MIN_TEXTS) & (F.col("lift") > prior ** -0.5)).select("term").toPandas()["term"].map(bytes).sort_values()
        numbered = documents.sparkSession.createDataFrame(list(zip(chosen, range(len(chosen)))), "term binary, place int")
        found = held.join(F.broadcast(numbered), "term").select("positive", "doc_id", "place").toPandas()
        weights, bias = _fit(found, all_rows, chosen.tolist(), prior)
    model = documents.sparkSession.sparkContext.broadcast((weights, bias))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, bias = model.value
        for batch in batches:
            margin = np.array([bias + sum(weights[t] for t in terms(text) & weights.keys()) for text in batch["text"]])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-margin))})

    return texts.mapInPandas(score, "doc_id long, score double")


def _fit(found: pd.DataFrame, texts: pd.DataFrame, names: list[bytes], prior: float) -> tuple[dict[bytes, float], float]:
    texts = texts.sort_values(["positive", "doc_id"], ignore_index=True)
    rows = np.empty(len(found), dtype=np.int64)
    for positive, own in texts.groupby("positive"):
        some = found["positive"].to_numpy() == positive
        rows[some] = own.index[0] + np.searchsorted(own["doc_id"].to_numpy(), found["doc_id"].to_numpy()[some])
    fitted = fit_positive_unlabelled(rows, found["place"].to_numpy(), texts["positive"].to_numpy(dtype=bool), len(names), prior)
    return dict(zip(names, fitted[:-1].tolist())), float(fitted[-1])
