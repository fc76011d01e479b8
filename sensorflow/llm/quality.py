"""Text quality scores from boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.batches import materialise
from sensorflow.llm.boosting import fit_forest

MAX_TRAINING_ROWS = 50_000
_CLASSES = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": (9, 10, 11, 12, 13, 32),
            "stop": b".,;:!?", "symbol": b"#$%&*+/<=>@\\^_`{|}~", "other": range(128, 256)}


def text_statistics(text: str | None) -> list[float]:
    """Statistics of a text: lengths, shares of character classes, and how much its words and lines repeat."""
    raw = (text or "").encode()
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    size = max(1, len(raw))
    words, lines = Counter(raw.split()), Counter(raw.splitlines())
    total, total_lines = max(1, words.total()), max(1, lines.total())
    ends = sum(n for w, n in words.items() if not w[-1:].isalnum() and w[-1] < 128)
    return [np.log1p(len(raw)), np.log1p(words.total()), len(raw) / total, *(counts[list(c)].sum() / size for c in _CLASSES.values()),
            len(words) / total, len(words) / total ** 0.8, max(words.values(), default=0) / total, ends / total,
            len(lines) / total_lines, len(raw) / total_lines, max(lines.values(), default=0) / total_lines]


def score_quality(documents: DataFrame, labels: DataFrame, trainable: Column, max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Score every document with the probability that its text is of good quality.

    Learns from ``labels`` (``doc_id``, ``quality`` 0, 1 or null) of rows where ``trainable``, a condition on
    ``doc_id``, holds; from at most ``max_training_rows`` of them, picked by a hash of the id. Only
    ``text`` feeds the score, and null texts count as empty. Without labels every score is 0.5. Returns
    ``doc_id`` and ``score``, one row per document.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "found": [text_statistics(t) for t in batch["text"]]})

    measured = materialise(documents.select("doc_id", "text").mapInPandas(measure, "doc_id long, found array<double>"))
    known = labels.where(trainable & F.col("quality").isNotNull()).select("doc_id", "quality")
    sample = measured.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_rows).toPandas()
    x = np.array(sample["found"].tolist(), dtype=float).reshape(len(sample), len(text_statistics("")))
    forest = documents.sparkSession.sparkContext.broadcast(fit_forest(x, sample["quality"].to_numpy(dtype=float)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": forest.value.predict(np.array(batch["found"].tolist()).reshape(len(batch), -1))})

    return measured.mapInPandas(score, "doc_id long, score double")
