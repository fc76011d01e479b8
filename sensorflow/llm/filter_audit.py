"""How document filters overlap: what each one removes in every order of applying them.

A document survives a set of filters if it fails none of them. With five filters there are 32 sets, so
one 32-bit word says which of them a document survives. Counting every bit position over all words of a
part gives the survivors of all sets at once, and the removals of any order are differences of them.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.batches import materialise
from sensorflow.llm.copies import find_copies

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
GROUPS = ["all", "good", "toxic"]
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failed_filters(documents: DataFrame) -> DataFrame:
    """Test every whole text of ``documents`` (``doc_id``, ``text``, ``lang``) against five filters.

    Returns ``doc_id``, ``lang`` and a boolean for each filter, true where the document fails it:
    ``A`` too few words, ``B`` too few distinct words, ``C`` too many capitals, ``D`` symbols of code or
    markup, ``E`` a copy of a document with a smaller ``doc_id``. Null texts count as empty, words lie
    between ASCII white space, and a row without ``doc_id`` is never a copy.
    """
    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                raw = (text or "").encode()
                words = raw.split()
                capitals, symbols = (len(raw) - len(raw.translate(None, kind)) for kind in (CAPITALS, SYMBOLS))
                rows.append((len(words) < MIN_WORDS, 100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
                             100 * capitals > MAX_CAPITALS_PERCENT * len(text or ""), symbols > 0, hashlib.sha256(raw).digest()))
            tested = pd.DataFrame(rows, columns=["A", "B", "C", "D", "digest"], index=batch.index)
            yield pd.concat([batch[["id", "lang"]], tested], axis=1)

    tested = materialise(documents.select(F.col("doc_id").alias("id"), "lang", "text").mapInPandas(
        test, "id long, lang string, A boolean, B boolean, C boolean, D boolean, digest binary"))
    copies = find_copies(tested).select("id", "digest", F.lit(True).alias("copy"))
    return tested.join(copies, ["id", "digest"], "left").select(
        F.col("id").alias("doc_id"), "lang", "A", "B", "C", "D", F.coalesce("copy", F.lit(False)).alias("E"))


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """Count for each of 32 bit positions the words that have it set.

    Three words of equal weight add up to one word of that weight and a carry of twice the weight, for all
    32 positions in five operations. This is repeated until a few words of each weight are left.
    """
    counts, weight, bits = np.zeros(32, dtype=np.int64), 1, np.arange(32, dtype=np.uint32)
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c, rest = np.split(words, [third, 2 * third, 3 * third])
            carries.append((a & b) | ((a ^ b) & c))
            words = np.concatenate([a ^ b ^ c, rest])
        counts += weight * ((words[:, None] >> bits) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def audit_filters(tested: DataFrame, filters: list[str]) -> DataFrame:
    """Count what every filter removes at each step of each order, within each part.

    ``tested`` has ``part``, ``good``, ``toxic`` and a boolean column for each of up to five ``filters``,
    true where the row fails it; nulls count as false, a null part as the empty string. Returns for each
    part, order and step: ``kept`` rows after the step, rows ``removed`` by it, ``redundant`` ones that its
    filter would remove if an earlier one had not, ``unique_fails`` that fail this filter only, ``good_lost``
    and ``toxic_lost`` among the removed, and the filter's ``shapley`` sum of removals over all orders.
    """
    sets = np.arange(1 << len(filters), dtype=np.uint32)
    survival = np.array([sum(1 << int(s) for s in sets if not s & failed) for failed in sets], dtype=np.uint32)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = survival[sum(batch[name].to_numpy() << i for i, name in enumerate(filters))]
            chosen = {"all": np.ones(len(batch), dtype=bool), "good": batch["good"].to_numpy(), "toxic": batch["toxic"].to_numpy()}
            yield pd.DataFrame([[part] + [positional_popcount(words[rows[chosen[group][rows]]]) for group in GROUPS]
                                for part, rows in batch.groupby("part").indices.items()], columns=["part", *GROUPS])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                yield order_counts(row.part, {group: np.asarray(getattr(row, group)) for group in GROUPS}, filters)

    flags = [F.coalesce(F.col(name), F.lit(False)).cast("int").alias(name) for name in filters]
    labels = [F.coalesce(F.col(name), F.lit(False)).alias(name) for name in GROUPS[1:]]
    counted = tested.select(F.coalesce("part", F.lit("")).alias("part"), *labels, *flags).mapInPandas(
        count, "part string, " + ", ".join(f"{group} array<long>" for group in GROUPS))
    survivors = counted.groupBy("part").agg(*[
        F.array(*[F.sum(F.get(group, F.lit(int(s)))) for s in sets]).alias(group) for group in GROUPS])
    return survivors.mapInPandas(compare, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def order_counts(part: str, survivors: dict[str, np.ndarray], filters: list[str]) -> pd.DataFrame:
    """The counts of one part for all orders, from the number of rows that survive each set of filters."""
    size, every = len(filters), (1 << len(filters)) - 1
    kept = survivors["all"]
    shapley = [sum(math.factorial(s.bit_count()) * math.factorial(size - 1 - s.bit_count()) * (kept[s] - kept[s | 1 << f])
                   for s in range(every) if not s >> f & 1) for f in range(size)]
    rows = []
    for order in permutations(range(size)):
        before = 0
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            removed, good, toxic = (survivors[group][before] - survivors[group][after] for group in GROUPS)
            rows.append((part, "".join(filters[i] for i in order), step, kept[after], removed, kept[0] - kept[1 << f] - removed,
                         kept[every ^ 1 << f] - kept[every], good, toxic, shapley[f]))
            before = after
    return pd.DataFrame(rows, columns=["part", "filter_order", "step", *COUNTS])
