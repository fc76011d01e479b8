"""URL filtering with path rules and an exact host list kept as a cascade of Bloom filters.

One Bloom filter of the listed hosts also lets some others through. Since all hosts of the corpus are
known, those false positives can be found and put into a second filter, the listed hosts that this one
wrongly holds into a third, and so on until none is left. Reading the levels in turn then gives exact
membership for every host of the corpus at a few bits for each listed host, small enough to send to all
tasks, so the pages are neither shuffled nor joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sensorflow.llm.batches import materialise

# Name parts of hosts that carry advertising, gambling, spam or adult pages.
BLOCKED_NAME_PARTS = ["ads", "adult", "bet", "bets", "casino", "gambling", "lottery", "pills", "poker", "porn", "sex",
                      "spam", "viagra", "xxx"]
# Verdict, host and path of the hand-made rules.
PATH_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
FALSE_POSITIVE_RATE = 0.02
FILTER_BYTES = 64_000_000


def split_url(url: Column | str) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty for null and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), upper, upper.lower()), F.regexp_extract(text, pattern, 2)


def hosts_with_name_parts(urls: DataFrame, parts: list[str] = BLOCKED_NAME_PARTS) -> DataFrame:
    """Distinct hosts of ``url`` with one of ``parts`` between dots or hyphens of their name, as ``host``."""
    hosts = urls.select(split_url("url")[0].alias("host")).distinct()
    return hosts.where(F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, parts))))


def filter_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str]] = PATH_RULES,
                filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Judge every page by its URL: the longest fitting rule decides, else whether its host is listed.

    A rule's host fits itself and all subdomains, and its path fits every path that starts with it.
    ``listed`` holds the blocked hosts in ``host``; nulls and repeats in it are ignored. Pages keep all
    their columns and gain ``host``, ``path``, ``rule`` and ``verdict``, replacing columns of those names.
    The filter sent to tasks takes at most ``filter_bytes``; longer lists are cut into several by hash,
    each with its own share of the pages.
    """
    host, path = split_url("url")
    pages = pages.withColumns({"host": host, "path": path})
    keys = materialise(pages.select("host").distinct().join(
        listed.select("host").distinct().withColumn("listed", F.lit(True)), "host", "left").select(
        F.xxhash64("host").alias("h1"), F.xxhash64(F.lit(1), "host").alias("h2"), F.coalesce("listed", F.lit(False)).alias("listed")))
    held = keys.where("listed").count()
    shards = max(1, math.ceil(held * _bits_per_key() / 8 / (filter_bytes / 2)))
    shard = F.pmod(F.xxhash64(F.lit(2), "host"), F.lit(shards))
    key_shard = F.pmod(F.xxhash64("h1", "h2"), F.lit(shards))
    judged = pages.withColumns({"h1": F.xxhash64("host"), "h2": F.xxhash64(F.lit(1), "host")})
    parts = []
    for s in range(shards):
        inside = _cascade(keys.where(key_shard == s))
        parts.append(judged.where(key_shard == s).withColumn("listed", inside("h1", "h2")))
    fits = [(F.col("host") == r.partition("/")[0]) | F.endswith("host", F.lit("." + r.partition("/")[0])) for _, r in rules]
    fits = [f & F.startswith("path", F.lit("/" + r.partition("/")[2])) for f, (_, r) in zip(fits, rules)]
    first = sorted(zip(rules, fits), key=lambda x: -len(x[0][1]))
    rule = F.coalesce(*[F.when(fit, F.lit(r)) for (_, r), fit in first], F.lit(None).cast("string"))
    verdict = F.coalesce(*[F.when(fit, F.lit(v)) for (v, _), fit in first], F.when(F.col("listed"), "block").otherwise("allow"))
    return reduce(DataFrame.unionByName, parts).withColumns({"rule": rule, "verdict": verdict}).drop("h1", "h2", "listed")


def _bits_per_key() -> float:
    return -math.log(FALSE_POSITIVE_RATE) / math.log(2) ** 2


def _cascade(keys: DataFrame):
    """Build the levels for hashed ``keys`` and return a function that tests hashes against them."""
    context = keys.sparkSession.sparkContext
    wanted, others, levels = keys.where("listed"), keys.where("not listed"), []
    while count := wanted.count():
        levels.append(_bloom_filter(wanted, count, len(levels)))
        passing = _member(context.broadcast(levels[-1:]), len(levels) - 1)
        wanted, others = others.where(passing("h1", "h2")), wanted
    return _member(context.broadcast(levels), 0)


def _positions(h1: np.ndarray, h2: np.ndarray, level: int, words: int) -> np.ndarray:
    """Bit numbers of each key in a level's filter, one row for each hash function."""
    steps = np.arange(1, 1 + round(-math.log2(FALSE_POSITIVE_RATE)), dtype=np.uint64)[:, None]
    mixed = h1.view(np.uint64) + (steps + np.uint64(level << 8)) * (h2.view(np.uint64) | np.uint64(1))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ (mixed >> np.uint64(32))) % np.uint64(64 * words)


def _bloom_filter(keys: DataFrame, count: int, level: int) -> np.ndarray:
    """A level's filter as 64-bit words; each word is put together on the cluster."""
    words = math.ceil(count * _bits_per_key() / 64)

    def set_bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.unique(_positions(batch["h1"].to_numpy(), batch["h2"].to_numpy(), level, words))
            word, first = np.unique(at >> np.uint64(6), return_index=True)
            bits = np.bitwise_or.reduceat(np.uint64(1) << (at & np.uint64(63)), first) if len(at) else at
            yield pd.DataFrame({"word": word.astype(np.int64), "bits": bits.view(np.int64)})

    rows = keys.select("h1", "h2").mapInPandas(set_bits, "word long, bits long").groupBy("word").agg(
        F.bit_or("bits").alias("bits")).toPandas()
    found = np.zeros(words, dtype=np.int64)
    found[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return found.view(np.uint64)


def _member(levels: Broadcast, first: int):
    """A column function telling whether hashed keys belong to the list that ``levels`` encode."""
    @pandas_udf("boolean")
    def member(h1: pd.Series, h2: pd.Series) -> pd.Series:
        a, b = h1.to_numpy(), h2.to_numpy()
        inside, open_rows = np.zeros(len(a), dtype=bool), np.arange(len(a))
        for k, bits in enumerate(levels.value):
            at = _positions(a[open_rows], b[open_rows], first + k, len(bits))
            holds = ((bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=0)
            open_rows = open_rows[holds]
            inside[open_rows] = k % 2 == 0
        return pd.Series(inside)
    return member
