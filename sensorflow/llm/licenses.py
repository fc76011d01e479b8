"""Scan of documents for licence notices, with built-in functions only.

A notice counts as found where a sentence, a line or a run of them has almost the same word bigrams as a
template: the Dice coefficient 2 * common / (a + b) reaches a threshold. Bounds that follow from the
threshold keep this cheap. A match holds one of any few bigrams of the template, so texts without those
are never taken apart; the whole text holds as many of the template's bigrams as the match does; and the
match has about as many bigrams as the template, so other runs are never compared.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.license_texts import NOTICES

MIN_DICE = 0.8
# Where lines and sentences begin; nothing is lost between them.
PARTS = r"(?<=[\r\n])(?![\r\n])|(?<=[.!?;])(?=\s)"


def _bigrams(text: str) -> list[str]:
    words = re.findall(r"[a-z0-9]+", text.lower())
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:])))


def find_licenses(documents: DataFrame, notices: dict[str, list[str]] = NOTICES, min_dice: float = MIN_DICE) -> DataFrame:
    """Find licence notices, headers and licence texts in whole texts.

    Reads ``doc_id`` and ``text``; other columns are ignored, and null or empty texts hold no notice.
    Text is compared in lower case with everything but ASCII letters and digits as a word break. Words
    that a notice has in braces must stand in the passage. Passages are single sentences or lines, and runs
    of them with no more words than the size bound allows bigrams.
    Returns one row for each matching passage, the most similar of those that overlap: ``doc_id``,
    ``license`` (of the most similar notice, the first by name among equals), ``dice`` and ``passage`` as it
    stands in the text. Repeated sentences give repeated rows.
    """
    least = min_dice / (2 - min_dice)
    templates = [(name, t, _bigrams(t)) for name in sorted(notices) for t in notices[name]]
    needed = {b for _, _, grams in templates for b in _telling(grams, math.ceil(least * len(grams)))}
    likely = documents.select("doc_id", "text").where(_holds_any(F.lower("text"), _covering_words(needed)))
    known = F.array(*[F.struct(
        F.lit(-i).alias("order"), F.lit(name).alias("license"), _texts(grams).alias("grams"), _texts(_named(text)).alias("named"),
        F.lit(math.ceil(least * len(grams))).alias("common"), F.lit(math.floor(len(grams) / least)).alias("most"))
        for i, (name, text, grams) in enumerate(templates)])
    grams = _texts(sorted({b for _, _, grams in templates for b in grams}))

    def possible(text: Column) -> Column:
        return _with(F.array_intersect(_distinct_pairs(_words(text)), grams), lambda held: F.filter(
            known, lambda t: F.size(F.array_intersect(held, t["grams"])) >= t["common"]))

    # Worked out inside the explode, so that later steps don't repeat it.
    taken = F.explode(F.filter(F.array(F.struct("text", possible(F.col("text")).alias("known"))), lambda p: F.size(p["known"]) > 0))
    found = likely.select("doc_id", taken.alias("p")).select(
        "doc_id", F.explode(_with(F.split("p.text", PARTS), lambda parts: _passages(parts, F.col("p.known"), min_dice))).alias("found"))
    return found.select("doc_id", "found.license", "found.dice", "found.passage")


def _passages(parts: Column, known: Column, min_dice: float) -> Column:
    """The matching passages among runs of ``parts``, the best of those that overlap."""
    def runs(words: Column, ends: Column, t: Column) -> Column:
        def between(first: Column, last: Column) -> Column:
            start = F.get(ends, first)
            return F.slice(words, start + 1, F.get(ends, last + 1) - start)

        # The pair that leads into the next part counts for both, so no run is underrated.
        hits = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: F.size(F.array_intersect(_distinct_pairs(
            F.slice(words, F.get(ends, i) + 1, F.get(ends, i + 1) - F.get(ends, i) + 1)), t["grams"])))

        def scored(first: Column, last: Column) -> Column:
            return _with(between(first, last), lambda own: _with(_distinct_pairs(own), lambda pairs: F.struct(
                F.when(F.size(F.array_except(t["named"], own)) == 0, 2 * F.size(F.array_intersect(pairs, t["grams"])) / (
                    F.size(pairs) + F.size(t["grams"]))).otherwise(0.0).alias("dice"),
                (first - last).alias("shortness"), t["order"].alias("order"), (-first).alias("start"), t["license"].alias("license"))))

        def from_part(hits: Column, upto: Column, first: Column) -> Column:
            lasts = F.filter(F.sequence(first, F.size(parts) - 1), lambda last: (
                (last == first) | (F.get(ends, last + 1) - F.get(ends, first) <= t["most"] + 1)) & (F.get(hits, last) > 0) & (
                F.get(upto, last + 1) - F.get(upto, first) >= t["common"]))
            return F.filter(F.transform(lasts, lambda last: scored(first, last)), lambda r: r["dice"] >= min_dice)

        return _with(hits, lambda hits: _with(_running_sums(hits), lambda upto: F.flatten(F.transform(
            F.filter(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: F.get(hits, i) > 0), lambda first: from_part(hits, upto, first)))))

    def best(found: Column) -> Column:
        none = F.slice(found, 1, 0)
        return F.aggregate(F.reverse(F.array_sort(found)), none, lambda kept, r: F.when(F.exists(kept, lambda k: (
            r["start"] >= k["start"] + k["shortness"]) & (k["start"] >= r["start"] + r["shortness"])), kept).otherwise(F.array_append(kept, r)))

    found = _with(F.transform(parts, _words), lambda words: _with(_running_sums(F.transform(words, F.size)), lambda ends: _with(
        F.flatten(words), lambda words: F.flatten(F.transform(known, lambda t: runs(words, ends, t))))))
    return F.transform(_with(found, best), lambda r: F.struct(r["license"].alias("license"), r["dice"].alias("dice"), F.regexp_replace(
        F.array_join(F.slice(parts, 1 - r["start"], 1 - r["shortness"]), ""), r"^\s+|\s+$", "").alias("passage")))


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is worked out once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _texts(values: list[str]) -> Column:
    """A constant array of texts without line breaks."""
    return F.split(F.lit("\n".join(values)), "\n") if values else F.array().cast("array<string>")


def _running_sums(sizes: Column) -> Column:
    """Sums of the first 0, 1, 2, ... of some whole numbers."""
    return F.aggregate(sizes, F.array(F.lit(0)), lambda sums, n: F.array_append(sums, F.element_at(sums, -1) + n))


def _named(notice: str) -> list[str]:
    """The words that a notice has in braces."""
    return re.findall(r"[a-z0-9]+", " ".join(re.findall(r"\{(.*?)\}", notice.lower())))


def _holds_any(text: Column, parts: list[str]) -> Column:
    """Whether a text holds one of ``parts``; the text is worked out once."""
    return F.exists(F.array(text), lambda t: reduce(Column.__or__, [F.contains(t, F.lit(p)) for p in parts]))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _distinct_pairs(words: Column) -> Column:
    """The distinct bigrams of some words, as ``_bigrams`` gives them."""
    return F.array_distinct(F.array_compact(_with(words, lambda ws: F.zip_with(
        ws, F.slice(ws, 2, F.greatest(F.size(ws), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b)))))


def _longest_word(gram: str) -> str:
    return max(gram.split(), key=len)


def _covering_words(grams: set[str]) -> list[str]:
    """A few word parts of which every one of the bigrams holds one, for a first look at the raw text."""
    words = {_longest_word(g) for g in grams}
    return sorted(w for w in words if not any(v in w for v in words - {w}))


def _telling(grams: list[str], common: int) -> list[str]:
    """Bigrams of which every match holds one: all but those that a match may lack. Those with the
    longest words are taken, as long words are rare in other texts."""
    return sorted(grams, key=lambda g: -len(_longest_word(g)))[:len(grams) - common + 1]
