"""Spelling variants in the vocabulary of a corpus, grouped under their most frequent form.

Words one edit apart are found by composing finite-state machines: the vocabulary's minimal acceptor,
a transducer that makes exactly one edit, and the acceptor again. What the composition accepts are the
pairs of words with one letter inserted, deleted or replaced.

The vocabulary is never in one place. An edit leaves the first or the last half of a word as it was, so
words are dealt by either half, and every partition composes the acceptor of the words that reach it:
those that start from one state of the whole acceptor, or of the acceptor of all words read backwards.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.batches import materialise, slices_by_size

WORD = re.compile("[a-zÀ-ÿ]+")
MIN_LETTERS = 5
MIN_COUNT = 3
MIN_RATIO = 2
PARTITION_WORDS = 50_000
BATCH_PAIRS = 50_000


def count_words(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Count the words of all whole texts in ``text``; null texts have none.

    A word is a maximal run of letters A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased. Returns ``word``
    and ``n`` for words of at least ``min_letters`` letters that occur ``min_count`` times or more.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices_by_size(texts):
                # Lower-casing the bytes leaves all letters but A-Z alone. A line feed is no letter.
                joined = "\n".join(t for t in texts[part] if t).encode().lower().decode()
                found = Counter(WORD.findall(joined))
                words = [w for w in found if len(w) >= min_letters]
                yield pd.DataFrame({"word": words, "n": [found[w] for w in words]})

    return documents.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(
        F.col("n") >= min_count)


class Acceptor:
    """The minimal deterministic automaton of a sorted list of distinct words; state 0 starts."""

    def __init__(self, words: list[str]):
        self.next: list[dict[str, int] | None] = [{}]
        self.final = [False]
        known: dict[tuple, int] = {}
        path, last = [0], ""
        for word in chain(words, [""]):
            shared = 0
            while shared < len(word) and shared < len(last) and word[shared] == last[shared]:
                shared += 1
            for letter in reversed(last[shared:]):
                state = path.pop()
                same = known.setdefault((self.final[state], *self.next[state].items()), state)
                if same != state:
                    self.next[path[-1]][letter] = same
                    self.next[state] = None
            for letter in word[shared:]:
                self.next[path[-1]][letter] = len(self.next)
                path.append(len(self.next))
                self.next.append({})
                self.final.append(False)
            if word:
                self.final[path[-1]] = True
            last = word
        self.final[0] = bool(words) and words[0] == ""

    def shared_words(self, one: int, other: int, not_first: str = "") -> Iterator[str]:
        """Words that are accepted from both states and don't start with the letter ``not_first``."""
        todo, path = [(0, "", one, other)], []
        while todo:
            depth, letter, one, other = todo.pop()
            path[max(depth - 1, 0):] = letter
            if self.final[one] and self.final[other]:
                yield "".join(path)
            after = self.next[other]
            todo += [(depth + 1, x, state, after[x]) for x, state in self.next[one].items()
                     if x in after and (depth or x != not_first)]

    def edits(self, state: int) -> list[tuple[str, str]]:
        """Pairs of words accepted from ``state`` that differ by an edit of their first letter.

        Of several equal letters in a row, only the last is deleted, so that a pair comes once.
        """
        ways, found = list(self.next[state].items()), []
        for i, (letter, after) in enumerate(ways):
            found += [(letter + rest, rest) for rest in self.shared_words(after, state, letter)]
            for other, instead in ways[i + 1:]:
                found += [(letter + rest, other + rest) for rest in self.shared_words(after, instead)]
        return found

    def neighbours(self) -> Iterator[tuple[str, str]]:
        """Each pair of accepted words one edit apart.

        Up to the edit both words follow the same way, so the edits possible at a state are worked out once
        and joined to every way that leads there.
        """
        edits: dict[int, list[tuple[str, str]]] = {}
        todo, path = [(0, "", 0)], []
        while todo:
            depth, letter, state = todo.pop()
            path[max(depth - 1, 0):] = letter
            if state not in edits:
                edits[state] = self.edits(state)
            if edits[state]:
                start = "".join(path)
                for one, other in edits[state]:
                    yield start + one, start + other
            todo += [(depth + 1, x, after) for x, after in self.next[state].items()]


def _deal(words: DataFrame) -> DataFrame:
    """Deal each word by the first and by the last half of what lies between its ``head`` and ``tail``.

    Two words one edit apart differ by at most one letter in length, so a word also takes the halves that
    fit a partner one letter shorter.
    """
    free = F.length("word") - F.col("head") - F.col("tail")
    halves = words.withColumn("half", F.explode(F.array_distinct(F.array(
        F.floor(free / 2).cast("int"), F.floor(F.greatest(free - 1, F.lit(0)) / 2).cast("int")))))
    sides = F.explode(F.array(F.struct((F.col("head") + F.col("half")).alias("head"), "tail"),
                              F.struct("head", (F.col("tail") + F.col("half")).alias("tail")))).alias("side")
    dealt = halves.select("word", "n", sides).select("word", "n", "side.*").distinct()
    return dealt.withColumns({"first": F.expr("left(word, head)"), "last": F.expr("right(word, tail)")})


def _compose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Find the neighbours within every partition; its rows follow each other."""
    rows = chain.from_iterable(zip(*(batch[c].tolist() for c in ("head", "tail", "first", "last", "word", "n"))) for batch in batches)

    def pairs() -> Iterator[tuple]:
        for (head, tail, _, last), members in groupby(rows, key=itemgetter(0, 1, 2, 3)):
            counts = {word: n for *_, word, n in members}
            if len(counts) < 2:
                continue
            step = -1 if head < tail else 1
            for one, other in Acceptor(sorted(word[::step] for word in counts)).neighbours():
                one, other = one[::step], other[::step]
                yield one, counts[one], other, counts[other]

    found = pairs()
    while some := list(islice(found, BATCH_PAIRS)):
        yield pd.DataFrame(some, columns=["word", "n", "near", "near_n"])


def near_words(words: DataFrame, partition_words: int = PARTITION_WORDS) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``) that differ by one inserted, deleted or replaced letter.

    Returns ``word``, ``n``, ``near`` and ``near_n``, each pair once in either direction. A partition of more
    than ``partition_words`` words is dealt again by the halves of the letters between those that its words
    share, which loses no pair; three free letters are too few for that many words.
    """
    key = ["head", "tail", "first", "last"]
    open_, ready = _deal(words.select("word", "n", F.lit(0).alias("head"), F.lit(0).alias("tail"))), []
    while True:
        large = materialise(open_.groupBy(*key).count().where(F.col("count") > partition_words))
        if large.isEmpty():
            break
        ready.append(open_.join(large, key, "left_anti"))
        open_ = materialise(_deal(open_.join(large, key, "left_semi").select("word", "n", "head", "tail")))
    for part in ready:
        open_ = open_.unionByName(part)
    # A stated number of tasks: the rows are short, so that adaptive execution would merge them into few.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = open_.select(*key, "word", "n").repartition(tasks, *key).sortWithinPartitions(*key).mapInPandas(
        _compose, "word string, n long, near string, near_n long")
    both = found.unionByName(found.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"),
                                          F.col("n").alias("near_n")))
    return both.distinct()


def spelling_variants(words: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Group a vocabulary (``word`` unique, ``n``) under its most frequent spellings.

    A word's ``form`` is its most frequent near word (of equals the first in code-point order), if that one
    occurs at least ``min_ratio`` times as often; else null. Returns ``word``, ``form``, ``root`` (the end of
    the chain of forms, the word itself without one), ``n``, ``n_near`` (number of near words) and ``form_n``.
    """
    words = materialise(words.select("word", "n"))
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(
        (-F.col("near_n")).alias("rank"), "near")).alias("best"))
    is_form = -F.col("best.rank") >= min_ratio * F.col("n")
    formed = materialise(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.rank")).alias("form_n")))
    # Counts rise along a chain, so it ends. Each pass doubles the steps that a link spans.
    links = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        after = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = materialise(links.join(after, "root", "left"))
        links = stepped.select("word", F.coalesce("further", "root").alias("root"))
        if stepped.where("further is not null").isEmpty():
            break
    return formed.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
