"""Token ids of documents in bit-packed blocks.

Ids are stored in as few bits as the vocabulary needs, 16 instead of 32 for fifty thousand tokens. A
token file is a folder with two Parquet tables, so that writing is atomic and survives lost executors on
any store. ``blocks`` has a row for each run of whole documents:

- ``part``, ``first_id``, ``last_id``: its part of the file, and its documents; both rise together;
- ``before``, ``tokens``: number of ids of the part before it, and in it;
- ``width``, ``ids``: bits of an id, and the ids, packed without gaps, lowest bit first;
- ``doc_ids``, ``ends``: its documents and where each one's ids end within the block.

``parts`` has the number of ids before each part (``start``). Parquet's statistics let a reader fetch one
document or position without the other blocks, and ``unpack`` takes any range of ids out of a block.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sensorflow.llm.batches import encode_words, slices_by_size

BLOCK_CHARS = 1_000_000
# Latin letters, and such letters with a visible ASCII character that is no letter and anything behind it.
LATIN = " ?[A-Za-zÀ-ÖØ-öø-ɏ]+"
LETTERS = re.compile(LATIN).fullmatch
LETTERS_FIRST = re.compile(rf"({LATIN})([!-@\[-`{{-~].*)", re.DOTALL).fullmatch
CACHED_WORDS = 1_000_000
BLOCK_SCHEMA = ("part int, first_id long, last_id long, before long, tokens long, width int, ids binary, "
                "doc_ids array<long>, ends array<long>")


def pack(ids: np.ndarray, width: int) -> bytes:
    """Pack ids into ``width`` bits each, lowest bit first."""
    if width == 16:
        return ids.astype("<u2").tobytes()
    bits = (ids.astype(np.uint32)[:, None] >> np.arange(width, dtype=np.uint32)) & 1
    return np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()


def unpack(packed: bytes, width: int, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed block, without reading the bytes of the others."""
    stop = len(packed) * 8 // width if stop is None else stop
    if width == 16:
        return np.frombuffer(packed, dtype="<u2")[start:stop].astype(np.uint32)
    first = start * width // 8
    own = np.frombuffer(packed, dtype=np.uint8)[first:(stop * width + 7) // 8]
    padded = np.concatenate([own, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    at = np.arange(start, stop, dtype=np.int64) * width - first * 8
    word = sum((padded[(at >> 3) + i] << np.uint64(8 * i)) for i in range((width + 14) // 8))
    return ((word >> (at & 7).astype(np.uint64)) & np.uint64((1 << width) - 1)).astype(np.uint32)


class WordCachedEncoder:
    """Encodes texts with a byte-level tokenizer, calling it once for each distinct word.

    Such a tokenizer never joins a space to what stands before it, so a text can be cut before each
    space. Only white space before another space is read together with it; texts that hold such a run, or the
    name of a special token, are encoded whole. Such a name gives the special token's id.

    Byte-level tokenizers also part letters from a sign that follows them, so texts are cut there too. A new word's
    letters go straight to the tokenizer's merges, and what follows them is encoded once for all words.
    """

    def __init__(self, definition: str, cached_words: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        split = self.tokenizer.pre_tokenizer
        self.parts_letters = self.tokenizer.normalizer is None and isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space
        self.merge = self.tokenizer.model.tokenize
        self.boundaries = np.zeros((256, 256), dtype=bool)
        self.boundaries[:, ord(" ")] = True
        if self.parts_letters:
            letter = np.array([i < 128 and chr(i).isalpha() for i in range(256)])
            sign = np.array([ord(" ") < i < 127 for i in range(256)]) & ~letter
            self.boundaries |= letter[:, None] & sign
            self.names = _byte_names()
        self.limit = cached_words
        self.cache: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers; none for null."""
        if len(self.cache) > self.limit:
            self.cache = {}
        ids, first = encode_words(texts, self.boundaries, self._words)
        _, ends, data = ids.buffers()
        data, ends = np.frombuffer(data or b"", dtype=np.uint32), np.frombuffer(ends, dtype=np.int64)[first] // 4
        out = [data[a:b] for a, b in zip(ends, ends[1:])]
        unknown = np.searchsorted(first, np.flatnonzero(ids.is_null()), side="right") - 1
        named = [i for i, text in enumerate(texts) if text and any(name in text for name in self.special)]
        for i in {*unknown.tolist(), *named}:
            out[i] = np.frombuffer(self._encode([texts[i]])[0], dtype=np.uint32)
        return out

    def _words(self, words: list[str]) -> list[bytes | None]:
        """Ids of words; None for white space, which may belong to what follows it."""
        cache = self.cache
        new = [word for word in words if word not in cache]
        letters = set(filter(LETTERS, new)) if self.parts_letters else set()
        parted = {word: found.groups() for word in new if word not in letters and (found := LETTERS_FIRST(word))} if self.parts_letters else {}
        letters = list(letters | {first for first, _ in parted.values() if first not in cache})
        for word, spelt in zip(letters, self._spell(letters)):
            cache[word] = array("I", [token.id for token in self.merge(spelt)]).tobytes()
        others = list({word for word in new if word not in cache and word not in parted} | {rest for _, rest in parted.values() if rest not in cache})
        for word, ids in zip(others, self._encode(others)):
            cache[word] = None if word.isspace() else ids
        for word, (first, rest) in parted.items():
            cache[word] = cache[first] + cache[rest]
        return [cache[word] for word in words]

    def _spell(self, words: list[str]) -> list[str]:
        """Words of Latin letters in the characters by which the vocabulary names their bytes."""
        spelt = self.names[np.frombuffer("\n".join(words).encode(), dtype=np.uint8)]
        return spelt.tobytes().decode("utf-32-le").split(chr(self.names[ord("\n")])) if words else []

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]


def _byte_names() -> np.ndarray:
    """Code points of the characters by which byte-level vocabularies name the bytes of Latin letters, spaces and line ends."""
    names, level = np.zeros(256, dtype="<u4"), ByteLevel(add_prefix_space=False, use_regex=False)
    for character in map(chr, range(0x250)):
        names[list(character.encode())] = [ord(name) for name in level.pre_tokenize_str(character)[0][0]]
    return names


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordCachedEncoder:
    """The encoder of a Python worker, whose known words serve all tasks that it runs."""
    return WordCachedEncoder(definition)


def write_token_file(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Encode whole texts and write their ids, each document's followed by ``end_id``, to a new folder.

    Reads ``doc_id`` and ``text``; other columns are ignored. Documents are stored by rising ``doc_id``,
    null texts like empty ones. ``tokenizer_file`` is read here and sent to the tasks.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, before, part = _encoder(definition.value), 0, TaskContext.get().partitionId()
        width = max(encoder.tokenizer.get_vocab_size() - 1, end_id).bit_length()
        for batch in batches:
            doc_ids, texts = batch["doc_id"].to_numpy(), batch["text"].tolist()
            for run in slices_by_size(texts, BLOCK_CHARS):
                ids = [np.append(x, np.uint32(end_id)) for x in encoder.encode(texts[run])]
                ends, own = np.cumsum([len(x) for x in ids]), doc_ids[run]
                yield pd.DataFrame([(part, own[0], own[-1], before, ends[-1], width, pack(np.concatenate(ids), width), own, ends)],
                                   columns=["part", "first_id", "last_id", "before", "tokens", "width", "ids", "doc_ids", "ends"])
                before += int(ends[-1])

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(encode, BLOCK_SCHEMA).write.parquet(os.path.join(path, "blocks"))
    parts = spark.read.parquet(os.path.join(path, "blocks")).groupBy("part").agg(F.sum("tokens").alias("tokens"))
    start = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    parts.select("part", start.alias("start")).write.parquet(os.path.join(path, "parts"))


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Read every id back and return each document's place, length and checksum.

    ``start`` is the number of ids of all documents before it, ``n_tokens`` counts the end id, and
    ``ids_crc32`` is the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                ids, ends = unpack(block.ids, block.width, 0, block.tokens).astype("<u4"), np.asarray(block.ends)
                starts = np.append(0, ends[:-1])
                yield pd.DataFrame({"doc_id": block.doc_ids, "start": starts + block.before + block.start, "n_tokens": ends - starts,
                                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]})

    blocks = spark.read.parquet(os.path.join(path, "blocks"))
    parts = spark.read.parquet(os.path.join(path, "parts"))
    return blocks.join(parts, "part").select("before", "start", "tokens", "width", "ids", "doc_ids", "ends").mapInPandas(
        check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_tokens(spark: SparkSession, path: str, doc_id: int) -> np.ndarray:
    """Ids of one document, reading only its block; none if the file lacks it."""
    rows = spark.read.parquet(os.path.join(path, "blocks")).where(F.lit(doc_id).between(F.col("first_id"), F.col("last_id")))
    for block in rows.collect():
        if doc_id in block.doc_ids:
            at = block.doc_ids.index(doc_id)
            return unpack(bytes(block.ids), block.width, block.ends[at - 1] if at else 0, block.ends[at])
    return np.empty(0, dtype=np.uint32)
