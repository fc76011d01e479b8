"""Helpers shared by operators that work on whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.session import checkpoint_root

TEXT_SLICE_BYTES = 4_000_000
KEY_MARKS = 1 << 26


def slices_by_size(texts: list, limit: int = TEXT_SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of texts of about ``limit`` characters, so that memory follows the
    limit and not the longest documents; one text is never cut."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text) if text else 0
        if held >= limit:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def materialise(df: DataFrame) -> DataFrame:
    """Write the rows to the cluster's shared checkpoint folder and continue from there, so that a
    lost executor costs no recomputation and later steps do not repeat the work."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def keep_marked(rows: DataFrame, found: DataFrame, keys: list[str]) -> DataFrame:
    """Drop most rows whose ``keys`` aren't in ``found``, without shuffling ``rows``; none of the others is lost.

    Each key sets one of ``KEY_MARKS`` bits, whatever the number of keys, so at most 8 MB are broadcast. With
    very many keys most bits are set and fewer rows are dropped; an exact step has to follow.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(KEY_MARKS))
    bucket, position = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marks = found.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(position).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", F.floor(F.col("position") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumns({"bucket": bucket, "position": position}).join(F.broadcast(marks), "bucket")
            .where(F.floor(byte / F.pow(F.lit(2), F.col("position") % 8)) % 2 == 1).select(rows.columns))


def encode_words(texts: list[str | None], boundaries: np.ndarray, encode: Callable[[list[str]], Iterable[bytes | None]]) -> tuple[pa.Array, np.ndarray]:
    """Cut texts into words and encode each distinct word once.

    ``boundaries`` has a row for each byte and a column for each byte after it, and says whether a word begins
    between the two. ``encode`` gets distinct words. Returns what it gave for every word of all texts, and the
    number of words before each text and in all; null and empty texts have none.
    """
    column = pa.array([text or "" for text in texts], pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[:len(texts) + 1]
    signs = np.frombuffer(data or b"", dtype=np.uint8)[:offsets[-1]]
    begins = np.zeros(len(signs) + 1, dtype=bool)
    begins[1:-1] = boundaries.ravel()[signs[:-1].astype(np.uint16) << 8 | signs[1:]]
    begins[offsets] = True
    cuts = np.flatnonzero(begins)
    words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), data).dictionary_encode()
    found = pa.array(encode(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
    return found.take(words.indices), np.searchsorted(cuts, offsets)
