"""Sets of hashed word shingles of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from sensorflow.llm.batches import slices_by_size

SHINGLE_WORDS = 5
_ODD = 0x9E3779B97F4A7C15


def shingle_sets(texts: list[str | None], words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Yield each text's sorted distinct shingles as unsigned 64-bit hashes.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text with fewer words
    than a shingle has one shingle, its whole word sequence; a null or blank text has none.
    """
    factors = np.array([pow(_ODD, i + 1, 1 << 64) for i in range(words)], dtype=np.uint64)
    for part in slices_by_size(texts):
        split = [t.encode().lower().split() if t else [] for t in texts[part]]
        lengths = [len(w) for w in split]
        flat = np.empty(sum(lengths) + words, dtype=object)
        flat[:-words] = [w for ws in split for w in ws]
        flat[-words:] = b""
        hashed = pd.util.hash_array(flat, categorize=False)
        rolled = np.zeros(len(hashed) - words + 1, dtype=np.uint64)
        for i in range(words):
            rolled += hashed[i:i + len(rolled)] * factors[i]
        rolled = _mixed(rolled)
        at = 0
        for n in lengths:
            if n >= words:
                yield np.unique(rolled[at:at + n - words + 1])
            elif n:
                whole = (hashed[at:at + n] * factors[:n]).sum(dtype=np.uint64) + np.uint64(n)
                yield _mixed(np.array([whole], dtype=np.uint64))
            else:
                yield np.empty(0, dtype=np.uint64)
            at += n


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
