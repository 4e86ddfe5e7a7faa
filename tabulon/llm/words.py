"""Words and word shingles of whole texts as 64-bit hashes, computed for many texts at once with numpy.

A batch of texts is laid out as one byte array. Each word's hash is a polynomial in its bytes, read from one
running sum, so the cost does not depend on how the words are spread over the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Bytes that end a word: white space, or everything but ASCII letters, digits and non-ASCII characters.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NON_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

SLICE_BYTES = 250_000
#: Bytes of the batches that Spark sends to Python, unless the session sets its own limit.
BATCH_BYTES = 4_000_000
BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


@dataclass
class Words:
    """Word hashes of some texts. ``bounds[i]:bounds[i + 1]`` are the words of text i.

    ``data`` holds the texts' bytes, ``text_starts``, ``starts`` and ``ends`` the places of texts and words in it.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray

    def prefix_hashes(self, size: int) -> np.ndarray:
        """Hash of the first ``size`` bytes of each word; of the whole word, where it is shorter."""
        return _between(self.sums, self.starts, np.minimum(self.ends, self.starts + size))


def map_batches(rows: DataFrame, run: Callable, schema) -> DataFrame:
    """``mapInArrow`` with batches of limited size, so that memory does not grow with the length of the texts.

    The limit stays set for later queries of the session. It changes no results.
    """
    if rows.sparkSession.conf.get(BATCH_KEY, None) is None:
        rows.sparkSession.conf.set(BATCH_KEY, str(BATCH_BYTES))
    return rows.mapInArrow(run, schema)


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, list]]:
    """A column of texts in ranges of about ``most_bytes``: start, end and the texts as Python strings.

    Only one range is held as strings at a time. A longer text gets a range alone.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most_bytes:
            yield start, i, texts.slice(start, i - start).to_pylist()
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes), texts.slice(start).to_pylist()


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers and their inverses modulo 2**64, from exponent 0."""
    inverse = pow(_BASE, -1, 1 << 64)
    both = []
    for factor in (_BASE, inverse):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


@lru_cache(maxsize=4)
def _byte_values(separators: bytes) -> np.ndarray:
    """A pseudo-random value for each byte, the same for A-Z as for a-z, and 0 for separators."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(separators)] = 0
    return values


def _between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges from the running sum of the bytes' values times the base's powers."""
    return mix((sums[ends - 1] - sums[starts - 1]) * _powers(_room(len(sums)))[1][starts])


def _room(size: int) -> int:
    return 1 << max(18, size.bit_length())


def hash_words(texts: list, separators: bytes = WHITE_SPACE) -> Words:
    """Hashes of the words of each text, A-Z lower-cased. A null or empty text has no words."""
    encoded = [(text or "").encode("utf-8", "replace") for text in texts]
    glue = separators[:1]
    data = np.frombuffer(glue + glue.join(encoded) + glue, np.uint8)
    values = _byte_values(separators)[data]
    inside = values != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum(values * _powers(_room(len(data)))[0][:len(data)], dtype=np.uint64)
    text_starts = np.cumsum([1, *(len(e) + 1 for e in encoded)])
    return Words(_between(sums, starts, ends), np.searchsorted(starts, text_starts), starts, ends, sums, data, text_starts)


def rolling_hashes(words: Words, length: int) -> np.ndarray:
    """Hash of the ``length`` words that start at each word, for all words but the last ``length - 1``.

    Windows that run into the next text are included; ``window_owner`` tells them apart.
    """
    count = max(0, len(words.hashes) - length + 1)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * np.uint64(_BASE) + words.hashes[i:i + count]
    return mix(total)


def shingle_sets(words: Words, length: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``length`` words has one shingle, its whole word sequence; a text without words
    has none.
    """
    rolled = rolling_hashes(words, length)
    sets = []
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if end - start >= length:
            sets.append(np.unique(rolled[start:end - length + 1]))
        elif end > start:
            total = end - start
            for word in words.hashes[start:end].tolist():
                total = (total * _BASE + word) & _MASK
            sets.append(mix(np.array([total], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
