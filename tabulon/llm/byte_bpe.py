"""Byte-level BPE encoding and decoding of whole texts against a given table of ranks.

Texts are first cut into the pieces of the usual byte-level split pattern: contractions, letters, numbers and
other characters with one leading blank, and runs of white space. No regular expression is used. Each
character becomes a symbol of a small automaton. The automaton's transition functions can be composed in any
grouping, so blocks of characters are composed side by side, the blocks' results are chained, and a last sweep
marks where pieces begin. Each distinct piece is merged once and cached.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabulon.llm.words import map_batches, slices
from tabulon.sources.tables import table

ENCODED_SCHEMA = "doc_id long, ids array<int>, piece_starts array<int>"
DIGEST_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

#: Characters that Unicode counts as white space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
               0x3000]

# Symbols: letter, number, other, space inside a run or at a text's end, last blank and last other space before a
# non-space, apostrophe before a one-letter and before a two-letter contraction, end of text.
LETTER, NUMBER, OTHER, SPACE, LAST_BLANK, LAST_SPACE, SHORT, LONG, END = range(9)
# States, named for what the open piece can still take.
CLOSED, LETTERS, NUMBERS, OTHERS, SPACES, BLANK, ONE_LETTER, TWO_LETTERS = range(8)

#: (state, symbol) pairs that continue the open piece, with the state that follows. All others begin a piece.
CONTINUES = {
    (LETTERS, LETTER): LETTERS, (BLANK, LETTER): LETTERS, (ONE_LETTER, LETTER): CLOSED,
    (TWO_LETTERS, LETTER): ONE_LETTER,
    (NUMBERS, NUMBER): NUMBERS, (BLANK, NUMBER): NUMBERS,
    **{(state, symbol): OTHERS for state in (OTHERS, BLANK) for symbol in (OTHER, SHORT, LONG)},
    (SPACES, SPACE): SPACES,
}
BEGINS = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, SPACE: SPACES, LAST_BLANK: BLANK, LAST_SPACE: CLOSED,
          SHORT: ONE_LETTER, LONG: TWO_LETTERS, END: CLOSED}

BLOCK = 256
CACHE_PIECES = 100_000


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACE for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Next state by (symbol, state), all functions that compositions of symbols reach, and their product table.

    The first functions are the symbols' own, in order, so a symbol is also the index of its function.
    """
    step = np.array([[CONTINUES.get((state, symbol), BEGINS[symbol]) for state in range(8)] for symbol in range(9)])
    functions = [tuple(row) for row in step.tolist()]
    seen = {f: i for i, f in reversed(list(enumerate(functions)))}
    for first in functions:  # grows while it is read
        for row in step.tolist():
            then = tuple(row[state] for state in first)
            if then not in seen:
                seen[then] = len(functions)
                functions.append(then)
    product = np.array([[seen[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint16)
    return step.astype(np.uint8), np.array(functions, np.uint8), product


def _states_before(functions: np.ndarray) -> np.ndarray:
    """The state in front of each function of a chain that starts CLOSED, by a scan over blocks."""
    _, table, product = _automaton()
    if len(functions) <= BLOCK:
        states, state = np.empty(len(functions), np.uint8), CLOSED
        for i, f in enumerate(functions.tolist()):
            states[i] = state
            state = table[f, state]
        return states
    rows = -(-len(functions) // BLOCK)
    padded = np.full(rows * BLOCK, END, functions.dtype)
    padded[:len(functions)] = functions
    columns = np.ascontiguousarray(padded.reshape(rows, BLOCK).T)
    whole = columns[0].astype(np.uint16)
    for column in columns[1:]:
        whole = product[whole, column]
    states = np.empty(columns.shape, np.uint8)
    states[0] = _states_before(whole)
    for i in range(1, BLOCK):
        states[i] = table[columns[i - 1], states[i - 1]]
    return states.T.reshape(-1)[:len(functions)]


def piece_starts(texts: list[str]) -> list[np.ndarray]:
    """Where the pieces of each text begin, in characters."""
    lengths = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(lengths) - 1
    points = np.frombuffer(("\0".join(texts) + "\0\0\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    count = int(ends[-1]) + 1
    symbols = _classes()[points[:count]]
    spaces = symbols == SPACE
    symbols[ends] = END
    spaces[ends] = False
    following = np.append(symbols[1:], END)
    last = np.flatnonzero(spaces & (following != SPACE) & (following != END))
    symbols[last] = np.where(points[last] == 0x20, LAST_BLANK, LAST_SPACE)
    marks = np.flatnonzero(points[:count] == ord("'"))
    marks = marks[symbols[marks] != END]
    one, two = points[marks + 1], points[marks + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.zeros(len(marks), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    symbols[marks[short]] = SHORT
    symbols[marks[long]] = LONG
    continues = np.zeros((8, 9), bool)
    for pair in CONTINUES:
        continues[pair] = True
    begins = np.flatnonzero(~continues[_states_before(symbols), symbols])
    cuts = np.searchsorted(begins, ends)
    firsts = np.concatenate([[0], ends[:-1] + 1])
    return [begins[a:b] - first for a, b, first in zip(np.concatenate([[0], cuts[:-1] + 1]), cuts, firsts, strict=True)]


class ByteBpe(dict):
    """Token ids of pieces as little-endian bytes, merged on first use. Holds ``CACHE_PIECES`` pieces at most.

    As a broadcast, it outlives a task in its Python worker, and goes when the worker turns to other work.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.merge(piece.encode("utf-8", "replace")), "<u4").tobytes()
        if len(self) >= CACHE_PIECES:
            self.clear()
        self[piece] = ids
        return ids

    def merge(self, piece: bytes) -> list[int]:
        """Join the adjacent pair of lowest rank, leftmost first, until no pair has a rank."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(piece) > 200:
            return self._merge_long(piece)
        none = 1 << 32
        rank_of = self.ranks.get
        parts = [piece[i:i + 1] for i in range(len(piece))]
        ranks = [rank_of(piece[i:i + 2], none) for i in range(len(piece) - 1)]
        while ranks and (least := min(ranks)) < none:
            at = ranks.index(least)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of(parts[at - 1] + parts[at], none)
            if at < len(ranks):
                ranks[at] = rank_of(parts[at] + parts[at + 1], none)
        return [self.ranks[p] for p in parts]

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges with a heap, for pieces whose length makes repeated searches slow."""
        parts: list[bytes | None] = [piece[i:i + 1] for i in range(len(piece))]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = [(r, i, 2) for i in range(len(parts) - 1) if (r := self.ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, size = heapq.heappop(heap)
            j = after[i] if parts[i] is not None else len(parts)
            if j == len(parts) or len(parts[i]) + len(parts[j]) != size:
                continue  # one of the two has been merged meanwhile
            parts[i], parts[j], after[i] = parts[i] + parts[j], None, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(parts) and (r := self.ranks.get(parts[a] + parts[b])) is not None:
                    heapq.heappush(heap, (r, a, len(parts[a]) + len(parts[b])))
        return [self.ranks[p] for p in parts if p is not None]

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, np.ndarray]]:
        """Of each text, the ids as little-endian 32-bit integers and the starts of its pieces in characters."""
        for text, starts in zip(texts, piece_starts(texts), strict=True):
            cuts = starts.tolist()
            yield b"".join([self[text[a:b]] for a, b in pairwise([*cuts, len(text)])]), starts

    def decode(self, ids: bytes | np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        tokens = self.tokens
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


def load_ranks(path: str | Path) -> dict[bytes, int]:
    """Ranks of a ``.tiktoken`` file: a base64 token and its rank in each line."""
    rows = (line.split() for line in Path(path).read_bytes().splitlines())
    return {base64.b64decode(row[0]): int(row[1]) for row in rows if row}


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    for batch in batches:
        for a, b, texts in slices(batch.column(1)):
            yield batch.column(0).slice(a, b - a), [t or "" for t in texts]


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode ``text`` of every row. Returns doc_id, ids and piece_starts, which holds the character offset of
    each piece. A null or empty text has no ids. Other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(ByteBpe(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value
        for doc_ids, texts in _texts(batches):
            ids, starts = zip(*coder.encode(texts), strict=True)
            yield pa.RecordBatch.from_arrays([
                doc_ids, pa.array([np.frombuffer(x, "<i4") for x in ids], pa.list_(pa.int32())),
                pa.array([x.astype(np.int32) for x in starts], pa.list_(pa.int32())),
            ], ["doc_id", "ids", "piece_starts"])

    return docs.select("doc_id", "text").transform(map_batches, run, ENCODED_SCHEMA)


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Turn ``ids`` back into text. Returns doc_id and text; bytes that are no UTF-8 become U+FFFD."""
    shared = encoded.sparkSession.sparkContext.broadcast(ByteBpe(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value
        for batch in batches:
            texts = [coder.decode(np.array(ids or [], "<u4")).decode("utf-8", "replace") for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").transform(map_batches, run, "doc_id long, text string")


def encoding_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode each text, decode the ids again and return the SHA-256 digests of both, with the token count."""
    shared = docs.sparkSession.sparkContext.broadcast(ByteBpe(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value
        for doc_ids, texts in _texts(batches):
            ids = [x for x, _ in coder.encode(texts)]
            yield pa.RecordBatch.from_arrays([
                doc_ids, pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                pa.array([hashlib.sha256(coder.decode(x)).hexdigest() for x in ids], pa.string()),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").transform(map_batches, run, DIGEST_SCHEMA)


def run_encoding_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document.

    The ranks are read from the folder that TOKENIZER_DIR names.
    """
    ranks = load_ranks(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return encoding_digests(table(spark, base_dir, "documents"), ranks)
