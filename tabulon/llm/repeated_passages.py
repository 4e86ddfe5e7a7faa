"""Passages that occur more than once in a corpus, removed everywhere but at their first place.

Texts are cut into lines, and these into short units, mostly sentences. Both are known by the hash of their words,
so case, spacing and punctuation don't count; a word that is said 30 times in a row or more counts as one. A passage that was
cut out of a sentence or pasted into one shares few units with its source, so runs of words are hashed too, at places that
the words themselves decide. Hashes are grouped over the whole corpus and the earliest place of each stays. Later stretches of
repeated units, lines and runs are removed if they are long enough to be more than chance or a common phrase, and so are
texts of which every line is repeated. Where a passage was cut inside a sentence, up to 15 words may stay at that end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.components import stored
from tabulon.llm.similar_documents import place_flags, rows_by_flag
from tabulon.llm.words import NON_ALPHANUMERIC, Words, hash_words, mix, rolling_hashes, slices
from tabulon.sources.tables import table

#: Words that a removed stretch must hold, unless it is a whole text.
LEAST_WORDS = 30
#: One of so many neighbouring runs is hashed, at least. A passage of ``LEAST_WORDS + RUN_STEP - 1`` words holds one, wherever it was cut.
RUN_STEP = 16

#: Set in the hashes of runs alone, which makes them negative as signed numbers.
RUN = np.uint64(1 << 63)
PLACES = ["starts", "sizes", "lines", "run_begins", "run_ends", "run_starts", "run_stops"]
SPANS = "array<struct<start:int,end:int,first_doc_id:bigint>>"


def cut_units(texts: list, least_words: int = LEAST_WORDS) -> Iterator[tuple[np.ndarray, ...]]:
    """Hashes of the units, then of the lines and then of the runs of each text, start in characters and number of words of
    its units, the first unit of each line, and for each run its first word, the one after its last, and where both start
    in characters. The first unit takes in what stands before it.

    A unit begins with the first word of a line and with a capitalised word that follows one that is not. So it is
    a sentence, mostly, and a passage that was pasted into a sentence still gets units of its own. So does a word that is
    said ``LEAST_WORDS`` times in a row or more, which counts once in the hashes.
    """
    words = hash_words(texts, NON_ALPHANUMERIC)
    data = words.data
    lines = np.cumsum(data == ord("\n"))
    first, second = data[words.starts], data[np.minimum(words.starts + 1, len(data) - 1)]
    capital = ((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    new_line = np.ones(len(words.hashes), bool)
    new_line[1:] = lines[words.starts[1:]] != lines[words.starts[:-1]]
    new_line[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    opens = new_line.copy()
    opens[1:] |= capital[1:] & ~capital[:-1]
    again = np.append(False, words.hashes[1:] == words.hashes[:-1])[:len(opens)] & ~new_line
    runs = np.flatnonzero(~again)
    lengths = np.diff(np.append(runs, len(again)))
    again &= np.repeat(lengths >= LEAST_WORDS, lengths)
    goes_on = np.append(again[1:], False)[:len(opens)]
    opens = (opens | goes_on | np.append(False, again[:-1])[:len(opens)]) & ~again
    begins, line_begins = np.flatnonzero(opens), np.flatnonzero(new_line)
    sizes = np.diff(np.append(begins, len(words.hashes)))
    said = np.where(goes_on, ~words.hashes, words.hashes)[~again]
    place = np.cumsum(~again) - 1
    hashes, line_hashes = _hash_parts(said, place[begins]), mix(~_hash_parts(said, place[line_begins]))
    line_units = np.searchsorted(begins, line_begins)
    characters = np.cumsum((data & 0xC0) != 0x80)
    said_at, said_bounds = np.append(np.flatnonzero(~again), len(again)), np.append(0, np.cumsum(~again))[words.bounds]
    run_hashes, runs = _pick_runs(replace(words, hashes=said, bounds=said_bounds), max(1, least_words))
    run_bounds = np.searchsorted(runs, said_bounds)
    run_begins, run_ends = said_at[runs], said_at[runs + max(1, least_words)]
    word_starts = np.append(words.starts, len(data) - 1)
    bounds, line_bounds = np.searchsorted(begins, words.bounds), np.searchsorted(line_begins, words.bounds)
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        starts = characters[words.starts[begins[a:b]]] - characters[words.text_starts[i]]
        starts[:1] = 0
        c, d = line_bounds[i:i + 2]
        e, f = run_bounds[i:i + 2]
        edges = np.stack([run_begins[e:f], run_ends[e:f]])
        places = characters[word_starts[edges]] - characters[words.text_starts[i]]
        yield (np.concatenate([hashes[a:b] & ~RUN, line_hashes[c:d] & ~RUN, run_hashes[e:f] | RUN]).view(np.int64),
               starts.astype(np.int32), sizes[a:b].astype(np.int32), (line_units[c:d] - a).astype(np.int32),
               *(edges - words.bounds[i]).astype(np.int32), *places.astype(np.int32))


def _pick_runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of the runs of ``length`` words that have the lowest hash among ``RUN_STEP`` neighbours.

    The choice depends on these words alone, so the same passage gets the same runs in every text.
    """
    rolled = rolling_hashes(words, length)
    if len(rolled) < RUN_STEP:
        return rolled[:0], np.zeros(0, np.int64)
    lowest = np.lib.stride_tricks.sliding_window_view(rolled, RUN_STEP).argmin(axis=1)
    at = np.arange(len(lowest))
    text_ends = np.repeat(words.bounds[1:], np.diff(words.bounds))[:len(lowest)]
    picked = np.unique((at + lowest)[at + length + RUN_STEP - 1 <= text_ends])
    return rolled[picked], picked


def _hash_parts(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One hash for the words from each begin to the next."""
    if not len(begins):
        return hashes
    inside = np.arange(len(hashes)) - np.repeat(begins, np.diff(np.append(begins, len(hashes))))
    return mix(np.add.reduceat(mix(hashes + inside.astype(np.uint64)), begins))


def _stretches(flags: np.ndarray) -> list[tuple[int, int]]:
    """First place and the one after the last of each run of set flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))).tolist()
    return list(zip(edges[::2], edges[1::2], strict=True))


def removed_stretches(sizes: np.ndarray, lines: np.ndarray, runs: np.ndarray, repeated: np.ndarray, least_words: int = LEAST_WORDS,
                      every_line: bool = False) -> list[tuple[int, int]]:
    """First word and the one after the last of each stretch to remove.

    ``repeated`` has a flag for each unit, then for each line and then for each run. Stretches of repeated units, lines and
    runs go if they hold enough words. If all lines are repeated, or with ``every_line``, repeated lines go however short they are.
    """
    by_unit, by_line, by_run = np.split(repeated, [len(sizes), len(sizes) + len(lines)])
    whole_lines = np.repeat(by_line, np.diff(np.append(lines, len(sizes))))
    gone = np.repeat(whole_lines & (every_line or by_line.all()), sizes)
    known = np.repeat(by_unit | whole_lines, sizes)
    for a, b in runs[by_run].tolist():
        known[a:b] = True
    for a, b in _stretches(known):
        if b - a >= least_words:
            gone[a:b] = True
    return _stretches(gone)


def repeated_spans(docs: DataFrame, least_words: int = LEAST_WORDS, every_line: bool = False) -> DataFrame:
    """doc_id, text_hash and ``removed`` of each document that repeats earlier text.

    ``removed`` has the start and end of each stretch in code points of the original text and the document that
    holds the earliest place of its first unit, line or run. Documents rank by doc_id, nulls first. Rows with the same doc_id and
    text count as one document. Texts without words repeat nothing; other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in slices(batch.column(1)):
                hashes, *places = (list(x) for x in zip(*cut_units(texts, least_words), strict=True))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a), batch.column(2).slice(a, b - a),
                    pa.array([len(t or "") for t in texts], pa.int32()), pa.array(hashes, pa.list_(pa.int64())),
                    *(pa.array(x, pa.list_(pa.int32())) for x in places),
                ], ["doc_id", "text_hash", "n_chars", "hashes", *PLACES])

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                first = {u["unit"]: u["first_doc_id"] for u in row["units"]}
                sizes, lines, runs = np.array(row["sizes"]), np.array(row["lines"]), np.array([row["run_begins"], row["run_ends"]], int).T
                repeated = np.zeros(len(sizes) + len(lines) + len(runs), bool)
                repeated[list(first)] = True
                unit_words = np.append(0, np.cumsum(sizes)).tolist()
                character = dict(zip(row["run_begins"] + row["run_ends"], row["run_starts"] + row["run_stops"], strict=True))
                character |= dict(zip(unit_words, [*row["starts"], row["n_chars"]], strict=True))
                # A stretch begins with a unit, a line or a run. A line in other case may be cut into units that no earlier text has.
                begins = [*unit_words[:-1], *(unit_words[a] for a in row["lines"]), *row["run_begins"]]
                source = {begins[i]: first[i] for i in sorted(first, reverse=True)}
                found.append([{"start": character[a], "end": character[b], "first_doc_id": source[a]}
                              for a, b in removed_stretches(sizes, lines, runs, repeated, least_words, every_line)])
            spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("first_doc_id", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(found, spans)],
                                             ["doc_id", "text_hash", "removed"])

    units = stored(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        cut, "doc_id long, text_hash long, n_chars int, hashes array<long>, " + ", ".join(f"{name} array<int>" for name in PLACES)), "text-units")
    places = units.select("doc_id", "text_hash", F.posexplode("hashes").alias("unit", "hash"))
    place = F.struct("doc_id", "text_hash", "unit")
    firsts = places.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    firsts = stored(firsts.select("hash", "first"), "first-places")  # read back, it lets Spark split a frequent hash
    # Runs overlap, so within one document they say nothing.
    other_text = F.struct("doc_id", "text_hash") != F.struct("first.doc_id", "first.text_hash")
    later = (
        places.join(firsts, "hash").where(F.when(F.col("hash") < 0, other_text).otherwise(place != F.col("first")))
        .groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("unit", F.col("first.doc_id").alias("first_doc_id"))).alias("units"))
        .withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    )
    return (
        units.drop("hashes").dropDuplicates(["doc_id", "text_hash"])
        .join(later, (F.col("text_hash") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id", "_hash")
        .mapInArrow(join_up, f"doc_id long, text_hash long, removed {SPANS}").where(F.size("removed") > 0)
    )


def without_repeats(docs: DataFrame, least_words: int = LEAST_WORDS, every_line: bool = False) -> DataFrame:
    """doc_id, the text that is left and the removed spans of each document that repeats earlier text.

    Documents that are not in the result stay as they are.
    """
    spans = stored(repeated_spans(docs, least_words, every_line), "repeated-spans").withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    texts = rows_by_flag(docs.select("doc_id", "text"), place_flags(spans.select("_id")), True)
    pieces = F.transform(
        F.arrays_zip(F.concat(F.array(F.lit(0)), F.col("removed.end")).alias("a"),
                     F.concat(F.col("removed.start"), F.array(F.length("text"))).alias("b")),
        lambda gap: F.substring("text", gap["a"] + 1, gap["b"] - gap["a"]))
    return texts.join(spans, (F.xxhash64("text") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id"))).select(
        "doc_id", F.array_join(pieces, "").alias("text"), "removed")


def run_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that repeat passages of earlier ones, with what is left of them."""
    return without_repeats(table(spark, base_dir, "documents"))
