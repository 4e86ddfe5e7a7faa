"""Mined phrases against counting every phrase one by one."""

import random
import re
from collections import Counter

import pytest

from tabulon.llm.collocations import mine_phrases


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def counted(rows, least, longest, most):
    counts, result = {}, []
    for _, lang, text in rows:
        count = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            count.update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(len(words), i + longest) + 1))
            count[()] += len(words)
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        within = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= phrases[p[i:j]]}
        found = []
        for phrase, a in phrases.items():
            if phrase not in within:
                score, k = min((1000 * a * count[()] // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        result += [(lang, rank, p.decode(), -a, left, right, count[()], -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(found)[:most], 1)]
    return sorted(result)


def made_up_rows():
    rng = random.Random(4)
    words = ["red", "Green", "blue", "x", "é", "É", "a-b", " ", "\x1c", "7"]
    rows = []
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", " \t ", ". ", ",", "\n", "\r\n"]) for _ in range(rng.randint(0, 40)))
        rows.append((i, rng.choice(["en", "fr", None, ""]), text + rng.choice(["", "one fixed phrase of seven whole words"])))
    return rows + [(0, None, None), (0, None, None), (1, "en", ""), (None, "de", " \n"), (2, "en", "red blue " * 20_000), (3, "en", "same " * 7)]


@pytest.mark.parametrize(("least", "longest", "most"), [(3, 5, 2000), (10, 5, 20), (2, 3, 50)])
def test_phrases_equal_counting_one_by_one(spark, least, longest, most):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, lang string, text string, n int, phrase string").repartition(6)
    assert sorted(map(tuple, mine_phrases(docs, least, longest, most).collect())) == counted(rows, least, longest, most)


def test_an_empty_table_has_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], "doc_id long, lang string, text string")).collect() == []
