"""Groups of similar documents and vectors against brute force, odd rows included."""

import math
import random
import re
from collections import Counter

import numpy as np

from tabulon.llm import similar_documents
from tabulon.llm.components import connected_components
from tabulon.llm.similar_documents import group_similar, keep_one_of_each
from tabulon.llm.similar_vectors import link_vectors


def reached(rows, linked):
    """The smallest id of each row's component, by brute force."""
    names = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if linked(i, j) and names[i] != names[j]:
                old, new = names[i], names[j]
                names = [new if n == old else n for n in names]
    least = {}
    for name, (row_id, _) in zip(names, rows, strict=True):
        if row_id is not None:
            least[name] = min(row_id, least.get(name, row_id))
    return [least.get(name) for name in names]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def made_up_texts():
    rng = random.Random(3)
    base = [" ".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 60))) for _ in range(12)]
    texts = []
    for text in base * 6:  # copies with a few words changed, on both sides of the threshold
        words = text.split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice("qrstuv")
        texts.append(" ".join(words))
    return texts


def test_groups_equal_brute_force(spark):
    rows = list(enumerate(made_up_texts(), 10)) + [(1, None), (2, ""), (3, " \n"), (4, "one word"), (5, "One  word"), (None, "one word"), (4, "one word")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, set_id int")
    sets = [shingles(t) for _, t in rows]
    expected = reached(rows, lambda i, j: 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) > 0)
    found = group_similar(docs).collect()
    assert Counter(map(tuple, found)) == Counter((i, len(s), e) for (i, _), s, e in zip(rows, sets, expected, strict=True))
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(set(expected))
    assert group_similar(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    one, two, three = ("red green blue white black", "one two three four five six", "salt pepper sugar flour rice")
    rows = [(1, one), (1, one), (2, one), (7, two), (3, two), (7, "a text of its own"), (None, three), (None, three), (None, "no other has this"), (8, ""), (8, "")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, one), (3, two), (7, "a text of its own"), (None, three), (None, "no other has this"), (8, ""), (8, "")])


def test_short_texts_link_with_longer_copies(spark):
    rng = random.Random(5)
    rows = []
    for i in range(0, 400, 2):  # 7 shingles, and the same text with two words more: 9
        words = [f"w{rng.randrange(10**9)}" for _ in range(13)]
        rows += [(i, " ".join(words[:11])), (i + 1, " ".join(words))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in group_similar(docs).collect()} == {i: i - i % 2 for i, _ in rows}
    halves = docs.where("doc_id % 2 = 0").unionAll(docs.where("doc_id % 2 = 1").selectExpr("doc_id", "concat(text, ' a b c d e')"))
    assert {r.doc_id: r.component_id for r in group_similar(halves, 50).collect()} == {i: i - i % 2 for i, _ in rows}


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 16))
    near = base[rng.integers(0, 30, 90)] + rng.normal(size=(90, 16)) * rng.choice([0.1, 0.4, 0.5], (90, 1))
    odd = [None, [], [0.0] * 16, [math.nan] + [1.0] * 15, [math.inf] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    rows = list(enumerate([*base.tolist(), *near.tolist(), *odd, base[0].tolist()], 100)) + [(None, base[1].tolist())]
    good = {i: np.array(v) / np.linalg.norm(v) for i, (_, v) in enumerate(rows)
            if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}

    def linked(i, j):
        return i in good and j in good and len(good[i]) == len(good[j]) and good[i] @ good[j] >= 0.9

    expected = reached(rows, linked)
    found = link_vectors(spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, size int"))
    counts = [sum(linked(i, j) for j in range(len(rows)) if j != i) for i in range(len(rows))]
    assert Counter(map(tuple, found.collect())) == Counter((i, n, e, i == e) for (i, _), n, e in zip(rows, counts, expected, strict=True))


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (100, 101)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 150)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_copies_too_far_from_the_first_one_still_link_with_others(spark, monkeypatch):
    monkeypatch.setattr(similar_documents, "CELL_SETS", 7)
    rng = random.Random(9)
    base = [f"w{i}" for i in range(90)]
    rows = []
    for i in range(150):  # each with some words changed, near the threshold from the original and from each other
        words = list(base)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(90)] = f"x{rng.randrange(12)}"
        rows.append((i, " ".join(words)))
    sets = [shingles(t) for _, t in rows]
    expected = reached(rows, lambda i, j: 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]))
    found = {r.doc_id: r.component_id for r in group_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == dict(enumerate(expected)) and len(set(expected)) > 3


def test_columns_named_like_inner_ones_are_kept(spark):
    rows = [(1, "red green blue white black", 5, 6, 7), (2, "red green blue white black", 5, 6, 7), (None, "other", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id int, _hash int, _place int")
    assert Counter(map(tuple, keep_one_of_each(docs).collect())) == Counter([rows[0], rows[2]])


def test_sets_that_share_much_but_do_not_link_are_not_paired_as_rows(spark, monkeypatch):
    stored, counts = similar_documents.stored, {}

    def counted(frame, label):
        found = stored(frame, label)
        counts[label] = found.count()
        return found

    monkeypatch.setattr(similar_documents, "stored", counted)
    common = " ".join(f"w{i}" for i in range(84))  # 80 shingles, and 21 more in each text: a similarity of two thirds
    parts = [" ".join(f"x{i}y{j}" for j in range(20)) for i in range(60)]
    rows = [(i, f"{common} {part}") for i, part in enumerate(parts)] + [(100 + i, f"{part} z") for i, part in enumerate(parts)]
    found = group_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {**{i: i for i in range(60)}, **{100 + i: 100 + i for i in range(60)}}
    assert counts["rarest-shingles"] >= 60 and counts["opened-groups"] < 60
