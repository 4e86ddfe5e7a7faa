"""Toxicity, quality, benchmark leaks, repeated passages and the whole pipeline on small made-up corpora."""

import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from tabulon.llm import quality, toxicity
from tabulon.llm.benchmark_leaks import drop_leaks, find_leaks, tile
from tabulon.llm.repeated_passages import without_repeats


def prose(rng, words):
    return " ".join("".join(rng.choices("aeioustrnl", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark):
    """Half of the rated texts hold a made-up insult; one in ten of the others does, unrated."""
    rng = random.Random(1)
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        words = prose(rng, 60).split()
        for at in range(0, 60, 12) if toxic else ():
            words[at] = rng.choice(["grobnik", "vlotzer"])
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None), (9000, ""), (9001, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(x)) for i, _, x in rows if i % 2 == 0 or i % 3] + [(None, 1), (3, None)], "doc_id long, toxic int")
    return docs, labels, {i for i, _, x in rows if x}


def test_toxicity_on_rows_that_were_not_learnt(corpus):
    docs, labels, toxic = corpus
    model = toxicity.train(docs, labels.where("doc_id % 5 <> 0"))
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, model).collect()}
    held_out = [i for i in range(0, 600, 5)]
    right = np.mean([(scores[i] >= toxicity.REJECT_AT) == (i in toxic) for i in held_out])
    assert right >= 0.95 and scores[9000] == scores[9001] < toxicity.REJECT_AT
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.where("doc_id is null or doc_id >= 9000").count() == 3


def test_toxicity_without_labels_rejects_nothing(corpus):
    docs, labels, _ = corpus
    model = toxicity.train(docs, labels.limit(0))
    assert toxicity.drop_toxic(docs, model).count() == docs.count()


def test_ordinal_model_orders_three_grades():
    rng = random.Random(4)
    texts, grades = [], []
    for _ in range(300):
        grade = rng.randint(0, 2)
        texts.append(" ".join(w + "!!" * (rng.random() < (0.9, 0.4, 0.0)[grade]) for w in prose(rng, 40).split()))
        grades.append(float(grade))
    model = quality.fit(quality.features(texts[:200]), np.array(grades[:200]))
    above = quality.chances_above(texts[200:], model)
    assert (np.diff(model.thresholds) >= 0).all() and (above[:, 0] >= above[:, 1]).all()
    assert np.mean(np.rint(above.sum(axis=1)) == grades[200:]) >= 0.9
    assert np.isfinite(quality.chances_above(["", None, "a"], model)).all()


def test_quality_selection_has_every_document(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    graded = quality.run_quality_selection(spark, base)
    assert graded.count() == spark.read.parquet(f"{base}/documents.parquet").count()
    assert graded.where("selected <> (chance_above_lowest >= 0.5) or expected_grade is null").count() == 0


def test_tiles_take_the_longest_run_first():
    pairs = np.array([(0, 0), (1, 1), (10, 1), (11, 2), (12, 3)])
    assert tile(pairs, 8, 5) == [(10, 1, 7)]


def test_leaks_are_found_in_another_order_and_case(spark):
    rng = random.Random(7)
    first, second = prose(rng, 20), prose(rng, 20)
    benchmark = spark.createDataFrame([(1, f"{first}. {second}"), (2, "too short"), (3, None), (4, "")], "item_id long, text string")
    rows = [(1, f"{prose(rng, 30)} {second.upper()}! {prose(rng, 9)}, {first} {prose(rng, 5)}"), (2, prose(rng, 200)), (3, None), (4, ""),
            (5, f"{first} {prose(rng, 50)}"), (1, "too short")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, item_id int")
    found = find_leaks(docs, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.covered_words) for r in found] == [(1, 1, 40)]
    assert {t.words for t in found[0].tiles} == {20}
    assert drop_leaks(docs, benchmark).count() == len(rows) - 1
    assert drop_leaks(docs, benchmark.limit(0)).count() == len(rows)


def test_a_repeated_passage_stays_at_its_first_place(spark):
    rng = random.Random(9)
    passage = " ".join(prose(rng, 12).capitalize() + "." for _ in range(5))
    own = [prose(rng, 30) for _ in range(4)]
    rows = [(1, f"{own[0]} {passage} End"), (2, f"{own[1]} {passage.upper()}"), (3, f"{own[2]}\n{passage}\n{own[3]}"), (4, own[0]), (5, None), (6, ""),
            (1, f"{own[0]} {passage} End")]
    found = {r.doc_id: r for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(found) == {2, 3, 4}
    # In capitals the passage is one sentence with what follows, so its runs tell where it is.
    words = rows[1][1].split()
    assert found[2].text.split() == words[:43] + words[87:] and found[2].removed[0].first_doc_id == 1
    assert found[3].text == f"{own[2]}\n{own[3]}" and found[4].text == ""
    span = found[3].removed[0]
    assert rows[2][1][span.start:span.end].strip() == passage and span.first_doc_id == 1


def test_short_texts_go_where_they_repeat_and_short_lines_on_request(spark):
    menu = "\n".join(["Home", "About us", "Contact", "Log in"])
    rows = [(1, '"A short text."'), (2, '"A short text."'), (3, f"{menu}\nfirst story"), (4, f"{menu}\nsecond story\nHome"), (5, "he said: A short text. And left"),
            (6, "!"), (7, "!"), (8, "he said Hello to All"), (9, "he said hello to all")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in without_repeats(docs).collect()} == {2: "", 9: ""}
    assert {r.doc_id: r.text for r in without_repeats(docs, every_line=True).collect()} == {2: "", 4: "second story\n", 9: ""}
    assert without_repeats(docs.limit(0)).count() == 0


def test_a_word_repeated_without_end_is_a_passage(spark):
    rows = [(1, "start " + "ha " * 80 + "end"), (2, "Well, " + "Ha, " * 60), (3, "He said ha ha and went"), (4, "no " * 60)]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.text) for r in found] == [(2, "Well, ")]


def plain_units(text):
    """(first word's place, its words) of each unit and each line, by the rules in words."""
    units, lines, before = [], [], None
    for line in re.finditer(r"[^\n]+", text or ""):
        words = list(re.finditer(r"[^\W_]+", line.group()))
        if words:
            lines.append((len(units), tuple(w.group().lower() for w in words)))
        for i, word in enumerate(words):
            before = words[i - 1].group() if i else ""
            if not i or word.group()[0].isupper() and not before[0].isupper():
                units.append((line.start() + word.start(), []))
            units[-1][1].append(word.group().lower())
    return units, lines


def test_removed_passages_equal_a_plain_search(spark):
    rng = random.Random(12)
    vocabulary = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(600)]
    sentences = [" ".join(rng.sample(vocabulary, rng.randint(2, 14))).capitalize() + "." for _ in range(150)]
    rows = [(i, "".join(rng.choice(sentences) + rng.choice([" ", " ", "\n"]) for _ in range(rng.randint(0, 12)))) for i in range(120)]
    seen_units, seen_lines, expected = set(), set(), {}
    for doc_id, text in rows:
        units, lines = plain_units(text)
        flags, known_lines = [], []
        for _, words in units:
            flags.append(tuple(words) in seen_units)
            seen_units.add(tuple(words))
        for _, words in lines:
            known_lines.append(words in seen_lines)
            seen_lines.add(words)
        for (start, _), (end, _), known in zip(lines, [*lines[1:], (len(units), ())][:len(lines)], known_lines, strict=True):
            if known:
                flags[start:end] = [True] * (end - start)
        cuts, at = [0, *(start for start, _ in units[1:]), len(text)], 0
        left = list(flags)
        while at < len(flags):
            end = next((i for i in range(at, len(flags)) if flags[i] != flags[at]), len(flags))
            if flags[at] and sum(len(words) for _, words in units[at:end]) < 30 and not all(known_lines):
                left[at:end] = [False] * (end - at)
            at = end
        if any(left):
            expected[doc_id] = "".join(text[cuts[i]:cuts[i + 1]] for i in range(len(units)) if not left[i])
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert {r.doc_id: r.text for r in found} == expected and 10 < len(expected) < 110


def test_short_sentences_count_in_a_repeated_stretch(spark):
    rng = random.Random(10)
    passage = " ".join(prose(rng, 3).capitalize() + "." for _ in range(12))
    rows = [(1, f"{prose(rng, 9)} {passage}"), (2, f"start {passage}")]
    assert [(r.doc_id, r.text) for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()] == [(2, "start ")]


def test_a_passage_cut_out_of_sentences_is_found_inside_another(spark):
    rng = random.Random(3)
    passage = prose(rng, 60)
    rows = [(1, f"{prose(rng, 40)} {passage} {prose(rng, 40)}"), (2, f"{prose(rng, 25)} {passage} {prose(rng, 30)}"), (3, f"{passage} " * 2), (4, prose(rng, 200))]
    found = {r.doc_id: r for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(found) == {2, 3}
    span = found[2].removed[0]
    cut = rows[1][1][span.start:span.end]
    assert len(found[2].removed) == 1 and cut in f"{passage} " and len(cut.split()) >= 30 and span.first_doc_id == 1
    assert found[2].text == rows[1][1][:span.start] + rows[1][1][span.end:]


def test_pipeline_stages_keep_the_columns_of_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    encoded = corpus_pipeline.run(spark, base)
    assert 0 < encoded.count() < docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), base).columns == docs.columns, name
