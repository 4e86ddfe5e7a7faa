"""Word and shingle hashes against plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulon.llm.words import NON_ALPHANUMERIC, WHITE_SPACE, hash_words, shingle_sets, slices

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aAbB é漢,.\n\t1", max_size=40)), min_size=1, max_size=8)


def fold(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


@settings(max_examples=100, deadline=None)
@given(TEXTS)
def test_equal_words_and_only_those_have_equal_hashes(texts):
    for separators, pattern in ((WHITE_SPACE, r"[^\x20\x09-\x0D]+"), (NON_ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        found = hash_words(texts, separators)
        words = [re.findall(pattern, fold(t)) for t in texts]
        assert np.diff(found.bounds).tolist() == [len(w) for w in words]
        names = dict(zip(found.hashes.tolist(), sum(words, []), strict=True))
        assert len(names) == len(set(sum(words, [])))


def test_shingles_are_distinct_and_short_texts_have_one():
    sets = shingle_sets(hash_words(["a b c d e f", "A b  c d e f", "a b", "b a", "", None, "x " * 9]))
    assert [len(s) for s in sets] == [2, 2, 1, 1, 0, 0, 1]
    assert (sets[0] == sets[1]).all() and sets[2][0] != sets[3][0]


def test_slices_cover_all_texts_and_leave_a_long_one_alone():
    texts = ["a" * 5, None, "b" * 50, "c", ""]
    assert list(slices(pa.array(texts), 10)) == [(0, 2, texts[:2]), (2, 3, texts[2:3]), (3, 5, texts[3:])]
    assert list(slices(pa.array([], pa.string()), 10)) == []
