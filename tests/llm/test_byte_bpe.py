"""Encoding against the tiktoken library, and exact round trips."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from tabulon.llm.byte_bpe import ByteBpe, decode_documents, encode_documents, encoding_digests, load_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_on_random_text(ranks, reference):
    coder, rng = ByteBpe(ranks), random.Random(5)
    parts = ["'", "s", "re", "'ll", "ve", " ", "  ", "\n", "\t", "　", "\xa0", "\x1c", "\0", "a", "é", "漢", "1", "²", "!", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)]
    texts += ["", "a" * 5000, " " * 3000, "ab'" * 900, "the cat sat's 12 !? \n\n end "]
    for text, (ids, _) in zip(texts, coder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_documents_survive_a_round_trip(spark, ranks):
    rows = [(1, "Some words, it's 3 o'clock"), (2, None), (3, ""), (None, "x\n\n y"), (1, "Some words, it's 3 o'clock")]
    docs = spark.createDataFrame([(i, t, i, "a") for i, t in rows], "doc_id long, text string, ids long, piece_starts string")
    encoded = encode_documents(docs, ranks)
    assert sorted(map(repr, ((r.doc_id, r.text) for r in decode_documents(encoded, ranks).collect()))) == \
        sorted(repr((i, t or "")) for i, t in rows)
    first = next(r for r in encoded.collect() if r.doc_id == 1)
    assert [rows[0][1][a:b] for a, b in zip(first.piece_starts, first.piece_starts[1:], strict=False)][:4] == ["Some", " words", ",", " it"]
    assert encode_documents(docs.limit(0), ranks).count() == 0


def test_digests_are_those_of_ids_and_bytes(spark, ranks, reference):
    text = "Ünï 'code' 42"
    row = encoding_digests(spark.createDataFrame([(7, text)], "doc_id long, text string"), ranks).first()
    ids = reference.encode_ordinary(text)
    assert row.n_tokens == len(ids)
    assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
    assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
