"""The manifest against one built row by row, odd rows included."""

import hashlib
import zlib
from collections import Counter

from tabulon.llm.merkle_manifest import check_manifest, fold, prove_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, content int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def levels(digests):
    found = [digests]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 16]) for i in range(0, len(found[-1]), 16)])
    return found


def beside(tree, at):
    for level in tree[:-1]:
        start = at - at % 16
        yield level[start:at], level[at + 1:start + 16]
        at //= 16


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0], leaf(*r[:5]))) for s in sources}
    trees = {s: levels([leaf(*r[:5]) for r in members[s]]) for s in sources}
    top = levels([trees[s][-1][0] for s in sources])
    for i, source in enumerate(sources):
        for at, row in enumerate(members[source]):
            proof, own = [*beside(trees[source], at), *beside(top, i)], trees[source][0][at]
            text = row[4] and "".join(c.lower() if c.isascii() else c for c in row[4])
            tampered = zlib.crc32(("" if row[0] is None else str(row[0])).encode()) % 5 == 0
            folded = leaf(*row[:4], text) if tampered else own
            for before, after in proof:
                folded = digest(*before, folded, *after)
            yield (row[0], own, trees[source][-1][0], top[-1][0], digest(*(d for a, b in proof for d in a + b)), folded, folded == top[-1][0])


def test_manifest_equals_one_built_row_by_row(spark):
    rows = [(i, "large", "en", i % 7, f"Text {i}", "x", 1) for i in range(4200)]
    rows += [(i, f"s{i % 19}", None if i % 3 else "fr", None, ["É Ab", "", None, "b" * 5000][i % 4], "x", None) for i in range(5000, 5060)]
    rows += [(1, None, None, None, None, None, None), (2, "", "", 0, "", "", 0), (3, "seventeen", "en", 1, "A", "", 0)]
    rows += [(9000 + i, "seventeen", "en", 1, "A", "", 0) for i in range(16)]
    found = check_manifest(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert Counter(map(tuple, found)) == Counter(expected(rows))


def test_repeated_rows_and_missing_ids_have_leaves_of_their_own(spark):
    rows = [(1, "a", "en", 1, "same", "", 0)] * 3 + [(1, "a", "en", 1, "other", "", 0), (None, "a", "en", 1, "Same", "", 0)]
    found = check_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 5 and len({r.root for r in found}) == 1
    assert Counter(r.leaf for r in found) == Counter(leaf(*r[:5]) for r in rows)


def test_proofs_lead_to_the_root_and_no_other_leaf_does(spark):
    rows = spark.range(300).selectExpr("id doc_id", "concat('s', id % 3) source", "sha2(string(id), 256) leaf", "id * 2 proof")
    proven = prove_rows(rows)
    assert proven.where(fold(proven["row.leaf"], proven["proof"]) == proven["root"]).count() == 300
    assert proven.where(fold(proven["root"], proven["proof"]) == proven["root"]).count() == 0
    assert proven.where("row.proof = row.doc_id * 2").count() == 300


def test_an_empty_table_has_no_rows_and_one_row_is_its_own_root(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert check_manifest(none).collect() == []
    only = check_manifest(spark.createDataFrame([(7, None, None, None, None, None, None)], SCHEMA)).first()
    assert only.leaf == only.subroot == only.root == leaf(7, None, None, None, None) and only.proof_sha256 == digest("")
