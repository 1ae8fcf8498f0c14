"""Merkle proofs against a plain tree built with hashlib, on made-up rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shoplens.llm import merkle
from shoplens.llm.queries import dataset_manifest


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(leaves, fanout):
    """The root, and for each leaf its siblings, level by level."""
    paths, groups = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        for i, members in enumerate(groups):
            run = range(i - i % fanout, min(len(leaves), i - i % fanout + fanout))
            for m in members:
                paths[m].append(("".join(leaves[j] for j in run if j < i), "".join(leaves[j] for j in run if j > i)))
        starts = range(0, len(leaves), fanout)
        groups = [sum(groups[s:s + fanout], []) for s in starts]
        leaves = [H(*leaves[s:s + fanout]) for s in starts]
    return leaves[0], paths


def plain_proofs(rows, by, fanout):
    """(row, subroot, root, path) of every row, sorted as the trees are."""
    order = lambda v: (v is not None, v if not isinstance(v, str) else v.encode())
    trees = {}
    for row in sorted(rows, key=lambda r: (order(r[0]), leaf(r))):
        trees.setdefault(row[by], []).append(row)
    names = sorted(trees, key=order)
    own = {k: plain_tree([leaf(r) for r in trees[k]], fanout) for k in names}
    root, above = plain_tree([own[k][0] for k in names], fanout)
    return [(r, own[k][0], root, own[k][1][i] + above[j]) for j, k in enumerate(names) for i, r in enumerate(trees[k])]


def made_up_rows():
    langs = ["en"] * 75 + ["é"] * 9 + ["z"] * 8 + [None] * 3 + ["a"] + [""] * 2
    rows = [(i * 7 % 101, lang, f"Text {i} ü" if i % 5 else None, "x") for i, lang in enumerate(langs)]
    return rows + [rows[0], rows[0], (None, "en", "", None), (3, "en", "Same id", "y")]


@pytest.mark.parametrize("fanout", [2, 3, 8])
def test_proofs_match_a_plain_tree(spark, fanout):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "id long, lang string, text string, root string").repartition(5)
    docs = docs.withColumn("leaf", merkle.row_digest(*[F.col(c) for c in docs.columns]))
    proven = merkle.prove(docs, "leaf", "lang", ["id"], fanout).withColumn("folded", merkle.fold(F.col("row.leaf"), F.col("path"))).collect()
    got = [(tuple(r.row)[:4], r.subroot, r.root, [tuple(s) for s in r.path]) for r in proven]
    assert sorted(map(repr, got)) == sorted(map(repr, plain_proofs(rows, 1, fanout)))
    assert {r.folded for r in proven} == {proven[0].root}


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, "en", "a")], "id long, lang string, leaf string")
    row, = merkle.prove(one, "leaf", "lang", ["id"]).collect()
    assert (row.subroot, row.root, row.path) == ("a", "a", [])
    assert merkle.prove(one.limit(0), "leaf", "lang", ["id"]).collect() == []


def test_manifest_finds_changed_texts(spark, tmp_path):
    from zlib import crc32

    langs = ["en", "en", "de", None, "fr"]
    rows = [(i, f"Page {i} Ä" if i % 4 else ["lower", None, ""][i // 4 % 3], langs[i % 5], None if i % 7 == 0 else "s", i) for i in range(90)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    want = {r[0]: (leaf(r), sub, root, H(*(b + a for b, a in path))) for r, sub, root, path in
            plain_proofs([(i, s, lang, n, t) for i, t, lang, s, n in rows], 2, 8)}
    got = dataset_manifest(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == want
    for r, (i, text, *_) in zip(sorted(got), rows):
        changed = crc32(str(i).encode()) % 3 == 0 and text is not None and text != text.lower().replace("ä", "Ä")
        assert r.verified == (not changed) == (r.folded_root == r.root)
