"""Near copies against brute force, on made-up texts."""

import random

import numpy as np
import pandas as pd
import pytest

from shoplens.llm.components import components
from shoplens.llm.ngram_join import link_documents, one_of_each, prefix_depth, verify


def plain_links(texts, similarity=0.8):
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    links, root = [0] * len(texts), list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and len(a & b) >= similarity * len(a | b):
                links[i], links[j] = links[i] + 1, links[j] + 1
                x, y = sorted((top(i), top(j)))
                root[y] = x
    return [(top(i), links[i]) for i in range(len(texts))]


def made_up_texts():
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(3_000)}"
    texts = [None, "", " \n ", "one two", "one  two", "two one"]
    for size in (20, 60, 200):
        for _ in range(4):
            base = [word() for _ in range(size)]
            texts.append(" ".join(base))
            for edits in (0, 1, 1, 2, 4, 8):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(size)] = word()
                texts.append("\n".join(copy))
    shared = " ".join(word() for _ in range(12))  # one passage in many otherwise different texts
    return texts + [shared + " " + " ".join(word() for _ in range(80)) for _ in range(60)]


@pytest.mark.parametrize("block_texts", [1_500, 4])
def test_classes_and_links_match_brute_force(spark, block_texts):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, class_id string").repartition(5)
    got = {r.doc_id: (r.class_id, r.links) for r in link_documents(docs, block_texts=block_texts).collect()}
    assert [got[i] for i in range(len(texts))] == plain_links(texts)


def test_one_of_each_keeps_columns_and_first_ids(spark):
    text = " ".join(f"t{i}" for i in range(50))
    rows = [(4, text, 1), (2, text + " more", 2), (2, text + " more", 2), (9, "other", 3), (None, text, 4), (11, None, 5), (12, "", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links int")
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [(2, text + " more", 2), (9, "other", 3), (11, None, 5), (12, "", 6)]
    assert one_of_each(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = np.random.default_rng(1)
    nodes = rng.permutation(400).astype(int).tolist()
    edges = list(zip(nodes[:200], nodes[1:200])) + [(nodes[300], x) for x in nodes[301:350]]
    df = spark.createDataFrame(edges, "a long, b long").repartition(16)
    got = {r.node: r.root for r in components(df).collect()}
    for group in (nodes[:200], nodes[300:350]):
        assert len({got.get(x, x) for x in group}) == 1
    assert components(df.limit(0)).count() == 0


def test_prefix_gets_shorter_for_more_recall():
    assert prefix_depth(0.8, 24, 0.9) > prefix_depth(0.8, 24, 0.9999)


def test_long_texts_at_exactly_the_threshold():
    words = [f"w{i}" for i in range(100_004)]
    block = pd.DataFrame({"text": [" ".join(words), " ".join(words[:80_004])], "part": [0, 0], "node": [1, 2], "rows": [1, 1]})
    assert verify(block, 0.8)["links"].tolist() == [1, 1]
    assert verify(block, 0.80001)["links"].tolist() == [0, 0]
