"""Benchmark overlap against a plain search, on made-up texts."""

import random
import re

import numpy as np
import pytest

from shoplens.llm.benchmark_overlap import benchmark_hits
from shoplens.llm.fm_index import FMIndex, suffix_order

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_hits(text, items, window=13):
    doc, hit, found = words(text), set(), set()
    for item, body in items:
        ws = words(body)
        for i in range(max(1, len(ws) - window + 1) if ws else 0):
            phrase = ws[i:i + window]
            for p in range(len(doc) - len(phrase) + 1):
                if doc[p:p + len(phrase)] == phrase:
                    hit.update(range(p, p + len(phrase)))
                    if item is not None:
                        found.add(str(item))
    return len(doc), len(hit), sorted(found)


def test_suffix_order_and_search_match_plain_ones():
    rng = np.random.default_rng(3)
    for n, top in ((1, 1), (2, 1), (50, 2), (400, 3), (300, 40)):
        seq = rng.integers(0, top + 1, n)
        seq[n // 2:] = seq[:n - n // 2]
        want = sorted(range(n), key=lambda i: seq[i:].tolist())
        assert suffix_order(np.append(seq + 1, 0))[1:].tolist() == want
        index = FMIndex(seq, top)
        phrases = np.array([[-1, -1, 1], [-1, 1, 0], [1, 1, 1], [0, 1, 1], [top, 0, 1]])
        lo, hi = index.ranges(phrases)
        for row, a, b in zip(phrases, lo, hi):
            p = [x for x in row.tolist() if x >= 0]
            at = [i for i in range(n - len(p) + 1) if seq[i:i + len(p)].tolist() == p]
            assert sorted(index.locate(np.arange(a, max(a, b))).tolist()) == at


@pytest.mark.parametrize("block_words", [1_000_000, 15])
def test_hits_match_a_plain_search(spark, block_words):
    rng = random.Random(5)
    vocabulary = ["one", "Two", "three", "vier", "fünf", "6", "семь"]
    make = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    long_item = make(30)
    items = [(1, long_item), (2, "Alpha beta, gamma"), (10, long_item[:60]), (None, "delta DELTA"), (4, None), (5, "..."),
             (2, "Alpha beta, gamma")]
    texts = [long_item, f"x y {long_item} z", long_item.upper(), "alpha-beta gamma! alpha beta", None, "", " \n ", make(200),
             "delta delta delta", (long_item + " q ") * 3, "word " * 400 + "alpha beta gamma", "alpha beta gamma " + "w " * 57,
             "alpha beta gamma " + "w " * 58]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)] + [(0, texts[0], "kept")],
                                 "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_hits(docs, bench, block_words=block_words).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        n, hit, found = plain_hits(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, sorted(r["items"])) == (n, hit, found)
        assert r.contaminated == (hit > 0 and 20 * hit >= n)
        assert sum(s.end - s.start for s in r.spans) == hit


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in benchmark_hits(docs, none).collect()] == [0]
    assert benchmark_hits(docs.limit(0), none).count() == 0
