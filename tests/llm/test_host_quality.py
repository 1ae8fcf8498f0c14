"""Text measures against plain Python, and host verdicts, on made-up texts."""

import random
import re
from collections import Counter

from shoplens.llm.host_quality import host_quality

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain(text):
    text = text or ""
    ws = WORD.findall(text)
    grams = [tuple(ws[i:i + 5]) for i in range(len(ws) - 4)]
    often = Counter(grams)
    inside = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(ws), sum(map(len, ws)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside))


def test_measures_match_plain_python(spark):
    rng = random.Random(1)
    texts = [None, "", " \t\n", "a", "a b c d e", "a b c d e a b c d e", "a a a a a a", " x\ny\nx\n\n \n\n", "#*$ %&|<> é ü 😀",
             "a\x0bb\x0cc\rd e\x85f"] + [" \n".join(rng.choice("ab") for _ in range(n)) for n in (4, 9, 30, 120)]
    docs = spark.createDataFrame([(i, t, "h", 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, n_words int")
    got = {r.doc_id: r for r in host_quality(docs).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        n, chars, symbols, lines, repeated = want = plain(t)
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == want, (i, t)
        assert got[i].base_failed == (n < 10 or 100 * repeated > 20 * n)


def test_hosts_with_many_failures_are_rejected(spark):
    good = " ".join(f"w{i}" for i in range(40))
    rows = [(i, good if i % 10 else "too short", "good") for i in range(100)]
    rows += [(100 + i, "spam" if i % 10 else good, "bad") for i in range(100)]
    rows += [(200, good, None), (201, "short", "tiny"), (202, good, "tiny")]
    got = {r.doc_id: r for r in host_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(got) == len(rows)
    assert got[1].kept and not got[0].kept and not got[110].kept and not got[110].base_failed
    assert got[200].kept and got[202].kept and not got[201].kept
    assert 0.1 < got[202].host_rate < 0.9


def test_no_documents(spark):
    assert host_quality(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
