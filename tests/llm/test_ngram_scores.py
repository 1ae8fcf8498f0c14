"""Language-model scores: exact word counts against a plain version, and held-out accuracy, on made-up texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from shoplens.llm import ngram_scores as ns
from shoplens.llm.queries import held_out_of, language_model_scores


def made_up_texts(n=400):
    """Sentences in which each word leads to a few others, and some odd texts."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(150)]
    after = {w: rng.sample(words, 4) for w in words}
    texts = []
    for _ in range(n):
        text = [rng.choice(words)]
        for _ in range(rng.randrange(60)):
            text.append(rng.choice(after[text[-1]]))
        texts.append(rng.choice([" ", "\n", "  "]).join(text))
    return texts + [None, "", " \t", "ÄB äb AB ab once", "x" * 3000, texts[0], texts[0].upper()]


def plain_tokens(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w] + [None]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1.5) for i, t in enumerate(made_up_texts())], "doc_id long, text string, score double").repartition(6)


@pytest.mark.parametrize("most_frequent", [0, 40, 10_000])
def test_word_scores_are_exact(docs, most_frequent):
    texts = made_up_texts()
    counts = Counter(w for t in texts[::2] for w in plain_tokens(t))
    model = ns.learn(docs.where("doc_id % 2 = 0"))
    assert (model.tokens, model.vocabulary) == (counts.total(), len(counts))
    below = math.log10(counts.total() + 0.5 * (len(counts) + 1))
    got = {r.row.doc_id: r for r in ns.add_word_scores(docs, model, most_frequent=most_frequent).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = plain_tokens(text)
        assert got[i].n_known == sum(counts[w] > 0 for w in words)
        assert got[i].word_score == pytest.approx(sum(math.log10(counts[w] + 0.5) - below for w in words))


def test_filter_keeps_every_count_within_its_level(spark):
    rng = np.random.default_rng(0)
    grams, counts = rng.integers(0, 1 << 63, 20_000).astype(np.uint64), rng.geometric(0.3, 20_000) ** 3
    row = lambda g, c: (2, 0, g.tobytes(), c.astype(np.uint32).tobytes())
    one = spark.createDataFrame([row(grams, counts), row(grams[:5_000], counts[:5_000])], ns.COUNTED).toArrow()
    made = ns.make_part(one)
    counts[:5_000] *= 2  # the first ones come in two halves
    held = ns.Filter(bits := np.frombuffer(made["bits"][0].as_py(), np.uint64), np.zeros((2, 1), np.uint64), np.array([[0], [len(bits)]], np.uint64))
    found = held.levels(grams, 2)
    assert (found >= ns.levels_of(counts)).all() and (found == ns.levels_of(counts)).mean() > 0.94
    assert (held.levels(rng.integers(0, 1 << 63, 20_000).astype(np.uint64), 2) > 0).mean() < 0.05


def test_pairs_predict_held_out_texts_better_than_words(spark, docs):
    model = ns.learn(docs.where("doc_id % 2 = 0"))
    scored = {r.row.doc_id: r for r in ns.score_texts(docs, model).collect()}
    words = {r.row.doc_id: r.word_score for r in ns.add_word_scores(docs, model).collect()}
    held_out = range(1, 400, 2)
    assert sum(scored[i].score for i in held_out) > 0.6 * sum(words[i] for i in held_out)
    assert all(r.score <= 0 and r.n_tokens == len(plain_tokens(r.row.text)) for r in scored.values())
    in_turns = {r.row.doc_id: r.score for r in ns.score_texts(docs, model, most_bytes=1).collect()}
    assert in_turns == pytest.approx({i: r.score for i, r in scored.items()})


def test_probabilities_of_all_next_words_add_up_to_one():
    words, pairs = [6, 4, 5, 3], [3, 2, 2, 1]  # levels of the four possible words, and of each after a word of level 4
    assert ns.count_at(np.array(pairs)).sum() == ns.count_at(np.array([4]))[0]
    assert ns.count_at(np.array([40], np.uint8))[0] > 2 ** 39  # levels are stored as bytes
    levels = np.array([x for w, p in zip(words, pairs) for x in ([4, 0], [w, p])])
    logs = ns.log_probabilities(levels, np.arange(0, 8, 2), int(ns.count_at(np.array(words)).sum()), 3, 10.0, 5.0)
    assert (10 ** logs[1::2]).sum() == pytest.approx(1)


def test_nothing_to_learn_from(spark, docs):
    model = ns.learn(docs.limit(0))
    assert {r.score for r in ns.score_texts(docs, model).collect()} == {0.0}
    assert ns.add_word_scores(docs, model).where("n_known > 0 or abs(word_score) > 1e-9").count() == 0
    assert ns.score_texts(docs.limit(0), ns.learn(docs)).count() == 0


def test_every_document_is_scored(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = language_model_scores(spark, str(tmp_path)).collect()
    assert len(rows) == docs.count()
    held = {r.doc_id for r in docs.where(held_out_of("doc_id")).collect()}
    assert {r.doc_id for r in rows if r.held_out} == held
    texts = made_up_texts()
    assert {r.train_tokens for r in rows} == {sum(len(plain_tokens(t)) for i, t in enumerate(texts) if i not in held)}
