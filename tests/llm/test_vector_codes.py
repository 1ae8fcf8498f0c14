"""Vector codes against a plain version of the same fit, on made-up vectors."""

import math
import random

import pytest

from shoplens.llm import vector_codes


def plain_codes(vectors, parts, entries, rounds):
    """(id, code, error) for each vector, by Lloyd's method in plain Python."""
    whole = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in vectors
                   if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(whole[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(v, p) for _, v in whole[:entries]] for p in range(parts)]

    def best(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            held = [[] for _ in book]
            for _, v in whole:
                held[best(cut(v, p), book)[1]].append(cut(v, p))
            books[p] = [[sum(c) // len(ms) for c in zip(*ms)] if ms else e for ms, e in zip(held, book)]
    found = [[best(cut(v, p), books[p]) for p in range(parts)] for _, v in whole]
    return [(i, "".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for (i, _), f in zip(whole, found)], books


def made_up_vectors(n, length):
    rng = random.Random(n)
    centres = [[rng.uniform(-1, 1) for _ in range(length)] for _ in range(7)]
    rows = [(i * 13 % 1009, [c + rng.gauss(0, 0.1) for c in rng.choice(centres)]) for i in range(n)]
    same = [(2000 + i, list(rows[0][1])) for i in range(n)]  # half of all rows are one vector
    odd = [(3000, None), (3001, [None] + [0.0] * (length - 1)), (3002, [math.nan] * length), (3003, [math.inf] + [0.0] * (length - 1))]
    return rows + same + [rows[1], rows[1]] + odd


@pytest.mark.parametrize("n,length,parts,entries", [(300, 16, 8, 16), (40, 6, 2, 5), (3, 8, 4, 16)])
def test_codes_match_a_plain_fit(spark, monkeypatch, n, length, parts, entries):
    rows = made_up_vectors(n, length)
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<double>, code string, row int").repartition(5)
    coded, books = vector_codes.compress_vectors(df, parts=parts, entries=entries)
    want, plain_books = plain_codes(rows, parts, entries, 6)
    assert sorted((r.id, r.code, r.error) for r in coded.collect()) == sorted(want)
    assert books.entries.tolist() == plain_books
    assert coded.select("row.*").columns == ["vec_id", "code", "row"]


def test_members_of_one_entry_spread_by_salt(spark):
    rows = made_up_vectors(200, 8)
    kept = vector_codes.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding", 4, 4096)
    few, many = (vector_codes.fit_codebooks(kept, 4, 6, 3, 4096, members_per_task=n).entries.tolist() for n in (10, 10_000))
    assert few == many


def test_vectors_that_cannot_be_coded(spark):
    rows = [(5, [0.5] * 8), (6, [0.5] * 7), (7, []), (8, [0.5] * 16), (9, [1e30] * 8), (4, [0.25] * 8)]
    coded, _ = vector_codes.compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted((r.id, r.code, r.error) for r in coded.collect()) == [(4, "00" * 8, 0), (5, "01" * 8, 0)]
    none, books = vector_codes.compress_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"))
    assert none.collect() == [] and books.entries.size == 0
