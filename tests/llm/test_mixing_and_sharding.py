"""Mixing and sharding: quotas, places and repeatability, on made-up texts."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplens.llm.mixing import mix_plan, mixed_documents, source_targets
from shoplens.llm.queries import source_mix
from shoplens.llm.sharding import fisher_yates, shard_documents


def plain_targets(sizes, weights, share, cap):
    """Hand out by weight; take back what is above the cap and hand it out again."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > cap * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        for s in full:
            target[s] = cap * sizes[s]
            left -= target[s]
        free -= full
    return target


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 5, "ä": 900, "B": 0, None: 40}, {"x": 10}, {"x": 0, "y": 0}, {"a": 7, "b": 7, "c": 7}])
def test_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(rows, (3, 1, 2), 1.5, 2.0).collect()}
    assert got == pytest.approx(plain_targets(sizes, (3, 1, 2), 1.5, 2.0))


def mixed_rows():
    rows = [(i, " ".join(f"w{i}" for _ in range(1 + i * 7 % 50)), f"s{i % 4}" if i % 9 else None, "own") for i in range(300)]
    return rows + [(300, None, "s1", "own"), (301, "", "s2", "own"), (5, rows[5][1], rows[5][2], "own")]


def test_mix_meets_each_target(spark):
    docs = spark.createDataFrame(mixed_rows(), "doc_id long, text string, source string, target string")
    plan = mix_plan(docs, blocks=8, shards=5)
    rows = plan.collect()
    assert len(rows) == len(mixed_rows())
    taken, target = defaultdict(int), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size and r.size == len((r.text or "").split())
    assert all(abs(taken[s] - t) <= 1.5 for s, t in target.items())
    again = mix_plan(docs.repartition(7), blocks=8, shards=5).collect()
    key = lambda r: (r.doc_id, r.text or "", r.taken, str(r.copies))
    assert sorted(map(key, rows)) == sorted(map(key, again))

    mixed = Counter((r.doc_id, r.text) for r in mixed_documents(plan, ["doc_id", "text"]).collect())
    assert mixed == Counter((r.doc_id, r.text) for r in rows for c in r.copies if 2 * c.words >= r.size)
    size = {r.doc_id: r.size for r in rows}
    for s in target:  # whole documents come as near to the target as one document allows
        got = sum(n * size[i] for (i, _), n in mixed.items() if next(r.source for r in rows if r.doc_id == i) == s)
        assert abs(got - target[s]) <= max(size.values())


def test_shards_are_gapless_and_grow_by_taking(spark):
    rows = [(i, "x" * (i % 40) if i % 11 else None, i) for i in range(500)] + [(3, "again", 0), (3, "again", 0), (None, "null", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    result = shard_documents(docs, 6, bucket_bytes=500).collect()
    assert sorted(((r.row.doc_id or -1, r.row.text or "") for r in result)) == sorted((i or -1, t or "") for i, t, _ in rows)
    places = defaultdict(list)
    for r in result:
        places[r.shard].append(r.slot)
        assert r.size == len(r.row.text or "") + 8
    assert all(sorted(p) == list(range(len(p))) for p in places.values()) and len(places) == 6
    again = shard_documents(docs.repartition(5), 6, bucket_bytes=500).collect()
    spot = lambda r: (r.shard, r.slot, r.row.doc_id, r.row.text)
    assert {spot(r) for r in result} == {spot(r) for r in again}
    grown = {r.row.doc_id: r.shard for r in shard_documents(docs, 7).collect()}
    assert all(grown[r.row.doc_id] in (r.shard, 6) for r in result)
    assert shard_documents(docs.limit(0)).count() == 0


def test_fisher_yates_is_uniform():
    rng = np.random.default_rng(0)
    seen = Counter(tuple(fisher_yates(3, rng)) for _ in range(6_000))
    assert len(seen) == 6 and max(seen.values()) < 1_150


def test_source_mix_lists_what_the_mix_holds(spark, tmp_path):
    spark.createDataFrame(mixed_rows(), "doc_id long, text string, source string, other string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = source_mix(spark, str(tmp_path)).collect()
    assert len(rows) == len(mixed_rows())
    slots = defaultdict(list)
    for r in rows:
        assert r.taken == r.size * len(r.copies) <= 2 * r.size  # whole documents
        for shard, words, slot in r.copies:
            assert words == r.size
            slots[shard].append(slot)
    assert len(slots) > 1 and all(sorted(s) == list(range(len(s))) for s in slots.values())
