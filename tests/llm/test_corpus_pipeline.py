"""The five stages, one by one and together, on made-up documents with odd rows. The abuse is invented."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_layer():
    rng = random.Random(9)
    words = [a + b for a in ("ba", "ko", "mi", "tu", "re", "sol") for b in ("lan", "dor", "vek", "nis", "pra", "gum", "tel")]
    sentence = lambda n: " ".join(rng.choice(words) + rng.choice("abcdef") for _ in range(n))
    texts = [sentence(rng.randint(30, 90)) for _ in range(240)]
    passage = sentence(40)
    toxic = set(range(0, 240, 6))
    for i in toxic:
        texts[i] += " " + " ".join(rng.choice(["dimwit", "vermin", "fools"]) for _ in range(9))
    texts[1] = texts[2] = texts[3] + " more"  # near copies of text 3
    texts[5] = passage + " " + sentence(20)
    rows = [(i, t, "en", f"s{i % 3}" if i % 20 else None, len(t)) for i, t in enumerate(texts)]
    return rows + [(300, None, None, None, None), (301, "", "en", "s1", 0), (302, " \n", "en", "s1", 2), rows[7], rows[7]], toxic, passage


@pytest.fixture(scope="module")
def layer(spark, tmp_path_factory):
    root, (rows, toxic, passage) = str(tmp_path_factory.mktemp("corpus")), made_up_layer()
    for name, data, schema in (
            ("documents", rows, SCHEMA), ("labels", [(i, 1, int(i in toxic)) for i in range(0, 200)], "doc_id long, quality int, toxic int"),
            ("benchmark", [("b1", passage), ("b2", None)], "item_id string, text string")):
        spark.createDataFrame(data, schema).write.parquet(f"{root}/{name}.parquet")
    return root, rows, toxic


def ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_each_stage_does_its_work(spark, layer):
    root, rows, toxic = layer
    docs = spark.createDataFrame(rows, SCHEMA)
    everyone = ids(docs)
    assert everyone - ids(cp.drop_toxic(spark, docs, root)) == toxic
    once = cp.drop_near_copies(spark, docs, root)
    assert everyone - ids(once) == {2, 3} and once.where("doc_id = 7").count() == 1
    assert everyone - ids(cp.drop_contaminated(spark, docs, root)) == {5}
    for stage in (cp.drop_toxic, cp.drop_near_copies, cp.drop_contaminated, cp.mix_sources):
        assert stage(spark, docs, root).columns == docs.columns
    assert cp.shard(spark, docs, root).count() == len(rows)


def test_texts_reach_the_shards_whole(spark, layer):
    root, rows, toxic = layer
    out = cp.run(spark, root).collect()
    source = {r[0]: r for r in rows}
    assert out and all(tuple(r)[:5] == source[r.doc_id] for r in out)
    assert {r.doc_id for r in out}.isdisjoint(toxic | {2, 3, 5, 300, 301, 302})
    assert len({(r.shard, r.slot) for r in out}) == len(out)


@pytest.mark.parametrize("name,stage", cp.STAGES)
def test_empty_table(spark, layer, name, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), layer[0]).count() == 0
