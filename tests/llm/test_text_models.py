"""Learned text operators: accuracy on held-out, made-up texts, and odd rows.

Credentials, abuse and licence notices here are invented for the tests.
"""

import random
import re
import time

import pandas as pd
from pyspark.sql import functions as F

from shoplens.llm import credentials, licences, toxicity
from shoplens.llm.page_text import extract_text, merged, page_text, page_wrapper

WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re", "sol") for b in ("lan", "dor", "vek", "nis", "pra", "gum", "tel")]


def sentence(rng, n=40):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(0)
    abuse = ["fool", "rotten", "vermin", "dimwit"]
    rows, labels = [], []
    for i in range(800):
        toxic = i % 5 == 0
        words = sentence(rng).split()
        for _ in range(rng.randint(2, 8) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(abuse) + rng.choice(["", "s", "ish"]))
        rows.append((i, " ".join(words), "mine"))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows + [(900, None, "mine"), (901, "", "mine")], "doc_id long, text string, severity string")
    known = spark.createDataFrame([x for x in labels if x[0] < 400] + [(401, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train_severity(docs, known)
    assert list(model.thresholds) == sorted(model.thresholds)
    scored = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(scored) == 802 and not scored[900].is_toxic and not scored[901].is_toxic
    held = [(scored[i].is_toxic, t == 1) for i, t in labels if i >= 400]
    assert sum(a == b for a, b in held) >= 0.98 * len(held)
    many, few = "fool rotten vermin dimwit fools foolish dimwits rottenish", "baladn fool"
    s = toxicity.severity(model, pd.Series([sentence(rng) + " " + many, sentence(rng) + " " + few]))["severity"]
    assert s[0] > s[1]
    empty = toxicity.train_severity(docs, known.limit(0))
    assert not any(r.is_toxic for r in toxicity.score_toxicity(docs, empty).collect())


def plain_credentials(text):
    pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    found = [(m.start(), 0, m.end()) for m in re.finditer(pattern, lower) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_base_credentials_match_plain_patterns():
    rng = random.Random(0)
    parts = ["token", "=", ":", " ", "'", '"', "a", "f0", "AKIA", "Z9", "SECRET", "é", "ſ", "\n", "0123456789abcdef", "api_key", "apikey", ".", "-"]
    for _ in range(5_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 30)))
        assert [(a, k, b) for a, k, b, _ in credentials.base_findings(text)] == plain_credentials(text), text


def test_learned_formats_find_credentials_without_a_name(spark):
    rng = random.Random(1)
    code = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(20))
    rows = [(i, f"{sentence(rng)} password={code()} {sentence(rng)}") for i in range(150)]
    bare = code()
    rows += [(200, f"é{sentence(rng)} {bare} end"), (201, "release-notes-2024-final-version see " + sentence(rng)), (202, None), (203, f"{sentence(rng)} db_pass={bare}; password=12345678")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in credentials.find_credentials(docs, credentials.learn_formats(docs)).collect()}
    assert [rows[150][1][f.start:f.end] for f in found[200].findings] == [bare]
    assert [rows[-1][1][f.start:f.end] for f in found[203].findings if not f.base] == [bare]
    assert found[201].findings == [] and found[202].findings == []
    assert all([f.kind for f in found[i].findings] == ["assign"] for i in range(150))
    assert credentials.learn_formats(docs.limit(0)) == {}


def test_licence_notices_are_found_in_long_paragraphs(spark):
    rng = random.Random(2)
    notice = {3: ("mit", "Released under the MIT License."), 50: ("gpl", "This work is licensed under the GNU General Public License, version 3."),
              90: ("apache", "Licensed under the Apache License, Version 2.0. " + sentence(rng, 80))}
    rows = [(i, "\n".join([sentence(rng), notice.get(i, ("", sentence(rng)))[1], sentence(rng)])) for i in range(120)]
    docs = spark.createDataFrame(rows + [(200, None), (201, ""), (202, "a general source of subject matter")], "doc_id long, text string")
    found = licences.find_licences(docs, licences.train(docs)).collect()
    assert {r.doc_id: (r.family, r.paragraph) for r in found} == {i: (f, 1) for i, (f, _) in notice.items()}


def test_licences_in_other_words_are_unknown(spark):
    rng = random.Random(6)
    other = {3: "Licensed under the Frog License", 50: "Released under the Artistic License", 90: "Licensed by nobody under the sun, but under the Frog License"}
    rows = [(i, "\n".join([sentence(rng), other.get(i, sentence(rng)), sentence(rng)])) for i in range(120)]
    docs = spark.createDataFrame(rows + [(200, "Released under the zlib License"), (201, None)], "doc_id long, text string")
    model = licences.train(docs.where(~F.col("doc_id").isin(list(other))))  # held out, or they would teach what is ordinary
    found = sorted((r.doc_id, r.paragraph, r.family) for r in licences.find_licences(docs, model).collect())
    assert found == [(3, 1, "unknown"), (50, 1, "unknown"), (90, 1, "unknown"), (200, 0, "zlib")]
    # leaving out paragraphs without a term loses none that the model would report
    every = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line")).withColumn("grams", licences.grams_of(licences.words_of(F.col("line"))))
    scored = model.classifier.transform(model.vocabulary.transform(every)).collect()
    assert sorted((r.doc_id, r.paragraph) for r in scored if 1 - r.probability[0] > model.cutoff) == [f[:2] for f in found]
    assert licences.find_licences(docs.limit(0), model).count() == 0


def test_licence_notices_are_found_over_line_breaks(spark):
    rng = random.Random(3)
    header = ["# This program is free software: you can redistribute it and/or modify", "# it under the terms of the GNU General Public License as published", "# by others."]
    narrow = ["Licensed", "under the", "Apache License,", "Version 2.0"]
    parted = ["you can redistribute it and/or modify", "", "it under the terms of the GNU General Public License"]
    notice = {3: header, 50: narrow, 70: parted}
    rows = [(i, "\n".join([sentence(rng), *notice.get(i, [sentence(rng)]), sentence(rng)])) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = licences.find_licences(docs, licences.train(docs)).where("family != 'unknown'").collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [(3, 1, "gpl"), (3, 2, "gpl"), *[(50, i, "apache") for i in range(1, 5)]]
    assert all(r.closeness == 1 for r in found)


PAGE = """<!DOCTYPE html><html><head><title>no</title><style>p{{}}</style><script>var a="</p>";</script></head><body class="has-sidebar">
<nav><ul><li>Menu</ul></nav><div id="top">Site name</div><div class="{0}"><h2>Title {1}</h2><p>Body {1} &lt;x&gt; &amp
 one<br>two<!-- no --><p>three {2}<div class="comments"><p>nice!</div><form>Name</form></div><div>Imprint</div><footer>end</footer></body>"""


def host_texts(spark, hosts):
    """The texts of each host's pages, in the order of the pages."""
    rows = [(f"{h}:{i:03d}", f"https://{h}.example/{i}", page) for h, pages in hosts.items() for i, page in enumerate(pages)]
    got = {r.id: r.text for r in extract_text(spark.createDataFrame(rows, "id string, url string, html string")).collect()}
    return {h: [got[f"{h}:{i:03d}"] for i in range(len(pages))] for h, pages in hosts.items()}


def test_wrappers_leave_out_the_template_and_keep_the_article(spark):
    body = ["fir spruce larch " * 3 + str(i) for i in range(5)]
    drug = """<article><h1>Drug {0}</h1><p>Use <span class="share">a share</span> of {0}.</p><section id="side-effects"><p>Itch {0}</p></section>
<h2 id="related-work">Work {0}</h2>{1}<div class="related-posts"><p>See {0}</p></div></article>"""
    drugs = [drug.format(i, '<div class="promo">Only here</div>' if i == 1 else "") for i in range(4)]
    drugs = [p if i == 1 else p.replace(' class="share"', "") for i, p in enumerate(drugs)]
    tree = "<article><h1>Tree {0}</h1>{1}<p>Written by our gardeners.</p></article><p>Imprint</p>"
    trees = [tree.format(i, "".join(f"<p>{b} {n}</p>" for n in range(i + 1))) for i, b in enumerate(body)]
    recipe = "<article><header><h1>Soup {0}</h1></header><h2>Ingredients</h2><ul>{1}</ul><h2>Method</h2><p>Boil {0} for {0} minutes.</p>{2}</article>"
    recipes = [recipe.format(i, "".join(f"<li>leek {i}{n}</li>" for n in range(i % 4 + 1)), "<p>Tested in our kitchen.</p>" if i != 7 else "") for i in range(51)]
    hosts = {
        "drugs": drugs, "trees": trees, "copies": [trees[1]] * 4, "recipes": recipes,
        "plain": [f"<div class='text'><p>{b}</p>{'<h2>Only here</h2>' if i == 2 else ''}<pre>{b}</pre></div><div>Imprint</div>" for i, b in enumerate(body)],
        "teasers": [f"<article>Tip {i}</article><div class='text'><p>{b}</p></div><div>Imprint</div>" for i, b in enumerate(body)]}
    got = host_texts(spark, hosts)
    assert got["drugs"][1] == "Drug 1\nUse a share of 1.\nItch 1\nWork 1\nOnly here"
    assert page_text(drugs[1], None) == got["drugs"][1] + "\nSee 1"
    assert got["trees"][1] == f"Tree 1\n{body[1]} 0\n{body[1]} 1"
    assert got["copies"][0].endswith("Written by our gardeners.")
    assert got["plain"][2] == f"{body[2]}\nOnly here\n{body[2]}"
    assert got["teasers"][3] == f"Tip 3\n{body[3]}"
    for i, text in enumerate(got["recipes"]):  # shared headings stay, the closing line goes though one page lacks it
        leeks = "\n".join(f"leek {i}{n}" for n in range(i % 4 + 1))
        assert text == f"Soup {i}\nIngredients\n{leeks}\nMethod\nBoil {i} for {i} minutes."

    shuffled = {h: random.Random(4).sample(range(len(pages)), len(pages)) for h, pages in hosts.items()}
    again = host_texts(spark, {h: [hosts[h][i] for i in order] for h, order in shuffled.items()})
    assert all(again[h] == [got[h][i] for i in order] for h, order in shuffled.items())


def test_very_long_pages_are_aligned_quickly():
    rng = random.Random(5)
    pages = [[rng.choice(["article/p", "article/h2", "article/ul/li", "article/pre"]) for _ in range(20_000)] for _ in range(3)]
    start = time.monotonic()
    wrapper = merged(page_wrapper(p, range(1, len(p) + 1), [50] * len(p), set()) for p in pages)
    assert time.monotonic() - start < 20
    assert sum(item[4] for item in wrapper) == 3 * 20_000 * 50


def test_extract_text_by_host(spark):
    rows = [(i, f"https://www.shop.example/{i}", PAGE.format("content", i, "word " * i), 1) for i in range(6)]
    rows += [(10, None, "<article><h1>A&nbsp;b</h1>c<b>d</b> e</article>later", 1), (11, "x", None, 1), (12, "http://a.example", "", 1)]
    got = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()}
    assert got[2].text == "Title 2\nBody 2 <x> & one two\nthree word word"
    assert got[10].text == "A b\ncd e" and got[10].n_chars == 8
    assert got[11].text == "" and got[12].text == "" and got[12].n_chars == 0
