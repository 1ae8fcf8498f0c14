"""Finding licence notices with a trained paragraph classifier.

A multinomial logistic regression over single words and word pairs assigns a
paragraph to a licence family or to none. It is trained on reference notices set into
ordinary paragraphs of the documents at hand, and its L1 penalty leaves weights only on
telling words, so a notice is found inside a long paragraph too. Paragraphs below a
probability that is calibrated on held-out ordinary paragraphs count as ordinary. Above it, the
family stands only if the paragraph also repeats enough of one of its notices; licences in other
words, or of other families, are reported as ``unknown``.
Notices that run on over line breaks are found in windows of neighbouring lines.

Only DataFrame functions and Spark's own machine learning run here.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import stored

#: Short notices by which texts commonly state their licence. Each has words enough that another
#: licence's name in its place leaves too few word pairs to confirm it.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0",
               "you may not use this file except in compliance with the License",
               "This product includes software developed at The Apache Software Foundation"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Released under the BSD License", "Use of this source code is governed by a BSD-style license"],
    "cc": ["Licensed under CC BY 4.0", "Licensed under CC BY-SA 4.0", "Licensed under CC BY-NC 4.0",
           "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "epl": ["made available under the terms of the Eclipse Public License 2.0", "Licensed under the Eclipse Public License"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License",
            "GNU Lesser General Public License"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            "Licensed under the ISC License"],
    "mit": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
            "Licensed under the Mozilla Public License"],
    "unlicense": ["This is free and unencumbered software released into the public domain",
                  "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software"],
    "zlib": ["The origin of this software must not be misrepresented", "Released under the zlib License"],
}


@dataclass(frozen=True)
class LicenceModel:
    """``terms`` are words and word pairs of which every paragraph that reaches ``cutoff`` has at least one."""

    vocabulary: CountVectorizerModel
    classifier: LogisticRegressionModel
    terms: list[str]
    families: list[str]
    cutoff: float


def words_of(text: Column) -> Column:
    """Lower-case words; dots and hyphens inside a word stay."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.-]+|[.-]+(?=[^\p{L}\p{N}]|$)"), lambda w: w != "")


def pairs_in(words: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(words) - 2)),
                       lambda i: F.concat_ws(" ", F.get(words, i), F.get(words, i + 1)))


def grams_of(words: Column) -> Column:
    """Words and word pairs, by which the classifier judges."""
    return F.concat(words, pairs_in(words))


def term_pattern(terms: list[str]) -> str:
    """A pattern for lower-case text that every text with one of the words or word pairs matches."""
    held = [r"[^\p{L}\p{N}]+".join(map(re.escape, t.split(" "))) for t in sorted(terms)]
    return r"(?<![\p{L}\p{N}.-])(?:" + "|".join(held) + r")(?![\p{L}\p{N}])"


def closeness(words: Column, notices: DataFrame, families: list[str]) -> dict[str, Column]:
    """For each family, the largest share of one notice's word pairs that the paragraph repeats."""
    held: dict[str, list[list[str]]] = {f: [] for f in families}
    for r in notices.select("family", pairs_in(F.col("words")).alias("pairs")).collect():  # the constant table above
        held[r["family"]].append(r["pairs"])
    found = pairs_in(words)
    share = lambda pairs: F.size(F.array_intersect(found, F.array(*map(F.lit, pairs)))) / len(set(pairs))
    return {f: F.greatest(*[share(p) for p in ps], F.lit(0.0)) for f, ps in held.items()}


def paragraphs_of(docs: DataFrame, id_col: str, text_col: str, pattern: str) -> DataFrame:
    """One row per line that matches ``pattern``; ``paragraph`` counts all lines from 0."""
    text = F.col(f"`{text_col}`")
    lines = docs.where(text.rlike(pattern)).select(F.col(f"`{id_col}`").alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("paragraph", "line"))
    return lines.where(F.col("line").rlike(pattern)).select("doc_id", "paragraph", words_of(F.col("line")).alias("words"))


def lines_and_windows(docs: DataFrame, id_col: str, text_col: str, pattern: str, telling: str, reach: int) -> DataFrame:
    """Each line that matches ``pattern`` or ``telling`` in lower case. Those that match ``telling`` come
    once more, as a window with the ``reach`` words before and after the line.

    ``row`` numbers the rows of ``docs``. ``words`` are those of the line or window; ``lines``, null for a
    line alone, has the line of each word, ``pairs`` the word pairs and ``inner`` those of the line alone. A line without words parts windows: ``reach`` empty
    words stand for it, as for the middle of a long line.
    """
    text, lines = F.col(f"`{text_col}`"), F.col("lines")
    either = f"{pattern}|{telling}"
    cut = docs.where(F.lower(text).rlike(either)).select(F.col(f"`{id_col}`").alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.split(text, "\n").alias("lines"))
    near = F.transform(lines, lambda line, i: F.when(F.lower(line).rlike(either), F.struct(
        i.alias("paragraph"), line.alias("line"), F.slice(lines, F.greatest(F.lit(1), i - reach + 1), F.least(i, F.lit(reach))).alias("before"),
        F.slice(lines, i + 2, F.lit(reach)).alias("after"))))
    hits = cut.select("doc_id", "row", F.explode(F.filter(near, lambda x: x.isNotNull())).alias("at")).select("doc_id", "row", "at.*")
    gap = F.array_repeat(F.lit(""), reach)

    def placed(some: Column, first: Column) -> Column:
        return F.flatten(F.transform(some, lambda line, k: F.transform(
            F.when(F.size(words_of(line)) == 0, gap).otherwise(words_of(line)), lambda w: F.struct(w.alias("word"), (first + k).alias("line")))))

    def last(words: Column) -> Column:
        return F.slice(words, F.greatest(F.lit(1), F.size(words) - reach + 1), F.lit(reach))

    at = F.col("paragraph")
    own = placed(F.array("line"), at)
    ends = F.when(F.size(own) <= 2 * reach, own).otherwise(F.concat(
        F.slice(own, 1, reach), F.transform(gap, lambda w: F.struct(w.alias("word"), at.alias("line"))), last(own)))
    window = F.concat(last(placed(F.col("before"), at - F.size("before"))), ends, F.slice(placed(F.col("after"), at + 1), 1, reach))
    both = hits.select("doc_id", "row", "paragraph", words_of(F.col("line")).alias("alone"), F.when(F.lower("line").rlike(telling), window).alias("window"))
    parts = F.array(
        F.struct(F.col("alone").alias("words"), F.lit(None).cast("array<int>").alias("lines"), pairs_in(F.col("alone")).alias("pairs"), F.lit(None).cast("array<string>").alias("inner")),
        F.struct(F.col("window.word").alias("words"), F.col("window.line").alias("lines"), pairs_in(F.col("window.word")).alias("pairs"), pairs_in(F.col("alone")).alias("inner")))
    return both.select("doc_id", "row", "paragraph", F.explode(F.filter(parts, lambda p: p["words"].isNotNull())).alias("part")).select(
        "doc_id", "row", "paragraph", "part.*")


def notice_pairs(notices: DataFrame) -> list[tuple[str, list[str]]]:
    """Family and distinct word pairs of each notice."""
    return [(r["family"], sorted({" ".join(p) for p in zip(r["words"], r["words"][1:])})) for r in notices.collect()]  # a constant table


def runs_on(known: list[tuple[str, list[str]]], min_closeness: float) -> Column:
    """Whether a window is close enough to a notice, and closer than its line alone."""
    shared = lambda held, pairs: F.size(F.array_intersect(F.col(held), F.array(*map(F.lit, pairs))))
    return reduce(Column.__or__, [(shared("pairs", ps) >= min_closeness * len(ps)) & (shared("pairs", ps) > shared("inner", ps)) for _, ps in known])


def nearest_stretch(known: list[tuple[str, list[str]]]) -> Column:
    """The stretch of a window that repeats most of one of the family's notices: ``share`` of its word pairs, ``first`` and ``last`` line.

    A stretch is a quarter longer than the notice, for the marks that some comments have at each line's start.
    """
    held = F.array(*[F.struct(F.lit(f).alias("family"), F.array(*map(F.lit, ps)).alias("pairs")) for f, ps in known])
    found, lines = F.col("pairs"), F.col("lines")

    def best(notice: Column) -> Column:
        pairs = notice["pairs"]
        long = F.ceil(F.size(pairs) * 1.25).cast("int")
        top = F.array_max(F.transform(F.sequence(F.lit(1), F.size(found)), lambda s: F.struct(
            (F.size(F.array_intersect(F.slice(found, s, long), pairs)) / F.size(pairs)).alias("share"), s.alias("start"))))
        # arrays of one element, so that each step is computed once
        places = F.transform(F.array(top), lambda t: F.struct(t["share"].alias("share"), F.filter(
            F.sequence(t["start"], F.least(F.size(found), t["start"] + long - 1)), lambda p: F.array_contains(pairs, F.get(found, p - 1))).alias("at")))
        return F.get(F.transform(places, lambda t: F.struct(
            t["share"].alias("share"), F.get(lines, F.array_min(t["at"]) - 1).alias("first"), F.get(lines, F.array_max(t["at"])).alias("last"))), F.lit(0))

    return F.array_max(F.transform(F.filter(held, lambda n: n["family"] == F.col("family")), best))


def reference_notices(docs: DataFrame) -> DataFrame:
    rows = [(f, n) for f, ns in NOTICES.items() for n in ns]
    return docs.sparkSession.createDataFrame(rows, "family string, line string").withColumn("words", words_of(F.col("line")))


def telling_words(notices: DataFrame, min_closeness: float) -> str:
    """A pattern of lower-case words such that a paragraph without any of them can't be close enough to any notice.

    The longest words of each notice, until fewer of its word pairs are left than
    ``min_closeness`` asks for.
    """
    chosen: set[str] = set()
    for r in notices.select("words").collect():  # the constant table above
        pairs = set(zip(r["words"], r["words"][1:]))
        for word in sorted(set(r["words"]), key=lambda w: (-len(w), w)):
            if sum(not chosen & {*p} for p in pairs) < min_closeness * len(pairs):
                break
            chosen.add(word)
    return "|".join(re.escape(w) for w in sorted(chosen))


def needed_terms(names: list[str], model: LogisticRegressionModel, cutoff: float, common: dict[str, int]) -> list[str]:
    """Terms without which no paragraph reaches ``cutoff``: those left out can't reach it even all together.

    Terms that are common in ordinary text and say little are left out first.
    """
    weights, start = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    gain, reached, needed = (weights[1:] - weights[0]).clip(min=0), start[1:] - start[0], []
    telling = gain.any(axis=0).nonzero()[0]
    for i in sorted(telling, key=lambda i: (-common.get(names[i], 0) / gain[:, i].max(), gain[:, i].max(), names[i])):
        more = reached + gain[:, i]
        if sum(map(math.exp, more)) < cutoff / (1 - cutoff):
            reached = more
        else:
            needed.append(names[i])
    return needed


def sampled(docs: DataFrame, id_col: str, text_col: str, n: int) -> DataFrame:
    """``n`` documents with text, or fewer if some repeat, chosen by a hash of id and text. Only hashes are sorted."""
    keyed = docs.where(F.length(F.col(f"`{text_col}`")) > 0).select(
        F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"), F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).alias("key"))
    least = keyed.select("key").orderBy("key").limit(n).distinct()
    return keyed.join(F.broadcast(least), "key").dropDuplicates(["key"])  # n numbers


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_docs: int = 400,
          false_alarms: float = 0.001) -> LicenceModel:
    """Fit on ordinary paragraphs of ``sample_docs`` documents, chosen by a hash of id and text,
    without those that repeat three or more word pairs of notices.

    Half of the paragraphs train the model; the other half sets the cutoff, above which
    at most the share ``false_alarms`` of ordinary paragraphs lie.
    """
    families = sorted(NOTICES)
    notices = reference_notices(docs)
    known = F.array(*[F.lit(" ".join(p)) for p in sorted({p for r in notices.collect() for p in zip(r["words"], r["words"][1:])})])
    plain = stored(paragraphs_of(sampled(docs, id_col, text_col, sample_docs), "doc_id", "text", r"\p{L}")
                   .where(F.size(F.array_intersect(pairs_in(F.col("words")), known)) < 3).select("words", F.xxhash64("words").alias("key")), "plain_paragraphs")
    fit, held = plain.where("pmod(key, 2) = 0"), plain.where("pmod(key, 2) = 1")
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double")
    alone = notices.select(label.alias("label"), "words")
    carriers = F.broadcast(notices.select(label.alias("label"), F.col("words").alias("notice")))
    # notices at the start of ordinary paragraphs; the notices are the constant table above
    inside = fit.where("pmod(key, 64) < 8").join(carriers, F.lit(True)).select("label", F.concat("notice", "words").alias("words"))
    rows = fit.select(F.lit(0.0).alias("label"), "words").unionByName(alone).unionByName(inside)
    rows = stored(rows.select("label", grams_of(F.col("words")).alias("grams")).repartition(2), "licence_training")
    vocabulary = CountVectorizer(inputCol="grams", outputCol="features", binary=True, minDF=3, vocabSize=1 << 16).fit(rows)
    model = LogisticRegression(family="multinomial", regParam=2e-4, elasticNetParam=1.0, maxIter=30, tol=1e-4).fit(vocabulary.transform(rows))
    best = 1 - vector_to_array("probability")[0]
    ordinary = vocabulary.transform(held.select(grams_of(F.col("words")).alias("grams")))
    high = model.transform(ordinary).select(F.percentile(best, 1 - false_alarms)).first()[0]
    cutoff = min(max(0.5, high or 0.0), 1 - 1e-9)
    often = rows.where("label = 0").select(F.explode("grams").alias("term")).groupBy("term").count()
    common = {r["term"]: r["count"] for r in often.where(F.col("count") >= 2).orderBy(F.col("count").desc(), "term").limit(1_000).collect()}
    return LicenceModel(vocabulary, model, needed_terms(vocabulary.vocabulary, model, cutoff, common), families, cutoff)


def find_licences(docs: DataFrame, model: LicenceModel, id_col: str = "doc_id", text_col: str = "text",
                  min_closeness: float = 0.6) -> DataFrame:
    """One row for each paragraph, that is line, that the model takes for a licence notice or a part of one.

    ``family`` is the most likely family, of equally likely ones the first by name, ``probability`` that of any
    family, and ``closeness`` the share of the family's nearest notice that the paragraph repeats.
    A notice wrapped over several lines gives a row for each of them, with the values of the whole.
    Below ``min_closeness`` the family is ``unknown``: a licence in other words, or of another family. Only
    paragraphs without any of the terms that a licence needs are left out before the model runs, as it would
    call them ordinary. Null and empty texts have no paragraphs; repeated rows give repeated findings.
    """
    notices = reference_notices(docs)
    reach = max(len(r["words"]) for r in notices.collect())  # a constant table
    near, known = closeness(F.col("words"), notices, model.families), notice_pairs(notices)
    candidates = lines_and_windows(docs, id_col, text_col, term_pattern(model.terms), telling_words(notices, min_closeness), reach)
    candidates = candidates.where(F.col("lines").isNull() | runs_on(known, min_closeness))
    scored = model.classifier.transform(model.vocabulary.transform(candidates.withColumn("grams", F.concat("words", "pairs"))))
    by_family = F.slice(vector_to_array("probability"), 2, len(model.families))
    likely = scored.select("doc_id", "row", "paragraph", "words", "lines", "pairs", by_family.alias("by_family"),
                           (1 - vector_to_array("probability")[0]).alias("probability"))
    likely = likely.where(F.col("probability") > model.cutoff).withColumn(
        "family", F.element_at(F.array(*map(F.lit, model.families)),
                               F.array_position("by_family", F.array_max("by_family")).cast("int")))
    share = F.coalesce(*[F.when(F.col("family") == f, c) for f, c in near.items()])
    alone = F.struct(share.alias("share"), F.col("paragraph").alias("first"), F.col("paragraph").alias("last"))
    # exploding one element keeps the stretch from being computed again for each of its fields
    placed = likely.select("doc_id", "row", "paragraph", "lines", "probability", "family", F.explode(F.array(
        F.when(F.col("lines").isNull(), alone).otherwise(nearest_stretch(known)))).alias("at"))
    placed = placed.where(F.col("lines").isNull() | ((F.col("at.share") >= min_closeness) & (F.col("at.first") < F.col("at.last"))))
    found = placed.select("doc_id", "row", F.explode(F.sequence("at.first", "at.last")).alias("paragraph"),
                          F.struct(F.col("at.share").alias("closeness"), "probability", "family").alias("found"))
    # a line can be found alone and in the windows of several lines
    return found.groupBy("row", "doc_id", "paragraph").agg(F.max("found").alias("found")).select(
        "doc_id", "paragraph", F.when(F.col("found.closeness") >= min_closeness, F.col("found.family")).otherwise("unknown").alias("family"),
        "found.probability", "found.closeness")
