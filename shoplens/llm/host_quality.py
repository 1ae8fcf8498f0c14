"""Text quality rules, with verdicts on whole hosts.

Each document is measured and judged by simple rules. The failures are then counted
by host. A host with few documents says little, so its failure rate is shrunk towards
the rate of all hosts by a beta prior fitted to the hosts themselves. Documents of a
host whose shrunk rate is too high are rejected with it.

Only DataFrame functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import stored

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _length_without(text: Column, characters: str) -> Column:
    return F.char_length(F.translate(text, characters, ""))


def text_measures(docs: DataFrame, text_col: str) -> DataFrame:
    """Add the ``MEASURES`` of each text. Null counts as empty; all measures are then 0.

    ``n_repeat_words`` counts words inside 5-word windows that the text has twice or
    more. Windows are compared by 64-bit hashes of their words: sorting the hashes
    brings equal windows together without comparing all pairs.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    hashes = F.transform(F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    out = (docs.withColumns({
        "word_chars": _length_without(text, " \t\n\x0b\x0c\r").cast("long"),
        "n_symbols": (F.char_length(text) - _length_without(text, SYMBOLS)).cast("long"),
        "_lines": lines, "_words": hashes}).drop(text_col))
    out = out.withColumns({
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_words": F.size("_words").cast("long"),
        "_windows": F.when(F.size("_words") >= 5, F.sort_array(F.transform(
            F.sequence(F.lit(0), F.size("_words") - 5),
            lambda i: F.struct(F.xxhash64(*[F.get("_words", i + k) for k in range(5)]).alias("hash"), i.alias("at")))))}).drop("_lines", "_words")
    twice = F.filter("_windows", lambda x, i: (x["hash"] == F.get("_windows", i - 1)["hash"]) | (x["hash"] == F.get("_windows", i + 1)["hash"]))
    out = out.withColumn("_starts", F.sort_array(F.transform(twice, lambda x: x["at"]))).drop("_windows")
    # a window covers 5 words, or those up to the next repeated window
    covered = F.transform("_starts", lambda x, i: F.least(F.lit(5), F.coalesce(F.get("_starts", i + 1) - x, F.lit(5))))
    return out.withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long")).drop("_starts")


def host_rates(judged: DataFrame, host_col: str, failed_col: str) -> DataFrame:
    """One row per host with its failure rate shrunk by an empirical beta prior.

    The prior has the mean and the spread of the hosts' own rates, after taking off the
    spread that chance alone gives. If nothing is left, all hosts get the common rate.
    """
    hosts = judged.groupBy(F.col(host_col).alias("host")).agg(
        F.count(F.lit(1)).alias("host_docs"), F.sum(F.col(failed_col).cast("long")).alias("host_failed"))
    rate = F.col("host_failed") / F.col("host_docs")
    mean, spread, chance = hosts.agg(F.sum("host_failed") / F.sum("host_docs"), F.var_pop(rate), F.avg(1 / F.col("host_docs"))).first() \
        if not hosts.isEmpty() else (0.0, 0.0, 0.0)
    noise = mean * (1 - mean)
    real = (spread - noise * chance) / (1 - chance) if chance < 1 else 0.0
    strength = noise / real - 1 if real > noise * 1e-6 else 1e6
    strength = max(strength, 1.0)
    return hosts.withColumn("host_rate", (F.col("host_failed") + mean * strength) / (F.col("host_docs") + strength))


def host_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                 min_words: int = 10, max_repeat_percent: int = 20, max_symbol_percent: int = 50,
                 max_dup_lines_percent: int = 50, max_host_rate: float = 0.5) -> DataFrame:
    """Measures and verdicts, one row per row of ``docs``.

    ``base_failed``: fewer than ``min_words`` words, or too many repeated ones.
    ``rules_failed`` counts all rules, also those on symbols and repeated lines, which
    count for the host only. ``kept`` is false if the document fails the base rules or
    its host's shrunk rate of failing documents is above ``max_host_rate``.

    A null host is a host of its own. Repeated rows are judged and counted each.
    """
    measured = text_measures(docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{host_col}`").cast("string").alias("host"),
                                         F.col(f"`{text_col}`").alias("text")), "text")
    rules = [F.col("n_words") < min_words, F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent,
             F.col("n_symbols") * 100 > F.col("word_chars") * max_symbol_percent,
             F.col("n_dup_lines") * 500 > F.col("n_words") * max_dup_lines_percent]
    judged = stored(measured.withColumn("base_failed", rules[0] | rules[1]).withColumn(
        "rules_failed", sum((r.cast("int") for r in rules[1:]), rules[0].cast("int"))), "text_quality")
    hosts = host_rates(judged.withColumn("failed", F.col("rules_failed") > 0), "host", "failed").withColumnRenamed("host", "of")
    return judged.join(hosts, F.col("host").eqNullSafe(F.col("of"))).select(
        "doc_id", "host", *MEASURES, "base_failed", "rules_failed", "host_docs", "host_rate",
        (~F.col("base_failed") & (F.col("host_rate") <= max_host_rate)).alias("kept"))
