"""Finding credentials in texts by patterns and by automata learned from what the patterns find.

Three patterns give the base findings: assignments to names like ``password``, access
keys, and long hexadecimal numbers. Their values are labelled examples of credentials.
For each kind a probabilistic automaton is inferred: the examples' prefix tree, whose
states are merged while their next characters don't differ significantly. The automata
then score every other long string that mixes letters and digits, and if it is no credential
as a whole, its parts between equals signs, as in ``db_pass=...``. It is reported if its
mean log-likelihood is as high as that of nearly all examples of some kind.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LONG = re.compile(r"[A-Za-z0-9+/_=.-]{16,}")
PART = re.compile(r"[^=]{16,}")
MIXED = re.compile(r"(?=.*[0-9].*[0-9])(?=.*[A-Za-z].*[A-Za-z])")
FLOOR = math.log(1e-4)


def base_findings(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of the base patterns' matches, in the order of place and kind."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for run in LONG.finditer(text):  # both patterns below match only inside such runs
        for kind, pattern in ((1, ACCESS), (2, HEX)):
            found += [(m.start(), kind, m.end(), m[0]) for m in pattern.finditer(text, *run.span())]
    return sorted(found)


@dataclass(frozen=True)
class Automaton:
    """States with log-probabilities of the next character ("" ends the string), and the least mean score to accept."""

    states: list[dict[str, tuple[float, int]]]
    cutoff: float

    def score(self, value: str) -> float:
        """Mean log-likelihood for each character and the end."""
        state, total = 0, 0.0
        for char in [*value, ""]:
            weight, state = self.states[state].get(char, (FLOOR, state))
            total += weight
        return total / (len(value) + 1)


class StateMerger:
    """A prefix tree of examples, turned into a small automaton by merging states."""

    def __init__(self, values: list[str]):
        self.next: list[dict[str, int]] = [{}]
        self.count: list[dict[str, int]] = [{}]  # by next character, "" for strings that end here
        self.parent: list[tuple[int, str]] = [(0, "")]
        for value in values:
            at = 0
            for char in value:
                if char not in self.next[at]:
                    self.next[at][char] = len(self.next)
                    self.next.append({})
                    self.count.append({})
                    self.parent.append((at, char))
                self.count[at][char] = self.count[at].get(char, 0) + 1
                at = self.next[at][char]
            self.count[at][""] = self.count[at].get("", 0) + 1

    def alike(self, a: int, b: int, bound: float) -> bool:
        """Whether what follows both states could come from one state, by Hoeffding's bound at every step."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            x, y = self.count[a], self.count[b]
            n, m = sum(x.values()), sum(y.values())
            far = bound * (n ** -0.5 + m ** -0.5)
            if far < 1 and any(abs(x.get(c, 0) / n - y.get(c, 0) / m) > far for c in x.keys() | y.keys()):
                return False
            pairs += [(self.next[a][c], child) for c, child in self.next[b].items() if c in self.next[a]]
        return True

    def fold(self, into: int, state: int) -> None:
        """Merge ``state``, the root of a tree, into ``into``, and their equal branches with it."""
        before, char = self.parent[state]
        self.next[before][char] = into
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            for char, n in self.count[state].items():
                self.count[into][char] = self.count[into].get(char, 0) + n
            for char, child in self.next[state].items():
                if char in self.next[into]:
                    pairs.append((self.next[into][char], child))
                else:
                    self.next[into][char], self.parent[child] = child, (into, char)

    def run(self, significance: float) -> list[dict[str, tuple[float, int]]]:
        """Keep the root; then merge each next state into the latest kept one that is alike, or keep it too."""
        bound, kept = math.sqrt(0.5 * math.log(2 / significance)), [0]
        while True:
            border = [c for k in kept for c in self.next[k].values() if c not in kept]
            if not border:
                break
            state = max(border, key=lambda c: (sum(self.count[c].values()), -c))
            twin = next((k for k in reversed(kept) if self.alike(k, state, bound)), None)
            if twin is None:
                kept.append(state)
            else:
                self.fold(twin, state)
        number = {k: i for i, k in enumerate(kept)}
        return [{c: (math.log(n / sum(self.count[k].values())), number[self.next[k][c]] if c else i)
                 for c, n in self.count[k].items()} for i, k in enumerate(kept)]


def infer(values: list[str], significance: float = 0.05, accept: float = 0.98) -> Automaton | None:
    """The automaton of one kind, from two thirds of the examples; the rest sets the cutoff that ``accept`` of them reach."""
    held = values[::3]
    rest = [v for i, v in enumerate(values) if i % 3]
    if len(held) < 5:
        return None
    found = Automaton(StateMerger(rest).run(significance), 0.0)
    scores = sorted(found.score(v) for v in held)
    return Automaton(found.states, scores[int((1 - accept) * len(scores))])


def learn_formats(docs: DataFrame, text_col: str = "text", max_examples: int = 600, max_length: int = 200) -> dict[str, Automaton]:
    """Automata by kind from the base patterns' distinct values in all documents.

    At most ``max_examples`` values of each kind, chosen by hash, train its automaton;
    values over ``max_length`` characters don't. Kinds with few examples have none.
    """
    @F.pandas_udf("array<struct<kind:int,value:string>>")
    def values(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": k, "value": v} for _, k, _, v in base_findings(t or "") if len(v) <= max_length])

    found = docs.select(F.explode(values(F.col(f"`{text_col}`"))).alias("f")).select("f.*").distinct()
    first = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    chosen = found.withColumn("n", F.row_number().over(first)).where(F.col("n") <= max_examples).orderBy("kind", "n").collect()
    automata = {k: infer([r["value"] for r in chosen if r["kind"] == i]) for i, k in enumerate(KINDS)}
    return {k: a for k, a in automata.items() if a}


def by_format(candidates: list[tuple[int, str]], formats: dict[str, Automaton]) -> list[dict]:
    """Findings for those of the (start, value) pairs that are as likely as the examples of some kind."""
    found = []
    for start, raw in candidates:
        value = raw.strip("=.-/")
        if MIXED.match(value):
            likely = max(formats, key=lambda k: formats[k].score(value) - formats[k].cutoff)
            if formats[likely].score(value) >= formats[likely].cutoff:
                at = start + raw.index(value)
                found.append({"kind": f"like_{likely}", "start": at, "end": at + len(value), "base": False})
    return found


def all_findings(text: str, formats: dict[str, Automaton]) -> list[dict]:
    base = base_findings(text)
    found = [{"kind": KINDS[k], "start": a, "end": b, "base": True} for a, k, b, _ in base]
    for run in LONG.finditer(text) if formats else ():
        start, end = run.span()
        if not any(a < end and start < b for a, _, b, _ in base):
            parts = [(start + p.start(), p[0]) for p in PART.finditer(run[0])] if "=" in run[0].strip("=") else []
            found += by_format([(start, run[0])], formats) or by_format(parts, formats)
    return sorted(found, key=lambda f: f["start"])


def find_credentials(docs: DataFrame, formats: dict[str, Automaton], text_col: str = "text") -> DataFrame:
    """``docs`` with ``findings``: kind, start and end (characters, end exclusive) and whether a base pattern found it.

    They are in the order of start, base kinds in the order of ``KINDS``. Findings by format
    alone have the kinds ``like_assign``, ``like_access`` and ``like_hex`` and never overlap base
    ones. Null and empty texts have none. A column ``findings`` is replaced.
    """
    @F.pandas_udf("array<struct<kind:string,start:long,end:long,base:boolean>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: all_findings(t or "", formats))

    return docs.withColumn("findings", search(F.col(f"`{text_col}`")))
