"""Finding benchmark passages in documents with an FM-index per shard of texts.

Words are runs of digits, letters and characters beyond ASCII, with A-Z in lower
case. A phrase is 13 consecutive words of a benchmark item; an item of fewer words
is one phrase. Every document word inside an occurrence of a phrase is hit.

Each Arrow batch of documents is one shard. Words that no benchmark item has can't
be part of an occurrence, so the index keeps only the stretches between them that are
long enough for the shortest phrase. This loses nothing and keeps the index small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.fm_index import FMIndex

_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
RESULT = "n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>"


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_BYTES).split() if text else []


@dataclass(frozen=True)
class Phrases:
    """A block of distinct phrases as rows of word numbers, and the items that have each one."""

    vocabulary: dict[bytes, int]
    rows: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def collect_phrases(items: list[tuple[str | None, str | None]], window: int) -> Phrases:
    vocabulary: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        ids = tuple(vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text))
        for i in range(max(1, len(ids) - window + 1) if ids else 0):
            found = owners.setdefault(ids[i:i + window], set())
            if item is not None:
                found.add(item)
    rows = np.full((len(owners), window), -1, np.int32)
    for row, phrase in zip(rows, owners):
        row[window - len(phrase):] = phrase
    return Phrases(vocabulary, rows, (rows >= 0).sum(axis=1), [sorted(x) for x in owners.values()])


def stretches(ids: np.ndarray, shortest: int) -> np.ndarray:
    """Places of ``ids`` in runs of known words (not 0) of at least ``shortest``."""
    edge = np.flatnonzero(np.diff(ids != 0, prepend=False, append=False))
    start, end = edge[::2], edge[1::2]
    long = end - start >= shortest
    start, length = start[long], (end - start)[long]
    return np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())


def search_shard(texts: pd.Series, phrases: Phrases) -> pd.DataFrame:
    """Hits of ``phrases`` in one shard of texts; one row per text."""
    get, parts, sizes = phrases.vocabulary.get, [], []
    for text in texts:
        words = words_of(text)
        sizes.append(len(words))
        parts.append(np.fromiter(map(get, words, repeat(0)), np.int32, len(words)))
        parts.append(np.zeros(1, np.int32))  # no phrase reaches into the next text
    sizes = np.asarray(sizes, np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    n_hit = np.zeros(len(texts), np.int64)
    items: list[list[str]] = [[] for _ in range(len(texts))]
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    ids = np.concatenate(parts) if parts else np.zeros(0, np.int32)
    kept = stretches(ids, phrases.lengths.min()) if len(phrases.lengths) else np.zeros(0, np.int64)
    if len(kept):
        new = np.flatnonzero(np.diff(kept) > 1) + 1  # a 0 between stretches
        seq = np.insert(ids[kept], new, 0)
        place = np.insert(kept, new, -1)
        index = FMIndex(seq, len(phrases.vocabulary))
        lo, hi = index.ranges(phrases.rows)
        found = np.flatnonzero(lo < hi)
        count = (hi - lo)[found]
        rows = np.repeat(lo[found] - np.cumsum(count) + count, count) + np.arange(count.sum())
        phrase = np.repeat(found, count)
        start = place[index.locate(rows)]
        change = np.zeros(len(ids) + 1, np.int64)
        np.add.at(change, start, 1)
        np.add.at(change, start + phrases.lengths[phrase], -1)
        hit = np.cumsum(change)[:-1] > 0
        edge = np.flatnonzero(np.diff(hit, prepend=False, append=False))
        doc = np.searchsorted(starts, edge[::2], side="right") - 1
        for d, a, b in zip(doc.tolist(), (edge[::2] - starts[doc]).tolist(), (edge[1::2] - starts[doc]).tolist()):
            spans[d].append({"start": a, "end": b})
            n_hit[d] += b - a
        doc = np.searchsorted(starts, start, side="right") - 1
        pairs = np.unique(doc * len(phrases.rows) + phrase)
        for d, p in zip((pairs // len(phrases.rows)).tolist(), (pairs % len(phrases.rows)).tolist()):
            items[d].extend(phrases.items[p])
    return pd.DataFrame({"n_words": sizes, "n_hit": n_hit, "items": [sorted(set(x)) for x in items], "spans": spans})


def joined_spans(a: list, b: list) -> list[dict]:
    """Two lists of spans merged into one without overlaps."""
    out: list[dict] = []
    for s in sorted([*a, *b], key=lambda s: s["start"]):
        if out and s["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], s["end"])
        else:
            out.append({"start": s["start"], "end": s["end"]})
    return out


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text", window: int = 13, one_in: int = 20,
                   block_words: int = 1_000_000) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items``, ``spans`` and ``contaminated``.

    ``items`` are the ids (as sorted strings) of the items with a phrase in the text;
    ``spans`` are the merged stretches of hit words, as word numbers from 0, end
    exclusive. A text is contaminated if at least one word, and one word in ``one_in``, is
    hit. Benchmarks of any size are searched in blocks of about ``block_words`` words, one
    after the other in the same tasks.

    Null and empty texts have no words. Items without words have no phrases; a
    null item id adds hits but no entry in ``items``. Existing columns with the five
    names are replaced.
    """
    names = ("n_words", "n_hit", "items", "spans", "contaminated")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in names]
    out = docs.select(F.struct(*kept).alias("row"), F.col(f"`{text_col}`").alias("text"))
    block: list[tuple[str | None, str | None]] = []
    searches, held = [], 0
    for item, text in benchmark.select(F.col(item_col).cast("string"), item_text_col).toLocalIterator():
        block.append((item, text))
        held += len(words_of(text))
        if held >= block_words:
            searches.append(_search(collect_phrases(block, window)))
            block, held = [], 0
    if block or not searches:
        searches.append(_search(collect_phrases(block, window)))
    for k, search in enumerate(searches):
        out = out.withColumn(f"hits{k}", search(F.col("text")))
    merge = F.pandas_udf(lambda a, b: pd.DataFrame({
        "n_words": a["n_words"], "spans": [joined_spans(x, y) for x, y in zip(a["spans"], b["spans"])],
        "items": [sorted({*x, *y}) for x, y in zip(a["items"], b["items"])]}).assign(
            n_hit=lambda t: [sum(s["end"] - s["start"] for s in x) for x in t["spans"]])[["n_words", "n_hit", "items", "spans"]], RESULT)
    hits = F.col("hits0")
    for k in range(1, len(searches)):
        hits = merge(hits, F.col(f"hits{k}"))
    found = out.select("row", hits.alias("hits"))
    contaminated = (F.col("hits.n_hit") > 0) & (F.col("hits.n_hit") * one_in >= F.col("hits.n_words"))
    return found.select("row.*", "hits.*", contaminated.alias("contaminated"))


def _search(phrases: Phrases):
    @F.pandas_udf(RESULT)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield search_shard(texts, phrases)

    return search.asNondeterministic()  # keeps the planner from running it again inside later filters
