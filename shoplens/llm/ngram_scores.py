"""Scoring texts with an n-gram language model that fits into a Bloom filter.

Counting: every task counts the word sequences of its texts, as 64-bit hashes. The counts meet in
parts, by hash, and each part becomes one piece of the filter, as large as its entries need.
No list of all n-grams is ever kept.

The filter holds counts by their logarithm. An n-gram seen c times enters it at levels 1 to
1 + log2(c). A reader probes level after level until one is missing, which gives the count
within a factor of two. About one unseen n-gram in thirty seems to have been seen once.

Scoring: the filter is broadcast and every text is probed where it lies. If the filter is larger than
what may be broadcast at once, its pieces are broadcast in turns, and each turn adds the levels that
it finds. A text's levels are all that its score needs.

Words are what stands between white space, with A-Z in lower case. Each text ends with an end mark,
which is a token too. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import stored
from shoplens.llm.ngram_join import hashed_words, pieces, powers, scramble

START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
PROBES, BITS_PER_LEVEL = 5, 8.0  # about one false positive in thirty
TEXT_PER_PART = 8 << 20
_FLUSH = 2_000_000
_TURN = powers(0x9E3779B97F4A7C15, 66)
COUNTED = "width int, part int, grams binary, counts binary"
PART = "width int, part int, entries long, total long, bits binary, words array<long>, counts array<long>"


@dataclass(frozen=True)
class Model:
    """``parts`` is the written filter; ``tokens`` and ``vocabulary`` count all and distinct tokens learned from."""

    parts: DataFrame
    width: int
    n_parts: int
    tokens: int
    vocabulary: int

    @property
    def words(self) -> DataFrame:
        """Exact counts: ``word`` (its hash) and ``count``."""
        both = F.explode(F.arrays_zip("words", "counts")).alias("w")
        return self.parts.where("width = 1").select(both).select(F.col("w.words").alias("word"), F.col("w.counts").alias("count"))


# ------------------------------------------------------------ tokens

def _some(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts in small lists, so that few of them are Python objects at a time."""
    for i in range(0, len(texts), 250):
        yield from pieces(texts.slice(i, 250).to_pylist())


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, and how many each text has; every text has its end mark."""
    lowered = [(t or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass") for t in texts]
    words, counts = hashed_words(lowered)
    return np.insert(words, np.cumsum(counts), END), counts + 1


def ngrams(words: np.ndarray, counts: np.ndarray, width: int) -> list[np.ndarray]:
    """For widths 1 to ``width``: a hash for each token with the tokens before it, up to the text's start."""
    first, found = np.cumsum(counts) - counts, [words]
    for n in range(2, width + 1):
        before = np.roll(found[-1], 1)
        before[first] = START
        found.append(scramble(before * np.uint64(0x9E3779B97F4A7C15) + words + np.uint64(n)))
    return found


def part_of(grams: np.ndarray, n_parts: int) -> np.ndarray:
    return ((grams >> np.uint64(20)) % np.uint64(n_parts)).astype(np.int64)


# ---------------------------------------------------------- counting

def _count_rows(held: list[np.ndarray], width: int, n_parts: int) -> pa.RecordBatch:
    grams, counts = np.unique(np.concatenate(held), return_counts=True)
    part = part_of(grams, n_parts)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(n_parts + 1))
    some = np.flatnonzero(np.diff(edges))
    cut = lambda x: [x[order[edges[p]:edges[p + 1]]].tobytes() for p in some]
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(some), width, np.int32)), pa.array(some.astype(np.int32)), pa.array(cut(grams), pa.binary()),
        pa.array(cut(counts.astype(np.uint32)), pa.binary())], names=["width", "part", "grams", "counts"])


def count_texts(texts: DataFrame, width: int, n_parts: int) -> DataFrame:
    """Counts of the n-grams in the only column of ``texts``, added up as far as one task sees them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = [[] for _ in range(width)]
        size = 0
        for batch in batches:
            for some in _some(batch.column(0)):
                for kept, grams in zip(held, ngrams(*tokens(some), width)):
                    kept.append(grams)
                size += len(grams)
                if size >= _FLUSH:
                    yield from (_count_rows(kept, n + 1, n_parts) for n, kept in enumerate(held))
                    held, size = [[] for _ in range(width)], 0
        if size:
            yield from (_count_rows(kept, n + 1, n_parts) for n, kept in enumerate(held))

    return texts.mapInArrow(count, COUNTED)


# ------------------------------------------------------------ filter

def _places(grams: np.ndarray, level: int, size: np.ndarray | np.uint64) -> np.ndarray:
    """The word of the filter, out of ``size``, in which a gram has its bits at a level."""
    return (((grams * _TURN[level]) >> np.uint64(32)) * size) >> np.uint64(32)


def _marks(grams: np.ndarray) -> np.ndarray:
    """The bits that a gram has in such a word."""
    mixed, marks = scramble(grams), np.zeros(len(grams), np.uint64)
    for probe in range(PROBES):
        marks |= np.uint64(1) << ((mixed >> np.uint64(6 * probe)) & np.uint64(63))
    return marks


def levels_of(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts.astype(np.float64))[1]


def count_at(levels: np.ndarray) -> np.ndarray:
    """The middle of the counts that a level stands for; 0 for level 0."""
    return np.where(levels > 0, (np.exp2(levels.astype(np.float64)) * 1.5 - 1) / 2, 0.0)


def make_part(counted: pa.Table) -> pa.Table:
    """One piece of the filter from all counts of its grams."""
    grams = np.frombuffer(b"".join(counted["grams"].to_pylist()), np.uint64)
    number = np.frombuffer(b"".join(counted["counts"].to_pylist()), np.uint32)
    order = np.argsort(grams)
    start = np.flatnonzero(np.diff(grams[order], prepend=~grams[order[0]]))
    grams, counts = grams[order][start], np.add.reduceat(number[order].astype(np.int64), start)
    levels = levels_of(counts)
    bits = np.zeros(int(np.ceil(levels.sum() * BITS_PER_LEVEL / 64)), np.uint64)
    marks = _marks(grams)
    for level in range(1, int(levels.max()) + 1):
        here = levels >= level
        np.bitwise_or.at(bits, _places(grams[here], level, np.uint64(len(bits))), marks[here])
    width = counted["width"][0].as_py()
    listed = lambda x: pa.array([x.view(np.int64) if width == 1 else None], pa.list_(pa.int64()))
    return pa.table({
        "width": counted["width"][:1], "part": counted["part"][:1], "entries": pa.array([len(grams)], pa.int64()),
        "total": pa.array([int(counts.sum())], pa.int64()), "bits": pa.array([bits.tobytes()], pa.binary()),
        "words": listed(grams), "counts": listed(counts)})


@dataclass(frozen=True)
class Filter:
    """Some pieces of the filter in one array; ``start`` and ``size`` by width and part, in words of 64 bits, size 0 if absent."""

    bits: np.ndarray
    start: np.ndarray
    size: np.ndarray

    def levels(self, grams: np.ndarray, width: int) -> np.ndarray:
        """The highest level, from 1 up, at which each gram is still found; 0 where it isn't held here."""
        if width == 1:  # the same words come again and again
            different = np.unique(grams)
            return self._probe(different, width)[np.searchsorted(different, grams)]
        return self._probe(grams, width)

    def _probe(self, grams: np.ndarray, width: int) -> np.ndarray:
        part = part_of(grams, self.size.shape[1])
        start, size, marks = self.start[width - 1, part], self.size[width - 1, part], _marks(grams)
        found, left = np.zeros(len(grams), np.uint8), np.flatnonzero(size)
        grams, start, size, marks = (x[left] for x in (grams, start, size, marks))
        for level in range(1, len(_TURN)):
            hit = self.bits[start + _places(grams, level, size)] & marks == marks
            grams, start, size, marks, left = (x[hit] for x in (grams, start, size, marks, left))
            if not len(left):
                break
            found[left] = level
        return found


def learn(docs: DataFrame, text_col: str = "text", width: int = 2) -> Model:
    """Count all sequences of up to ``width`` tokens in ``docs`` and write the filter that holds them."""
    if width < 1:
        raise ValueError("width must be at least 1")
    texts = docs.select(F.col(f"`{text_col}`").alias("text"))
    n_parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TEXT_PER_PART
    parts = stored(count_texts(texts, width, n_parts).groupBy("width", "part").applyInArrow(make_part, PART), "ngram_filter")
    seen = parts.where("width = 1").agg(F.sum("total"), F.sum("entries")).first()
    return Model(parts, width, n_parts, seen[0] or 0, seen[1] or 0)


def _turns(model: Model, most_bytes: int) -> Iterator[Filter]:
    """The filter in as few pieces as ``most_bytes`` allows."""
    sizes = model.parts.select("width", "part", F.octet_length("bits").alias("size")).orderBy("width", "part").collect()
    turn, held = [], 0
    for i, r in enumerate(sizes):
        turn.append(r)
        held += r["size"]
        if i + 1 == len(sizes) or held + sizes[i + 1]["size"] > most_bytes:
            first, last = (F.lit(r["width"] * model.n_parts + r["part"]) for r in (turn[0], turn[-1]))
            rows = model.parts.where((F.col("width") * model.n_parts + F.col("part")).between(first, last)).select("width", "part", "bits").toArrow()
            start, size = np.zeros((2, model.width, model.n_parts), np.uint64)
            length = np.array([len(b) for b in rows["bits"].to_pylist()], np.uint64) // np.uint64(8)
            at = (rows["width"].to_numpy() - 1, rows["part"].to_numpy())
            size[at], start[at] = length, np.cumsum(length) - length
            yield Filter(np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint64), start, size)
            turn, held = [], 0


# ----------------------------------------------------------- scoring

def _binaries(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return pa.array([values[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())


def _add_levels(rows: DataFrame, turn: Filter, width: int) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(turn)

    def find(texts: pa.Array, so_far: pa.Array) -> pa.Array:
        known, done, out = so_far.to_pylist(), 0, []
        for some in _some(texts):
            words, counts = tokens(some)
            levels = np.column_stack([shared.value.levels(g, n + 1) for n, g in enumerate(ngrams(words, counts, width))])
            before = b"".join(x or b"" for x in known[done:done + len(some)])
            if before:
                levels = np.maximum(levels, np.frombuffer(before, np.uint8).reshape(levels.shape))
            out.append(_binaries(levels, counts))
            done += len(some)
        return pa.concat_arrays(out) if out else pa.array([], pa.binary())

    return rows.withColumn("levels", F.arrow_udf(find, "binary")("text", "levels"))


def log_probabilities(levels: np.ndarray, first: np.ndarray, tokens_seen: int, vocabulary: int, texts_seen: float, weight: float) -> np.ndarray:
    """log10 of each token's probability after the tokens before it, from the levels of its n-grams.

    Counts of a longer sequence are mixed with ``weight`` tokens' worth of the shorter one's probability.
    """
    counts = count_at(levels)
    p = (counts[:, 0] + 0.5) / (tokens_seen + 0.5 * (vocabulary + 1))
    for n in range(1, levels.shape[1]):
        before = np.roll(counts[:, n - 1], 1)
        before[first] = texts_seen
        p = (np.minimum(counts[:, n], before) + weight * p) / (before + weight)
    return np.log10(np.minimum(p, 1.0))


def score_texts(docs: DataFrame, model: Model, text_col: str = "text", weight: float = 50.0, most_bytes: int = 256 << 20) -> DataFrame:
    """``row`` (all columns of ``docs``), ``n_tokens`` and ``score``, the log10 probability of the text.

    ``most_bytes`` of the filter are broadcast at once. Every row is scored, repeated ones too. If the
    model has learned from nothing, all scores are 0.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{text_col}`").alias("text"),
                       F.lit(None).cast("binary").alias("levels"))
    turns = 0
    for turn in _turns(model, most_bytes):
        if turns:
            rows = stored(rows, "ngram_levels")
        rows, turns = _add_levels(rows, turn, model.width), turns + 1
    if not turns:
        size = F.arrow_udf(lambda t: pa.array([int(tokens([x])[1][0]) for x in t.to_pylist()], pa.int64()), "long")
        return rows.select("row", size("text").alias("n_tokens"), F.lit(0.0).alias("score"))
    width, seen, vocabulary = model.width, model.tokens, model.vocabulary
    texts_seen = float(model.words.where(F.col("word") == int(END)).first()["count"])

    def add_up(levels: pa.Array) -> pa.Array:
        raw = levels.to_pylist()
        sizes = np.fromiter(map(len, raw), np.int64, len(raw)) // width
        if not len(raw):
            return pa.array([], pa.float64())
        first = np.cumsum(sizes) - sizes
        logs = log_probabilities(np.frombuffer(b"".join(raw), np.uint8).reshape(-1, width), first, seen, vocabulary, texts_seen, weight)
        return pa.array(np.add.reduceat(logs, first))

    return rows.select("row", F.floor(F.octet_length("levels") / width).alias("n_tokens"), F.arrow_udf(add_up, "double")("levels").alias("score"))


# ------------------------------------------------- exact word counts

def frequent_words(model: Model, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, sorted, and counts of the words above a certain count: as many as possible, but no more than ``most``."""
    per_level = sorted(model.words.groupBy(F.floor(F.log2("count")).alias("level")).count().collect(), reverse=True)
    least = None
    for level, number in per_level:  # at most 63 rows
        most -= number
        if most < 0:
            break
        least = 2 ** level
    if least is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rows = model.words.where(F.col("count") >= least).toArrow()
    words, counts = rows["word"].to_numpy().view(np.uint64), rows["count"].to_numpy()
    order = np.argsort(words)
    return words[order], counts[order]


def add_word_scores(rows: DataFrame, model: Model, text_col: str = "text", most_frequent: int = 200_000) -> DataFrame:
    """``row`` (all columns of ``rows`` but the text), ``n_known`` (tokens learned from) and ``word_score``.

    ``word_score`` is the log10 probability by exact word counts. Frequent words are looked up in a broadcast table of
    at most ``most_frequent`` words. The others, few in any text, meet their counts in a join.
    """
    shared = rows.sparkSession.sparkContext.broadcast(frequent_words(model, most_frequent))
    kind = pa.struct([("n", pa.int64()), ("known", pa.int64()), ("logs", pa.float64()), ("others", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])

    def look_up(texts: pa.Array) -> pa.Array:
        words, counts = shared.value
        out = [pa.array([], kind)]
        for some in _some(texts):
            seen, sizes = tokens(some)
            first = np.cumsum(sizes) - sizes
            at = np.searchsorted(words, seen)
            hit = words.take(at, mode="clip") == seen if len(words) else np.zeros(len(seen), bool)
            logs = np.zeros(len(seen))
            logs[hit] = np.log10(counts[at[hit]] + 0.5)
            text, other = np.repeat(np.arange(len(sizes)), sizes)[~hit], seen[~hit]
            order = np.lexsort((other, text))
            text, other = text[order], other[order]
            new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (other[1:] != other[:-1])])[:len(other)])
            ends = pa.array(np.searchsorted(text[new], np.arange(len(sizes) + 1)).astype(np.int32))
            listed = lambda x: pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int64)))
            out.append(pa.StructArray.from_arrays([
                pa.array(sizes.astype(np.int64)), pa.array(np.add.reduceat(hit.astype(np.int64), first)), pa.array(np.add.reduceat(logs, first)),
                listed(other[new].view(np.int64)), listed(np.diff(new, append=len(other)))], fields=list(kind)))
        return pa.concat_arrays(out)

    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != text_col]).alias("row")
    found = "n long, known long, logs double, others array<long>, times array<long>"
    kept = stored(rows.select(row, F.arrow_udf(look_up, found)(F.col(f"`{text_col}`")).alias("w")).withColumn("nth", F.monotonically_increasing_id()), "word_scores")
    others = kept.select("nth", F.explode(F.arrays_zip("w.others", "w.times")).alias("o")).select("nth", F.col("o.others").alias("word"), F.col("o.times").alias("times"))
    more = others.join(model.words, "word", "left").groupBy("nth").agg(
        F.sum(F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("known"),
        F.sum(F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("logs"))
    below = float(np.log10(model.tokens + 0.5 * (model.vocabulary + 1)))
    return kept.join(more, "nth", "left").select(
        "row", (F.col("w.known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("w.logs") + F.coalesce("logs", F.lit(0.0)) - F.col("w.n") * below).alias("word_score"))
