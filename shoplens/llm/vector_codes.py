"""Compressing vectors to short codes by product quantisation.

A vector is cut into equal parts. Each position has a codebook of a few entries, and a part is
coded by the number of its nearest entry. The codebooks are fitted by Lloyd's method: assign
every part to its nearest entry, then move each entry to the mean of its parts.

The parts live with their entry. They are written once, partitioned by position, entry and salt
(so that an entry with most of the parts spreads over many tasks), and stay in those files. Entries
are updated from sums over the resident members. When entries have moved, only the parts that
changed their entry are shuffled and written again, beside their new entry. A part that has left
stays behind as a dead row, which the later codebooks give away: its nearest entry
hasn't always been the one it was written with.

All arithmetic is on whole numbers, so results don't depend on the order of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import stored

MEMBER = "position int, entry int, salt int, part array<int>"
LIMIT = 2.0 ** 14  # of a component's size, so that squared distances fit 64 bits


@dataclass(frozen=True)
class Codebooks:
    """``entries[position, entry]`` are whole numbers: components times ``scale``, rounded down."""

    entries: np.ndarray
    scale: int


def nearest(parts: np.ndarray, position: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each part's nearest entry (the lowest of equals) and the squared distance to it."""
    best, least = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
    for e in range(entries.shape[1]):
        away = np.square(parts - entries[position, e]).sum(axis=1)
        closer = away < least
        best[closer], least[closer] = e, away[closer]
    return best, least


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, parts: int, scale: int) -> DataFrame:
    """``row`` (all columns), ``id`` and ``vector`` in whole numbers, for the vectors that can be coded."""
    v = F.col(f"`{vector_col}`")
    usable = F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LIMIT)), F.lit(False)) & (F.size(v) > 0) & (F.size(v) % parts == 0)
    row = F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c != vector_col])
    scaled = vectors.where(usable).select(row.alias("row"), F.col(f"`{id_col}`").alias("id"), F.transform(
        v, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"))
    kept = stored(scaled, "vectors")
    length = kept.agg(F.min(F.struct("id", F.size("vector").alias("length")))["length"]).first()[0]
    return kept.where(F.size("vector") == (length or 0))


def _parts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    position, entry = (batch.column(c).to_numpy().astype(np.int64) for c in ("position", "entry"))
    return position, entry, batch.column("part").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)


def _members(position: np.ndarray, entry: np.ndarray, salt: np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
    flat = pa.array(parts.astype(np.int32).reshape(-1))
    ends = pa.array(np.arange(len(parts) + 1, dtype=np.int32) * parts.shape[1])
    return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int32)) for x in (position, entry, salt)] + [
        pa.ListArray.from_arrays(ends, flat)], names=["position", "entry", "salt", "part"])


def _settle(members: DataFrame) -> DataFrame:
    """Write members beside their entry."""
    return stored(members.repartition("position", "entry", "salt"), "members")


def _first_members(kept: DataFrame, entries: np.ndarray, salts: int) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, (positions, _, width) = batch.num_rows, entries.shape
            parts = batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(n * positions, width)
            position = np.tile(np.arange(positions), n)
            yield _members(position, nearest(parts, position, entries)[0], np.repeat(batch.column("salt").to_numpy(), positions), parts)

    salt = F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(salts)).cast("int").alias("salt")
    return _settle(kept.select("vector", salt).mapInArrow(assign, MEMBER))


def _residents(batch: pa.RecordBatch, later: list[np.ndarray]) -> pa.RecordBatch:
    """The rows that no codebook since they were written has sent elsewhere."""
    for entries in later:
        position, entry, parts = _parts(batch)
        batch = batch.filter(pa.array(nearest(parts, position, entries)[0] == entry))
    return batch


def _each(segments: list[DataFrame], history: list[np.ndarray], schema: str,
          make: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """``make`` over the resident members of every segment; segment i was written under codebook i of ``history``."""
    def run(later: list[np.ndarray]):
        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if (left := _residents(batch, later)).num_rows:
                    yield make(left)
        return apply

    return reduce(DataFrame.union, [s.mapInArrow(run(history[i + 1:]), schema) for i, s in enumerate(segments)])


def _leaving(segments: list[DataFrame], history: list[np.ndarray], entries: np.ndarray) -> DataFrame:
    """Members whose nearest entry is another one under the new ``entries``, with that entry."""
    def move(batch: pa.RecordBatch) -> pa.RecordBatch:
        position, entry, parts = _parts(batch)
        new = nearest(parts, position, entries)[0]
        gone = new != entry
        return _members(position[gone], new[gone], batch.column("salt").to_numpy()[gone], parts[gone])

    return _each(segments, history, MEMBER, move)


def _means(segments: list[DataFrame], history: list[np.ndarray]) -> np.ndarray:
    """Each entry moved to the mean of its resident members, rounded down; entries without any stay."""
    entries = history[-1]
    positions, count, width = entries.shape

    def add_up(batch: pa.RecordBatch) -> pa.RecordBatch:
        position, entry, parts = _parts(batch)
        place, at = np.unique(position * count + entry, return_inverse=True)
        total = np.zeros((len(place), width + 1), np.int64)
        np.add.at(total, at, np.column_stack([parts, np.ones(len(parts), np.int64)]))
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(place, width + 1)), pa.array(np.tile(np.arange(width + 1), len(place))),
                                           pa.array(total.reshape(-1))], names=["place", "component", "total"])

    sums = _each(segments, history, "place long, component long, total long", add_up).groupBy("place", "component").agg(F.sum("total").alias("total"))
    total = np.zeros((positions * count, width + 1), np.int64)
    for r in sums.toLocalIterator():  # one row for each number of the codebooks
        total[r["place"], r["component"]] = r["total"]
    number = total[:, -1:]
    return np.where(number > 0, total[:, :-1] // np.maximum(number, 1), entries.reshape(-1, width)).reshape(entries.shape)


def fit_codebooks(kept: DataFrame, parts: int, entries: int, rounds: int, scale: int, members_per_task: int = 1 << 20) -> Codebooks:
    """Codebooks for ``kept`` (from ``whole_vectors``), started from the vectors with the smallest ids."""
    first = [r["vector"] for r in kept.orderBy("id", "vector").limit(entries).select("vector").collect()]
    if not first:
        return Codebooks(np.zeros((parts, 0, 0), np.int64), scale)
    start = np.asarray(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    salts = -(-kept.count() // members_per_task)
    segments, history = [_first_members(kept, start, salts)], [start]
    for _ in range(rounds - 1):
        moved = _means(segments, history)
        segments.append(_settle(_leaving(segments, history, moved)))
        history.append(moved)
    return Codebooks(_means(segments, history), scale)


def encode(kept: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``code`` (two hex digits for each part) and ``error`` (squared distance to what the code stands for) to ``kept``."""
    entries = codebooks.entries

    def run(vectors: pa.Array) -> pa.Array:
        n, (positions, _, width) = len(vectors), entries.shape
        values = vectors.flatten().to_numpy().astype(np.int64).reshape(n * positions, width)
        code, away = nearest(values, np.tile(np.arange(positions), n), entries)
        texts = [code[i:i + positions].astype(np.uint8).tobytes().hex() for i in range(0, n * positions, positions)]
        return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(away.reshape(n, positions).sum(axis=1))], names=["code", "error"])

    return kept.withColumn("coded", F.arrow_udf(run, "code string, error long")("vector")).select(*kept.columns, "coded.*")


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 8, entries: int = 16,
                     rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, Codebooks]:
    """``row`` (a struct of all other columns of ``vectors``), ``id``, ``vector``, ``code`` and ``error``; and the codebooks.

    Left out are vectors that are null or empty, hold a null, a value that isn't finite or
    one beyond 16,384 in size, or can't be cut into ``parts`` equal parts; and those of another length than
    the vector with the smallest id. With fewer vectors than ``entries``, codebooks are shorter. Repeated rows and ids
    are vectors of their own. An empty table gives no rows.
    """
    if not 1 <= entries <= 256 or rounds < 1:
        raise ValueError("a codebook has 1 to 256 entries and at least one round of fitting")
    kept = whole_vectors(vectors, id_col, vector_col, parts, scale)
    codebooks = fit_codebooks(kept, parts, entries, rounds, scale)
    return stored(encode(kept, codebooks), "vector_codes"), codebooks
