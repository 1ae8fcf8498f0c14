"""Linking documents whose sets of five-word shingles are alike, by a MinHash LSH forest.

1. Texts with the same words in the same order become one node, so copies cost nothing
   further.
2. Each node gets several labels, one per tree; a label is a row of MinHash values. Two
   labels agree on a prefix of length d with probability s^d for similarity s. Sorting the
   labels of a tree lays out its prefix trie: nodes with a common prefix are neighbours.
   The prefix is shortened until ``trees`` trees together reach the target recall.
3. Nodes joined by common prefixes form groups. Inside each group the exact Jaccard
   similarities of all different texts are computed, in blocks of bounded size. Only
   counts and a spanning set of links leave a block, never all pairs.
4. Verified links form the classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import stored
from shoplens.llm.components import components, merge_labels, stars

LEVELS = 8
WIDTH = 5
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_MIX = np.uint64(0xD6E8FEB86659FD93)
_PIECE = 1 << 20


def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _ORDER = powers(0x9E3779B97F4A7C15, 256), powers(0xC2B2AE3D27D4EB4F, WIDTH)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all bits."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def hashed_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words between white space, and the number of words of each text."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join(raw), np.uint8)
    inside = ~_SPACE[data]
    edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    start, length = edge[::2], edge[1::2] - edge[::2]
    size = np.fromiter(map(len, raw), np.int64, len(raw)) + 1
    counts = np.diff(np.searchsorted(start, np.concatenate([[0], np.cumsum(size)])))
    if not len(start):
        return np.zeros(0, np.uint64), counts
    first = np.cumsum(length) - length
    place = np.arange(first[-1] + length[-1]) - np.repeat(first, length)
    up = _UP if length.max() <= len(_UP) else powers(int(_UP[1]), int(length.max()))
    letters = (data[inside].astype(np.uint64) + np.uint64(1)) * up[place]
    return scramble(np.add.reduceat(letters, first)), counts


def shingles(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every five consecutive words and their number for each text.

    A text of one to four words has one shingle, of all its words.
    """
    doc = np.repeat(np.arange(len(counts)), counts)
    mixed = words * _ORDER[0]
    for k in range(1, min(WIDTH, len(words))):
        mixed[:-k] += np.where(doc[k:] == doc[:-k], words[k:] * _ORDER[k], np.uint64(0))
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    number = np.where(counts > 0, np.maximum(counts - WIDTH + 1, 1), 0)
    return scramble(mixed[place < np.repeat(number, counts)]), number


def describe(texts: list[str | None], trees: int) -> tuple[np.ndarray, np.ndarray]:
    """A number for each text's sequence of words, and its labels: trees x LEVELS MinHash values of 16 bits."""
    words, counts = hashed_words(texts)
    some = counts > 0
    node, labels = np.zeros(len(texts), np.int64), np.zeros((len(texts), trees * LEVELS), np.uint16)
    if some.any():
        first = np.cumsum(counts) - counts
        place = (np.arange(len(words)) - np.repeat(first, counts)).astype(np.uint64)
        node[some] = np.add.reduceat(scramble(words + place * _UP[1]), first[some]).view(np.int64)
        grams, number = shingles(words, counts)
        start = (np.cumsum(number) - number)[some]
        grams = (grams >> np.uint64(32)).astype(np.uint32)
        keys = np.random.default_rng(11).integers(0, 1 << 32, (2, trees * LEVELS), dtype=np.uint32)
        for i, (a, b) in enumerate(zip(keys[0], keys[1] | np.uint32(1))):
            least = np.minimum.reduceat((grams ^ a) * b, start)
            labels[some, i] = scramble(least.astype(np.uint64)) & np.uint64(0xFFFF)
    return node, labels


def pieces(texts: pd.Series) -> Iterator[list[str | None]]:
    """Consecutive texts of about a million characters together."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text or "")
        if size >= _PIECE:
            yield held
            held, size = [], 0
    if held:
        yield held


def prefix_depth(similarity: float, trees: int, recall: float) -> int:
    """The longest prefix at which pairs of this similarity meet in some tree often enough."""
    for depth in range(LEVELS, 1, -1):
        if 1 - (1 - similarity ** depth) ** trees >= recall:
            return depth
    return 1


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link equal neighbours of one sorted partition (``prefix``, ``node``), as stars.

    The first and last prefix of the partition also leave with one of their nodes, since
    a run of equal prefixes may go on in the next partition.
    """
    a, b, ends, last = np.zeros(0, np.int64), np.zeros(0, np.int64), {}, (None, None)
    for batch in batches:
        if not batch.num_rows:
            continue
        prefix, node = batch.column(0), batch.column(1).to_numpy()
        text = np.array(prefix.to_pylist(), dtype=object)
        same = np.flatnonzero(text[1:] == text[:-1])
        more_a, more_b = node[same], node[same + 1]
        if last[0] == text[0]:
            more_a, more_b = np.append(more_a, last[1]), np.append(more_b, node[0])
        elif not ends:
            ends[text[0]] = int(node[0])
        last = (text[-1], int(node[-1]))
        a, b = stars(np.concatenate([a, more_a]), np.concatenate([b, more_b]))
    if last[0] is not None:
        ends[last[0]] = last[1]
    yield pa.RecordBatch.from_arrays([
        pa.array([None] * len(a) + list(ends), pa.binary()), pa.array(np.concatenate([a, np.array(list(ends.values()), np.int64)])),
        pa.array(b.tolist() + [None] * len(ends), pa.int64())], names=["prefix", "a", "b"])


def verify(block: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links between the different texts of one block: per node, their number and the smallest node they lead to.

    A block holds one or two parts of a group (``part``). With two, only links between them
    count, as those inside each part belong to another block. ``rows`` is how many
    documents have the node's text. Intersections are counted by a matrix product over
    the shingles that several texts share, some thousand columns at a time.
    """
    block = block.drop_duplicates("node").sort_values("node", ignore_index=True)
    sets = []
    for texts in pieces(block["text"]):
        grams, number = shingles(*hashed_words(texts))
        sets += [np.unique(x) for x in np.split(grams, np.cumsum(number)[:-1])]
    size = np.fromiter(map(len, sets), np.int64, len(sets))
    n, row = len(sets), np.repeat(np.arange(len(sets)), size)
    _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = often[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common, width = np.zeros((n, n), np.float32), max(64, (8 << 20) // max(n, 1))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        i, j = np.searchsorted(column, [start, start + width])
        has = np.zeros((n, min(width, int(column[-1]) + 1 - start)), np.float32)
        has[row[i:j], column[i:j] - start] = 1
        common += has @ has.T
    alike = common >= similarity * (size[:, None] + size[None, :] - common) - 1e-3
    np.fill_diagonal(alike, False)
    part = block["part"].to_numpy()
    if part.min() != part.max():
        alike &= part[:, None] != part[None, :]
    a, b = np.nonzero(np.triu(alike))
    node = block["node"].to_numpy()
    return pd.DataFrame({"node": node, "root": node[merge_labels(a, b, n)], "links": alike @ block["rows"].to_numpy(np.int64)})


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8,
                   trees: int = 24, recall: float = 0.999, block_texts: int = 1_500, block_bytes: int = 16 << 20) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_hash``, ``class_id``, ``links`` and ``is_first``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``similarity``. A class is what links connect; its id is its smallest document id.
    ``links`` is the number of other rows linked to the document. ``is_first`` marks the
    document that stands for its class: the one with the smallest id, and of several texts
    with this id, the one with the smallest ``text_hash``. Rows that repeat both are all
    marked.

    Documents without words have no links and are classes of their own. Null ids come
    after all others.
    """
    @F.pandas_udf("node long, labels binary")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [describe(texts, trees) for texts in pieces(batch)]
            labels = np.concatenate([p[1] for p in parts]) if parts else np.zeros((0, 1), np.uint16)
            yield pd.DataFrame({"node": np.concatenate([p[0] for p in parts] or [np.zeros(0, np.int64)]),
                                "labels": [x.tobytes() for x in labels]})

    text = F.col(f"`{text_col}`")
    digest = stored(docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                                F.coalesce(F.octet_length(text), F.lit(0)).alias("bytes"), described(text).alias("d"))
                    .select("doc_id", "text_hash", "bytes", F.when(F.col("d.node") != 0, F.col("d.node")).alias("node"), "d.labels"), "shingle_labels")
    first = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    nodes = stored(digest.where("node is not null").groupBy("node").agg(
        F.min(first).alias("first"), F.count(F.lit(1)).alias("rows"), F.max("bytes").alias("bytes"), F.first("labels").alias("labels")), "nodes")

    depth = prefix_depth(similarity, trees, recall)
    trie = nodes.select("node", "labels", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")).select(
        F.concat(F.unhex(F.lpad(F.hex("tree"), 4, "0")), F.substring("labels", F.col("tree") * (2 * LEVELS) + 1, F.lit(2 * depth))).alias("prefix"), "node")
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = stored(trie.repartitionByRange(ranges, "prefix", "node").sortWithinPartitions("prefix")
                  .mapInArrow(neighbours, "prefix binary, a long, b long"), "prefix_links")
    ends = near.where("b is null").groupBy("prefix").agg(F.min("a").alias("b"), F.collect_set("a").alias("all")).select(F.explode("all").alias("a"), "b")
    groups = components(near.where("b is not null").select("a", "b").union(ends.where("a <> b")))

    # every node of a group with other nodes, with the number of parts that its group needs
    member = stored(groups.union(groups.select(F.col("root").alias("node"), "root").distinct()), "group_members")
    parts = member.join(nodes.select("node", "bytes"), "node").groupBy("root").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / block_texts), F.ceil(F.sum("bytes") / block_bytes)).cast("int").alias("parts"))
    placed = (member.join(parts, "root").join(nodes.select("node", "first", "rows"), "node")
              .select("root", "node", "rows", "parts", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part"),
                      F.col("first.doc_id").alias("doc_id"), F.col("first.text_hash").alias("text_hash")))
    held = docs.select(F.col(f"`{id_col}`").alias("of"), F.xxhash64(text).alias("hash"), text.alias("text"))
    texts = placed.join(held, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("hash")))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    blocks = texts.select("root", "node", "rows", "part", "text", other).withColumns({
        "low": F.least("part", "other"), "high": F.greatest("part", "other")})

    def check(block: pd.DataFrame) -> pd.DataFrame:
        return verify(block, similarity)

    verified = stored(blocks.groupBy("root", "low", "high").applyInPandas(check, "node long, root long, links long"), "verified_links")
    counted = verified.groupBy("node").agg(F.sum("links").alias("links"))
    linked = components(verified.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")))

    classes = (nodes.select("node", "first", "rows").join(linked, "node", "left").join(counted, "node", "left")
               .select("node", "first", F.coalesce("root", "node").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("rows") - 1).alias("links")))
    heads = classes.groupBy("root").agg(F.min("first").alias("head"))
    known = classes.join(heads, "root").select("node", "head", "links")
    return digest.drop("labels", "bytes").join(known, "node", "left").select(
        "doc_id", "text_hash", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"),
        (F.col("node").isNull() | first.eqNullSafe(F.col("head"))).alias("is_first"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each class of near copies: the one with the smallest id.

    Documents without words all stay, repeated rows once.
    """
    links = link_documents(docs, id_col, text_col, **options).where("is_first").select(
        F.struct("doc_id", "text_hash").alias("stays")).distinct()
    key = F.struct(F.col(f"`{id_col}`").alias("doc_id"), F.xxhash64(F.col(f"`{text_col}`")).alias("text_hash"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("key"))
    return (rows.join(links, F.col("key") == F.col("stays")).dropDuplicates(["key"]).select("row.*"))
