"""Storing documents as token ids, in order, as compressed and checksummed blocks.

``write_tokens`` sorts documents by id across the cluster, encodes their texts and writes
blocks of about ``block_ids`` ids of whole documents. A block is one row of a
Parquet table, so Spark commits, splits and reads the files on any store; its ids are
coded by ``range_coder``, independently of all other blocks. ``read_tokens`` reads the
table back into one row of ids per document, with its place in the whole sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.common import stored
from shoplens.llm.range_coder import decode, encode

BLOCKS = "range int, block int, top int, doc_ids array<long>, lengths array<long>, ids binary"


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, so each goes on with the words that earlier ones met."""
    return WordEncoder(tokenizer)


class WordEncoder:
    """A tokenizer, given as JSON of the ``tokenizers`` library, that encodes each distinct word once.

    For tokenizers that drop white space, so that no token reaches over it. Up to
    ``keep`` words are remembered; others are encoded whenever they occur.
    """

    def __init__(self, tokenizer: str, keep: int = 1_300_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.keep = Tokenizer.from_str(tokenizer), keep
        if self.tokenizer.encode(" \n\t\r ", add_special_tokens=False).ids:
            raise ValueError("the tokenizer keeps white space, so words can't be encoded one by one")
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode some hundred words in one go; a token belongs to the word that its place in the line is in."""
        lengths, ids = [], []
        groups = [words[i:i + 200] for i in range(0, len(words), 200)]
        for group, found in zip(groups, self.tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False)):
            size = np.fromiter(map(len, group), np.int64, len(group)) + 1
            place = np.array([a for a, _ in found.offsets], np.int64)
            lengths.append(np.bincount(np.searchsorted(np.cumsum(size), place, side="right"), minlength=len(group)))
            ids.append(np.array(found.ids, np.int32))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.ids = np.concatenate([self.ids, *ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(lengths))])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        split = [(t or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for t in texts]
        words = list(chain.from_iterable(split))
        at = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        before, unknown = len(self.known), np.flatnonzero(at < 0)
        fresh = list(dict.fromkeys(words[i] for i in unknown.tolist()))
        if fresh:
            self._learn(fresh)
            at[unknown] = [self.known[words[i]] for i in unknown.tolist()]
        start, length = self.starts[at], self.starts[at + 1] - self.starts[at]
        total = np.cumsum(length)
        ids = self.ids[np.repeat(start - total + length, length) + np.arange(total[-1])] if len(at) else np.zeros(0, np.int32)
        counts = np.diff(np.concatenate([[0], total])[np.concatenate([[0], np.cumsum([len(x) for x in split])]).astype(np.int64)])
        if len(self.known) > self.keep:
            for word in fresh:
                del self.known[word]
            self.starts = self.starts[:before + 1]
            self.ids = self.ids[:self.starts[-1]]
        return ids, counts


def write_tokens(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                 block_ids: int = 1 << 21, piece_chars: int = 1 << 20) -> DataFrame:
    """Write the token ids of ``docs`` and return the table of blocks.

    Documents are in ascending order of id, null first; rows that repeat an id follow
    each other in the order of their texts. Every document ends with ``end_id``, so null
    and empty texts have one id. The tokenizer file is read here and sent to the tasks.
    """
    tokenizer = Path(tokenizer_path).read_text(encoding="utf-8")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        top = max(encoder.tokenizer.get_vocab_size() - 1, end_id)
        part, number, size = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        lengths: list[np.ndarray] = []
        held: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            rows = {"range": part, "block": number, "top": top, "doc_ids": doc_ids, "lengths": np.concatenate(lengths).tolist(),
                    "ids": encode(np.concatenate(held), top)}
            return pa.RecordBatch.from_pylist([rows], schema)

        for batch in batches:
            texts, keys, i = batch.column(1), batch.column(0).to_pylist(), 0
            chars = np.cumsum(np.nan_to_num(np.array(pc.binary_length(texts).to_pylist(), float)))
            while i < len(keys):
                j = max(i + 1, int(np.searchsorted(chars, (chars[i - 1] if i else 0) + piece_chars)))
                ids, counts = encoder.encode(texts.slice(i, j - i).to_pylist())
                held.append(np.insert(ids, np.cumsum(counts), end_id))
                lengths.append(counts + 1)
                doc_ids += keys[i:j]
                size += len(held[-1])
                i = j
                if size >= block_ids:
                    yield block()
                    doc_ids, lengths, held, number, size = [], [], [], number + 1, 0
        if doc_ids:
            yield block()

    schema = pa.schema([("range", pa.int32()), ("block", pa.int32()), ("top", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("ids", pa.binary())])
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
               .repartitionByRange(ranges, F.col("id").asc_nulls_first()).sortWithinPartitions(F.col("id").asc_nulls_first(), "text"))
    return stored(ordered.mapInArrow(blocks, BLOCKS), "token_ids")


def read_tokens(blocks: DataFrame, digest=None, fields: str = "ids array<int>") -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and the ids of each document.

    ``digest`` may turn the ids of a document (an int32 array) into the values of ``fields``
    where they are read, so that only these leave the task.
    """
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    sizes = blocks.select("range", "block", size.alias("size"))
    # one row per range of documents
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sizes.groupBy("range").agg(F.sum("size").alias("size")).select("range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("range").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("offset", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(ranges, "range").select(
        "range", "block", (F.col("base") + F.col("offset")).alias("start"))
    value = digest or (lambda ids: (ids,))
    names = [f.split()[0] for f in fields.split(", ")]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, top, doc_ids, lengths, coded = (batch.column(c)[row] for c in range(5))
                lengths = lengths.values.to_numpy()
                ends = np.cumsum(lengths)
                ids = decode(coded.as_py(), top.as_py())
                found = [value(x) for x in np.split(ids, ends[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(start.as_py() + ends - lengths), pa.array(lengths), *map(pa.array, zip(*found))],
                    names=["doc_id", "start", "n_tokens", *names])

    return (blocks.join(starts, ["range", "block"]).select("start", "top", "doc_ids", "lengths", "ids")
            .mapInArrow(documents, f"doc_id long, start long, n_tokens long, {fields}"))
