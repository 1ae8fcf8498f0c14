"""Token ids: exact round trips, and the same ids as the tokenizer gives for whole texts."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplens.llm.range_coder import decode, encode
from shoplens.llm.token_store import WordEncoder, read_tokens, write_tokens


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("top", [0, 3, 49_407])
@pytest.mark.parametrize("n", [0, 1, 2, 511, 513, 4_000])
def test_blocks_round_trip(n, top):
    rng = np.random.default_rng(n)
    for ids in (rng.integers(0, top + 1, n), np.minimum(rng.geometric(0.2, n), top), np.arange(n) % (min(top, 6) + 1), np.full(n, top)):
        assert decode(encode(ids.astype(np.int32), top), top).tolist() == ids.tolist()


def test_repeated_text_takes_few_bits():
    ids = np.tile(np.random.default_rng(0).integers(0, 49_000, 1_000), 40).astype(np.int32)
    assert len(encode(ids, 49_407)) * 8 < 4 * len(ids)


def test_damage_is_noticed():
    ids = np.arange(3_000, dtype=np.int32) % 97
    good = encode(ids, 100)
    for at in (5, 9, 13, 17, 40, len(good) - 30):
        with pytest.raises(ValueError):
            decode(good[:at] + bytes([good[at] ^ 0x55]) + good[at + 1:], 100)
    for cut in (0, 10, 100, len(good) - 4):
        with pytest.raises(ValueError):
            decode(good[:cut], 100)
    with pytest.raises(ValueError):
        encode(np.array([5]), 4)


def test_word_by_word_encoding_equals_whole_texts(path):
    library, rng = Tokenizer.from_file(path), random.Random(2)
    letters = "ab'sS t\n\t\r\x1c\x85\xa0 ́éΣς<|endoftext|> 12.,😀कि한글İ\x00"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 40))) for _ in range(600)] + ["<|endoftext|>", ""]
    with open(path, encoding="utf-8") as f:
        encoder = WordEncoder(f.read(), keep=200)
    for i in range(0, len(texts), 50):
        ids, counts = encoder.encode(texts[i:i + 50])
        got = [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
        assert got == [e.ids for e in library.encode_batch(texts[i:i + 50], add_special_tokens=False)]


def test_written_documents_come_back_in_order(spark, path):
    library = Tokenizer.from_file(path)
    rows = [(7, "seven words"), (3, None), (None, "no id"), (5, ""), (5, "five"), (5, "five"), (1, "long text " * 3_000), (2 ** 40, "Ünïcode 한글")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = read_tokens(write_tokens(docs, path, end_id=2, block_ids=100, piece_chars=50)).orderBy("start").collect()
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    start = 0
    for r, (doc_id, text) in zip(got, want, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r.doc_id, r.start, r.n_tokens, r.ids) == (doc_id, start, len(ids), ids)
        start += len(ids)


def test_digest_and_empty_table(spark, path):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    crc = read_tokens(write_tokens(docs, path, 2), lambda ids: (zlib.crc32(ids.astype("<u4").tobytes()),), "crc long").first().crc
    ids = Tokenizer.from_file(path).encode("a b", add_special_tokens=False).ids + [2]
    assert crc == zlib.crc32(np.array(ids, "<u4").tobytes())
    assert read_tokens(write_tokens(docs.limit(0), path, 2)).count() == 0
