"""Lossless coding of token ids: an adaptive context-mixing model with a range coder.

A block is coded on its own and starts from an empty model. Its ids are cut into equal
strips that advance together, one id each per step, so NumPy handles a whole column of
ids at once and all strips teach one model.

For each id the model mixes three predictions:

- order 2: the id that last followed the same two ids,
- order 1: the id that last followed the same id,
- order 0: how often each id has occurred in the block so far.

Orders 1 and 2 each name one id, with a confidence from their past hits. The mix gives
each named id the share of hits that such confidences have had in this block, and the
rest to order 0. An id thus gets one interval of the range coder, whichever prediction
knew it.

Layout of a block, little-endian: magic ``TIDS``, number of ids (u32), strips (u32),
CRC-32 of the ids (u32), the number of digits of each strip (u16), all digits (u32).
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TIDS"
STEPS = 512
_SHARE_BITS, _COUNT_BITS, _HASH_BITS = 10, 18, 18
_SHARES, _TOTAL = 1 << _SHARE_BITS, 1 << _COUNT_BITS
# The coder's interval lies in a window of 63 bits; one more bit takes carries.
_FULL, _LEAST = np.uint64(1 << 63), np.uint64(1 << 31)
_31, _32, _MASK31 = np.uint64(31), np.uint64(32), np.uint64((1 << 31) - 1)

_KINDS = np.arange(16) * 3
_RESULTS = np.array([2, 1, 0, 0])  # by hits of order 2 and order 1
_LEVELS = np.array([0, 0, 1, 1, 1, 2, 3, 3], np.int32)  # after a miss, after a hit


class Mixer:
    """The model's state; encoder and decoder bring it forward in the same way."""

    def __init__(self, top: int, strips: int, invert: bool):
        self.top, self.invert = top, invert
        # by context: the id that followed last, times 4, plus the confidence from 0 to 3
        self.next1, self.next2 = np.zeros(top + 1, np.int32), np.zeros(1 << _HASH_BITS, np.int32)
        self.before1, self.before2 = np.zeros(strips, np.int64), np.zeros(strips, np.int64)
        self.counts = np.zeros(top + 1, np.int64)
        # hits of order 2, hits of order 1 alone, and neither, for each pair of confidences
        self.outcomes = np.tile(np.array([1, 1, 2]), (16, 1))
        self.ids: list[np.ndarray] = []
        self.results: list[np.ndarray] = []
        self.reweigh()

    def reweigh(self) -> None:
        """Set order 0 to the counts so far, at least 1 for each id, and the mix to the hits so far."""
        seen = max(1, int(self.counts.sum()))
        size = 1 + self.counts * (_TOTAL - self.top - 1) // seen
        size[np.argmax(size)] += _TOTAL - size.sum()
        self.size0 = size.astype(np.uint64)
        self.start0 = (np.cumsum(size) - size).astype(np.uint64)
        if self.invert:
            self.id_at = np.repeat(np.arange(self.top + 1, dtype=np.int32), size)
        share = np.cumsum(self.outcomes, axis=1) * _SHARES // self.outcomes.sum(axis=1, keepdims=True)
        cut2 = np.clip(share[:, 0], 1, _SHARES - 6)
        cut1 = np.clip(share[:, 1], cut2 + 1, _SHARES - 4)
        # starts and sizes of the three intervals, by confidences and result
        self.starts = np.stack([np.zeros(16, np.int64), cut2, cut1], axis=1).astype(np.uint64).ravel()
        self.sizes = np.stack([cut2, cut1 - cut2, _SHARES - cut1], axis=1).astype(np.uint64).ravel()

    def predict(self, n: int) -> None:
        self.at1 = self.before1[:n]
        self.at2 = (self.at1 * 0x1E3779B1 + self.before2[:n] * 0x05EBCA6B) >> 12 & (1 << _HASH_BITS) - 1
        entry1, entry2 = self.next1.take(self.at1), self.next2.take(self.at2)
        self.guess1, self.guess2, self.level1, self.level2 = entry1 >> 2, entry2 >> 2, entry1 & 3, entry2 & 3
        self.kind = _KINDS.take(self.level2 * 4 + self.level1)

    def learn(self, ids: np.ndarray, hit1: np.ndarray, hit2: np.ndarray, interval: np.ndarray, step: int) -> None:
        """Confidence grows with a hit and halves with a miss; a doubtful guess gives way to the new id."""
        for hit, guess, level, nexts, at in ((hit1, self.guess1, self.level1, self.next1, self.at1),
                                             (hit2, self.guess2, self.level2, self.next2, self.at2)):
            nexts[at] = np.where(level < 2, ids, guess) * 4 + _LEVELS.take(level + hit * 4)
        self.before2[:len(ids)] = self.at1
        self.before1[:len(ids)] = ids
        self.ids.append(ids)
        self.results.append(interval)
        if step & (step + 1) == 0 or step % 32 == 31:  # after 1, 2, 4, 8, 16, then every 32 steps
            self.counts += np.bincount(np.concatenate(self.ids), minlength=self.top + 1)
            self.outcomes += np.bincount(np.concatenate(self.results), minlength=48).reshape(16, 3)
            self.ids, self.results = [], []
            self.reweigh()


def _shape(n: int) -> tuple[int, int, int]:
    """Strips, steps, and how many strips have an id in the last step; these come first."""
    strips = max(1, -(-n // STEPS))
    steps = -(-n // strips)
    return strips, steps, n - (steps - 1) * strips


def encode(ids: np.ndarray, top: int) -> bytes:
    """One block from ids between 0 and ``top`` (below 2^17)."""
    if top >= 1 << 17 or (len(ids) and (ids.min() < 0 or ids.max() > top)):
        raise ValueError("ids must lie between 0 and top, and top below 2^17")
    n, check = len(ids), zlib.crc32(ids.astype("<u4").tobytes())
    if not n:
        return struct.pack("<4sIII", MAGIC, 0, 0, check)
    strips, steps, last = _shape(n)
    table = np.zeros((steps, strips), np.int32)
    table[:, :last] = ids[:last * steps].reshape(last, steps).T
    table[:steps - 1, last:] = ids[last * steps:].reshape(strips - last, steps - 1).T
    model = Mixer(top, strips, invert=False)
    low, width = np.zeros(strips, np.uint64), np.full(strips, _FULL)
    digits, given = np.zeros((steps + 2, strips), np.uint64), np.zeros((steps + 2, strips), bool)
    for step in range(steps):
        m = strips if step < steps - 1 else last
        now = table[step, :m]
        model.predict(m)
        hit1, hit2 = model.guess1 == now, model.guess2 == now
        interval = model.kind + _RESULTS.take(hit2 * np.uint8(2) + hit1)
        unit = width[:m] >> np.uint64(_SHARE_BITS)
        lo, w = low[:m] + unit * model.starts.take(interval), unit * model.sizes.take(interval)
        rest = np.flatnonzero(~(hit1 | hit2))
        word, unit = now.take(rest), w.take(rest) >> np.uint64(_COUNT_BITS)
        lo[rest] += unit * model.start0.take(word)
        w[rest] = unit * model.size0.take(word)
        out = w < _LEAST
        digits[step, :m], given[step, :m] = lo >> _31, out
        low[:m] = np.where(out, (lo & _MASK31) << _32, lo)
        width[:m] = np.where(out, w << _32, w)
        model.learn(now, hit1, hit2, interval, step)
    digits[steps], digits[steps + 1], given[steps:] = low >> _31, (low & _MASK31) << np.uint64(1), True
    stream, lengths = digits.T[given.T], given.sum(axis=0)
    while (over := stream >> _32).any():  # carries go to the digit before
        stream &= np.uint64(0xFFFFFFFF)
        stream[:-1] += over[1:]
    return struct.pack("<4sIII", MAGIC, n, strips, check) + lengths.astype("<u2").tobytes() + stream.astype("<u4").tobytes()


def decode(block: bytes, top: int) -> np.ndarray:
    """The ids of one block; raises ValueError if it is damaged."""
    if len(block) < 16:
        raise ValueError("not a block of token ids")
    magic, n, strips, check = struct.unpack_from("<4sIII", block)
    if magic != MAGIC or strips != (_shape(n)[0] if n else 0) or len(block) < 16 + 2 * strips or (len(block) - 2 * strips) % 4:
        raise ValueError("not a block of token ids")
    ids = np.zeros(0, np.int32)
    if n:
        steps, last = _shape(n)[1:]
        lengths = np.frombuffer(block, "<u2", strips, 16).astype(np.int64)
        raw = np.frombuffer(block, "<u4", -1, 16 + 2 * strips).astype(np.uint64)
        if lengths.sum() != len(raw) or lengths.min() < 2:
            raise ValueError("a block of token ids is cut off")
        at = np.cumsum(lengths) - lengths
        # 63 bits come first, so all later digits are read one bit late
        late = np.append((raw[:-1] & np.uint64(1)) << _31 | raw[1:] >> np.uint64(1), np.uint64(0))
        value = raw[at] << _31 | raw[at + 1] >> np.uint64(1)
        at, stop = at + 1, len(late) - 1
        model, width = Mixer(top, strips, invert=True), np.full(strips, _FULL)
        table = np.zeros((steps, strips), np.int32)
        for step in range(steps):
            m = strips if step < steps - 1 else last
            model.predict(m)
            unit = width[:m] >> np.uint64(_SHARE_BITS)
            past2 = value[:m] >= unit * model.starts.take(model.kind + 1)
            past1 = value[:m] >= unit * model.starts.take(model.kind + 2)
            interval = model.kind + past2 + past1
            v, w = value[:m] - unit * model.starts.take(interval), unit * model.sizes.take(interval)
            now = np.where(past2, model.guess1, model.guess2)
            rest = np.flatnonzero(past1)
            unit, inside = w.take(rest) >> np.uint64(_COUNT_BITS), v.take(rest)
            word = model.id_at.take(np.minimum(inside // unit, np.uint64(_TOTAL - 1)).astype(np.int64))
            now[rest] = word
            v[rest] = inside - unit * model.start0.take(word)
            w[rest] = unit * model.size0.take(word)
            more = w < _LEAST
            value[:m] = np.where(more, v << _32 | late.take(np.minimum(at[:m], stop)), v)
            width[:m] = np.where(more, w << _32, w)
            at[:m] += more
            table[step, :m] = now
            model.learn(now, model.guess1 == now, model.guess2 == now, interval, step)
        ids = np.concatenate([table[:, :last].T.ravel(), table[:steps - 1, last:].T.ravel()])
    if zlib.crc32(ids.astype("<u4").tobytes()) != check:
        raise ValueError("a block of token ids is damaged")
    return ids
