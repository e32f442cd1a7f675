"""Adaptive range coding of token ids in blocks that are decoded on their own.

Each id is predicted from the two ids before it (order 2), from the one before
it (order 1) and from how often each id has come (order 0).  The shares that the
three predictions get in the code space follow how often predictions of the
same standing came true.  A block is cut into lanes that step together, so each
step codes one id of every lane with a few numpy calls; all lanes teach one model.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 1 << 22
LANES = 16_384
LEAST_STEPS = 64
SHARE_BITS = 26  # the code space has 2^26 parts
ESCAPE_PARTS = 1 << 24  # of which order 0 always keeps these: more than its counts can reach in a block
REFRESH = 4  # steps between updates of the order-0 table
PAIRS = 1 << 18  # slots for pairs of ids
CONFIDENT = 7
TOP, BOTTOM = np.uint64(1 << 48), np.uint64(1 << 32)
WORD = np.uint64(16)
MAGIC = b"IDR2"
HEADER = struct.Struct("<4sIIII")  # magic, ids, id limit, lanes, crc32 of the ids as little-endian 32-bit integers


class Model:
    """What both sides know about the ids so far."""

    def __init__(self, limit: int, lanes: int):
        self.limit = limit
        self.one, self.one_right = np.zeros(limit, np.int64), np.zeros(limit, np.int64)
        self.two, self.two_right = np.zeros(PAIRS, np.int64), np.zeros(PAIRS, np.int64)
        self.counts = np.ones(limit, np.int64)
        self.hits = np.tile(np.array([[1], [1], [4]], np.int64), (CONFIDENT + 1) ** 2)  # order 2, order 1, neither
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.recent: list[np.ndarray] = []
        self.step = 0

    def predict(self) -> None:
        """Set the predicted ids of each lane and the parts of the code space that they get."""
        if self.step % REFRESH == 0:
            if self.recent:
                self.counts += 2 * np.bincount(np.concatenate(self.recent), minlength=self.limit)
                self.recent.clear()
            self.below = np.append(0, np.cumsum(self.counts))
        self.slot = (self.last * 40503 + self.before * 60493 * 31) & (PAIRS - 1)
        self.guess2, self.guess1 = self.two[self.slot], self.one[self.last]
        self.standing = self.two_right[self.slot] * (CONFIDENT + 1) + self.one_right[self.last]
        shares = self.hits * ((1 << SHARE_BITS) - ESCAPE_PARTS) // self.hits.sum(0)
        self.parts2 = shares[0][self.standing]
        self.parts1 = np.where(self.guess1 == self.guess2, 0, shares[1][self.standing])
        self.rest_from = self.parts2 + self.parts1
        self.rest = (1 << SHARE_BITS) - self.rest_from

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First part and number of parts of each lane's id."""
        low = self.rest_from + self.below[ids] * self.rest // self.below[-1]
        high = self.rest_from + self.below[ids + 1] * self.rest // self.below[-1]
        is2, is1 = ids == self.guess2, ids == self.guess1
        low = np.where(is2, 0, np.where(is1, self.parts2, low))
        return low, np.where(is2, self.parts2, np.where(is1, self.rest_from, high)) - low

    def find(self, part: np.ndarray) -> np.ndarray:
        """The id of each lane whose interval holds `part`."""
        ids = np.where(part < self.parts2, self.guess2, self.guess1)
        other = np.flatnonzero(part >= self.rest_from)
        target = ((part[other] - self.rest_from[other] + 1) * self.below[-1] - 1) // self.rest[other]
        order = np.argsort(target)  # ascending targets are found faster
        ids[other[order]] = np.searchsorted(self.below, target[order], "right") - 1
        return ids

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids of one step."""
        is2, is1 = ids == self.guess2, ids == self.guess1
        outcome = np.where(is2, 0, np.where(is1, 1, 2)) * self.hits.shape[1] + self.standing
        self.hits += 8 * np.bincount(outcome, minlength=self.hits.size).reshape(self.hits.shape)
        for guesses, right, at, hit in ((self.two, self.two_right, self.slot, is2), (self.one, self.one_right, self.last, is1)):
            sure = right[at]
            guesses[at] = np.where(hit | (sure > 1), guesses[at], ids)
            right[at] = np.where(hit, np.minimum(sure + 1, CONFIDENT), sure >> 1)
        self.recent.append(ids)
        self.before, self.last = self.last, ids
        self.step += 1


def _lane_lengths(n: int, lanes: int) -> np.ndarray:
    """Steps of each lane; the longer lanes come first."""
    return n // lanes + (np.arange(lanes) < n % lanes)


def encode_block(ids: np.ndarray, limit: int) -> bytes:
    """Code ids under `limit`, at most BLOCK_IDS of them, into one block."""
    ids = np.ascontiguousarray(ids, np.int64)
    if len(ids) > BLOCK_IDS or len(ids) and (ids.min() < 0 or ids.max() >= limit):
        raise ValueError("a block takes at most BLOCK_IDS ids from 0 to the limit")
    lanes = min(LANES, -(-len(ids) // LEAST_STEPS))
    checksum = zlib.crc32(ids.astype("<u4").tobytes())
    header = HEADER.pack(MAGIC, len(ids), limit, lanes, checksum)
    if not lanes:
        return header
    lengths = _lane_lengths(len(ids), lanes)
    starts = np.cumsum(lengths) - lengths
    model = Model(limit, lanes)
    low, wide = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    sent: list[tuple[np.ndarray, np.ndarray]] = []
    with np.errstate(over="ignore"):
        for step in range(int(lengths[0])):
            live = int(np.searchsorted(-lengths, -step, "left"))  # lanes longer than `step`
            now = np.zeros(lanes, np.int64)
            now[:live] = ids[starts[:live] + step]
            model.predict()
            start, size = model.interval(now)
            part = wide >> np.uint64(SHARE_BITS)
            low += start.astype(np.uint64) * part
            wide = size.astype(np.uint64) * part
            _renormalise(low, wide, lambda at: sent.append((at, (low[at] >> np.uint64(48)).astype("<u2"))))
            model.learn(now)
        for shift in (48, 32, 16, 0):
            sent.append((np.arange(lanes), (low >> np.uint64(shift)).astype("<u2")))
    lane = np.concatenate([x for x, _ in sent])
    stream = np.concatenate([x for _, x in sent])[np.argsort(lane, kind="stable")]
    return header + np.bincount(lane, minlength=lanes).astype("<u4").tobytes() + stream.tobytes()


def _renormalise(low: np.ndarray, wide: np.ndarray, shift_out) -> None:
    """Shift settled 16-bit words out until every range is wide enough again."""
    at = np.flatnonzero(((low ^ (low + wide)) < TOP) | (wide < BOTTOM))
    while len(at):
        own_low, own_wide = low[at], wide[at]
        cut = (own_low ^ (own_low + own_wide)) >= TOP
        own_wide[cut] = (~own_low[cut] + np.uint64(1)) & (BOTTOM - np.uint64(1))
        shift_out(at)
        own_low, own_wide = own_low << WORD, own_wide << WORD
        low[at], wide[at] = own_low, own_wide
        at = at[((own_low ^ (own_low + own_wide)) < TOP) | (own_wide < BOTTOM)]


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; raises ValueError if they don't match its checksum."""
    magic, n, limit, lanes, checksum = HEADER.unpack_from(block)
    if magic != MAGIC:
        raise ValueError("not a block of coded ids")
    ids = np.zeros(n, np.int64)
    if lanes:
        words = np.frombuffer(block, "<u4", lanes, HEADER.size).astype(np.int64)
        stream = np.append(np.frombuffer(block, "<u2", offset=HEADER.size + 4 * lanes).astype(np.uint64), np.zeros(4, np.uint64))
        at = np.cumsum(words) - words
        code = np.zeros(lanes, np.uint64)
        for _ in range(4):
            code = (code << WORD) | stream[at]
            at += 1
        lengths = _lane_lengths(n, lanes)
        starts = np.cumsum(lengths) - lengths
        model = Model(limit, lanes)
        low, wide = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)

        def shift_in(lane: np.ndarray) -> None:
            code[lane] = (code[lane] << WORD) | stream[np.minimum(at[lane], len(stream) - 1)]
            at[lane] += 1

        with np.errstate(over="ignore"):
            for step in range(int(lengths[0])):
                live = int(np.searchsorted(-lengths, -step, "left"))
                model.predict()
                part = wide >> np.uint64(SHARE_BITS)
                found = np.minimum((code - low) // part, np.uint64((1 << SHARE_BITS) - 1)).astype(np.int64)
                now = np.minimum(model.find(found), limit - 1)  # damaged blocks can lead beyond; their checksum fails
                now[live:] = 0
                start, size = model.interval(now)
                low += start.astype(np.uint64) * part
                wide = size.astype(np.uint64) * part
                _renormalise(low, wide, shift_in)
                model.learn(now)
                ids[starts[:live] + step] = now[:live]
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("the ids don't match the checksum of their block")
    return ids
