"""Token ids of many texts, with each distinct stretch of text encoded once.

A text is cut before each run of white space.  Byte-level and word tokenizers
never join what lies on both sides of such a cut, so encoding the distinct
pieces and putting them together gives the ids of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clicklens.llm.words import WHITE, Words, hashes, runs, words

#: White space outside ASCII, as UTF-8: U+0085, U+00A0, U+1680, U+2000-200A, U+2028-2029, U+202F, U+205F, U+3000.
WIDE_SPACE = re.compile(
    rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"
)
MOST_KEPT = 2_000_000


class PieceTable:
    """Ids of byte strings, kept by a 64-bit hash until there are more than MOST_KEPT."""

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.keys, self.starts, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def rows(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where each byte range stands in `starts` and `counts`; new ones are encoded first."""
        coded = pa.array(hashes(data, starts, ends)).dictionary_encode()  # numbered as they first appear
        found, inverse = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        first = np.flatnonzero(np.diff(np.maximum.accumulate(inverse), prepend=-1))
        if len(self.keys) + len(found) > MOST_KEPT:
            self.clear()
        rising = np.argsort(found)  # ascending keys are found and put in place faster
        sought, first = found[rising], first[rising]
        at = np.searchsorted(self.keys, sought)
        new = np.ones(len(sought), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != sought[inside]
        if new.any():
            whole = data.tobytes()
            ids, counts = self.encode([whole[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            begin = len(self.ids) + np.cumsum(counts) - counts
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
            self.keys = np.insert(self.keys, at[new], sought[new])
            self.starts = np.insert(self.starts, at[new], begin)
            self.counts = np.insert(self.counts, at[new], counts)
            at += np.cumsum(new) - new
        row = np.empty(len(found), np.int64)
        row[rising] = at
        return row[inverse]

    def texts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end and where each begins; text t has the ranges from first[t]."""
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(first), np.int64)
        rows = self.rows(data, starts, ends)
        counts = self.counts[rows]
        ids = self.ids[np.repeat(self.starts[rows], counts) + runs(counts)]
        return ids, np.append(0, np.cumsum(counts))[first]


def stretches(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and first per text of words with the white space before them; the last may be only white space.

    A text with white space outside ASCII is one stretch.
    """
    wide = {int(np.searchsorted(w.offsets, m.start(), "right")) - 1 for m in WIDE_SPACE.finditer(w.data.tobytes())}
    ends = w.ends
    if wide:
        ends = ends[~np.isin(w.texts, np.fromiter(wide, np.int64))]
    cut = np.zeros(len(w.data) + 1, bool)
    cut[ends] = cut[w.offsets[1:]] = True
    ends = np.flatnonzero(cut[1:]) + 1
    text = np.searchsorted(w.offsets, ends, "left") - 1
    starts = np.maximum(np.append(0, ends[:-1]), w.offsets[text]) if len(ends) else ends
    return starts, ends, np.searchsorted(text, np.arange(len(w.offsets)))


class ByteLevelEncoder:
    """Encodes string columns with a byte-level tokenizer file of the tokenizers library."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.widths = np.zeros(max(vocabulary.values()) + 1, np.int64)  # bytes of each token: one character each
        self.widths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.table = PieceTable(self._encode)

    def _encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Many pieces that begin with white space and end without go through the library as one text."""
        whole = b"".join(pieces)
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        white = WHITE[np.frombuffer(whole, np.uint8)]
        together = white[np.append(0, ends[:-1])] & ~white[ends - 1]
        together[np.searchsorted(ends, [m.start() for m in WIDE_SPACE.finditer(whole)], "right")] = False
        joined, alone = np.flatnonzero(together).tolist(), np.flatnonzero(~together).tolist()
        blocks = [joined[k : k + 4096] for k in range(0, len(joined), 4096)] + [[k] for k in alone]
        texts = [b"".join(pieces[k] for k in block).decode() for block in blocks]
        ids, counts = [], np.zeros(len(pieces), np.int64)
        for block, text in zip(blocks, texts):  # one at a time, for a task has one core
            own = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.searchsorted(np.cumsum(self.widths[own]), np.cumsum([len(pieces[k]) for k in block])) + 1
            counts[block] = np.diff(ends, prepend=0)
            ids.append(own)
        flat = np.concatenate(ids) if ids else np.zeros(0, np.uint32)
        order = np.array([k for block in blocks for k in block], np.int64)
        begin = np.empty(len(pieces), np.int64)
        begin[order] = np.cumsum(counts[order]) - counts[order]
        return flat[np.repeat(begin, counts) + runs(counts)], counts

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text begins (one entry more than texts)."""
        w = words(column)
        return self.table.texts(w.data, *stretches(w))


def with_end(ids: np.ndarray, begins: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put `end_id` after each text; `begins` has one entry more than texts, as in the result."""
    n = len(begins) - 1
    out = np.full(len(ids) + n, end_id, np.uint32)
    out[np.arange(len(ids)) + np.repeat(np.arange(n), np.diff(begins))] = ids
    return out, begins + np.arange(n + 1)


_ENCODERS: dict[str, ByteLevelEncoder] = {}


def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """The encoder of a tokenizer file, loaded once in each Python process."""
    if path not in _ENCODERS:
        _ENCODERS[path] = ByteLevelEncoder(path)
    return _ENCODERS[path]
