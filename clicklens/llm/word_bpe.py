"""Byte-pair encoding of words by merge rounds over many words at once.

The symbols of all words lie in one flat array.  Each round looks up the rank
of every neighbouring pair by binary search in the sorted pairs of the merge
list, finds the lowest rank in each word, and merges there.  A very long word would
need as many rounds as merges; its pairs wait in a heap instead.  Normalising and
cutting words follows the tokenizer file; the merging itself is done here.
"""

from __future__ import annotations

import heapq
import json
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clicklens.llm.tokens import PieceTable
from clicklens.llm.words import words

NO_RANK = np.iinfo(np.int64).max
PAIR = 1 << 32
LONG_WORD = 1_000  # symbols; longer words are merged pair by pair


class WordBpe:
    """Encodes and decodes with a tokenizer file whose merges work on single words with an end mark."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.end_mark: str = model["end_of_word_suffix"] or ""
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.special_text = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        library = Tokenizer.from_file(path)
        self.normalize, self.cut = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        names = {**self.vocabulary, **self.special}
        self.names = np.full(max(names.values()) + 1, b"", object)
        for name, number in names.items():
            self.names[number] = name.encode()
        left, right, merged = (
            np.array(x, np.int64)
            for x in zip(*((self.vocabulary[a], self.vocabulary[b], self.vocabulary[a + b]) for a, b in model["merges"]))
        )
        order = np.argsort(left * PAIR + right)
        self.pairs, self.ranks, self.merged = (left * PAIR + right)[order], order, merged[order]
        # A merge whose result takes part in an earlier merge must be done one at a time.
        first_use = np.full(len(self.names), NO_RANK)
        np.minimum.at(first_use, np.concatenate([left, right]), np.tile(np.arange(len(left)), 2))
        self.alone = first_use[self.merged] <= self.ranks
        self.merges: dict[int, tuple[int, int]] = {}  # rank and result by pair, filled for the first long word
        self.table = PieceTable(self._encode)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to the symbols of words; `word` numbers the word of each symbol, ascending."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        sizes = np.bincount(word)
        for k in np.flatnonzero(sizes > LONG_WORD).tolist():
            merged = self.merge_long(symbols[word == k].tolist())
            done.append((merged, np.full(len(merged), k)))
        short = sizes[word] <= LONG_WORD
        symbols, word = symbols[short], word[short]
        while len(symbols) > 1:
            keys = symbols[:-1] * PAIR + symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            known = (self.pairs[at] == keys) & (word[:-1] == word[1:])
            rank = np.append(np.where(known, self.ranks[at], NO_RANK), NO_RANK)
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(begins, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, begins), sizes)
            live = lowest != NO_RANK
            done.append((symbols[~live], word[~live]))
            symbols, word, rank, lowest, at = symbols[live], word[live], rank[live], lowest[live], np.append(at, 0)[live]
            if not len(symbols):
                break
            hit = np.flatnonzero(rank == lowest)
            # Of overlapping pairs, as in "aaa", every second one is merged, from the left.
            run = np.append(True, np.diff(hit) != 1)
            place = np.arange(len(hit))
            hit = hit[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
            first_in_word = np.append(True, word[hit][1:] != word[hit][:-1])
            hit = hit[first_in_word | ~self.alone[at[hit]]]
            symbols[hit] = self.merged[at[hit]]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            symbols, word = symbols[keep], word[keep]
        done.append((symbols, word))
        word = np.concatenate([w for _, w in done])
        order = np.argsort(word, kind="stable")
        return np.concatenate([s for s, _ in done])[order], word[order]

    def merge_long(self, symbols: list[int]) -> np.ndarray:
        """Apply all merges to one word, the lowest rank first and the leftmost pair among equals.

        After a merge only the two pairs beside it are looked up.
        """
        self.merges = self.merges or dict(zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.merged.tolist())))
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        symbols.append(-1)  # beyond the end; merged symbols are marked the same way
        waiting: list[tuple[int, int, int]] = []

        def look_up(at: int) -> None:
            if at >= 0 and (pair := symbols[at] * PAIR + symbols[after[at]]) in self.merges:
                heapq.heappush(waiting, (self.merges[pair][0], at, pair))

        for at in range(len(symbols) - 1):
            look_up(at)
        while waiting:
            _, at, pair = heapq.heappop(waiting)
            if symbols[at] < 0 or symbols[at] * PAIR + symbols[after[at]] != pair:
                continue
            gone = after[at]
            symbols[at], symbols[gone], after[at] = self.merges[pair][1], -1, after[gone]
            if after[at] < len(before):
                before[after[at]] = at
            look_up(before[at])
            look_up(at)
        whole = np.array(symbols, np.int64)
        return whole[whole >= 0]

    def _encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        symbols: list[int] = []
        word: list[int] = []
        owner: list[int] = []
        for k, piece in enumerate(pieces):
            for part in self.special_text.split(piece.decode()):
                if part in self.special:
                    symbols.append(self.special[part])
                    word.append(len(owner))
                    owner.append(k)
                    continue
                for cut, _ in self.cut(self.normalize(part)) if part else ():
                    own = [self.vocabulary.get(c) for c in cut[:-1]] + [self.vocabulary.get(cut[-1] + self.end_mark)]
                    own = [s for s in own if s is not None]
                    symbols += own
                    word += [len(owner)] * len(own)
                    owner.append(k)
        ids, found = self.merge(np.array(symbols, np.int64), np.array(word, np.int64))
        return ids, np.bincount(np.array(owner, np.int64)[found], minlength=len(pieces)) if len(ids) else np.zeros(len(pieces), np.int64)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text begins (one entry more than texts).

        A null text is encoded as an empty one.  Marks such as the end-of-text
        token are found in texts as the library finds them.
        """
        w = words(column)
        return self.table.texts(w.data, w.starts, w.ends, w.first)

    def decode(self, ids: np.ndarray) -> bytes:
        """The token names with a space between, in UTF-8: the file names no other decoder."""
        return b" ".join(self.names[ids].tolist())


_ENCODERS: dict[str, WordBpe] = {}


def word_bpe(path: str) -> WordBpe:
    """The encoder of a tokenizer file, loaded once in each Python process."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordBpe(path)
    return _ENCODERS[path]
