"""Word arrays, repeats, token ids and coding against plain Python; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clicklens.llm.neighbours import best_scores
from clicklens.llm.packing import plan
from clicklens.llm.range_coder import decode_block, encode_block
from clicklens.llm.repetition import longest_repeats
from clicklens.llm.tokens import byte_level_encoder
from clicklens.llm.toxicity import segments
from clicklens.llm.word_bpe import word_bpe
from clicklens.llm.words import hashes, words

PARTS = [*"abcde", " ", "  ", "\n", " ", "\t", "　", "'s", "don't", "12", "!!", "é", "<|endoftext|>", "\r\n",
         "漢", "́", "\x1c", "\x85", " the", "​", "\x00", "ΑΣ", "İ", "aaaa", "\U0001f600", "½"]


def texts(n, seed=5):
    draw = random.Random(seed)
    return ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 12))) for _ in range(n)]


def test_longest_repeats_match_every_pair_of_positions():
    draw = random.Random(1)
    for _ in range(60):
        some = [" ".join(draw.choice(["a", "b", "c\nd", ""]) for _ in range(draw.randint(0, 14))) for _ in range(4)]
        w = words(pa.array([*some, None]))
        found = longest_repeats(hashes(w.data, w.starts, w.ends), w.texts)
        for t, text in enumerate(some):
            own = re.findall(r"[^\x20\x09-\x0D]+", text)
            assert len(own) == w.first[t + 1] - w.first[t]
            for i in range(len(own)):
                others = [j for j in range(len(own)) if j != i]
                same = [next((k for k in range(len(own)) if max(i, j) + k >= len(own) or own[i + k] != own[j + k]), 0) for j in others]
                assert found[w.first[t] + i] == max(same, default=0)


def test_byte_level_ids_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, some = Tokenizer.from_file(path), texts(3000)
    ids, begins = byte_level_encoder(path)(pa.array([*some, None]))
    for k, text in enumerate(some):
        assert ids[begins[k] : begins[k + 1]].tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
    assert begins[-1] == begins[-2]


def test_word_ids_and_decoding_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, some = Tokenizer.from_file(path), texts(3000, seed=6)
    ids, begins = word_bpe(path).encode(pa.array(some))
    for k, text in enumerate(some):
        own, expected = ids[begins[k] : begins[k + 1]], library.encode(text, add_special_tokens=False).ids
        assert own.tolist() == expected, repr(text)
        assert word_bpe(path).decode(own).decode() == library.decode(expected, skip_special_tokens=False)


def test_very_long_words_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    draw = random.Random(12)
    some = ["".join(draw.choices("abcdeinorst", k=200_000)), "a" * 5001, "short " + "ab" * 3000 + " words", "the" * 1500]
    ids, begins = word_bpe(path).encode(pa.array(some))
    for k, text in enumerate(some):
        assert ids[begins[k] : begins[k + 1]].tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("n", [0, 1, 63, 64, 65, 1000, 20_000])
def test_coded_blocks_round_trip_and_notice_damage(n):
    draw = np.random.default_rng(n)
    for limit in (1, 2, 50_257):
        for ids in (draw.integers(0, limit, n), np.minimum(draw.zipf(1.3, n), limit) - 1, np.zeros(n, int)):
            assert (decode_block(encode_block(ids, limit)) == ids).all()
    if n >= 1000:
        block = bytearray(encode_block(draw.integers(0, 50_257, n), 50_257))
        block[len(block) // 2] ^= 1
        with pytest.raises(ValueError):
            decode_block(bytes(block))


def test_plan_places_every_piece_once_without_gaps():
    draw = random.Random(3)
    for _ in range(150):
        capacity = draw.choice([10, 37, 64])
        counts = {draw.randint(1, capacity): draw.randint(1, 20) for _ in range(draw.randint(0, 20))}
        ranks, sequences = {}, {}
        for length, low, high, sequence, offset in plan(counts, capacity):
            ranks.setdefault(length, []).extend(range(low, high))
            for k in range(high - low):
                sequences.setdefault(sequence + k, []).append((offset, length))
        assert {length: sorted(r) for length, r in ranks.items()} == {length: list(range(n)) for length, n in counts.items()}
        for pieces in sequences.values():
            ends = np.cumsum([length for _, length in sorted(pieces)])
            assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1].tolist()] and ends[-1] <= capacity


def test_cover_trees_find_what_all_products_show():
    draw = np.random.default_rng(0)
    for n, m, d in ((1, 1, 2), (5, 3, 3), (2000, 300, 3)):
        rows = draw.integers(-5, 6, (n, d)).astype(float)
        rows[::3] = rows[0]
        ids = np.arange(n) * 2
        found, scores = best_scores(rows[:m], ids[:m], rows, ids, 5)
        every = rows[:m] @ rows.T
        every[ids[:m, None] == ids[None]] = -np.inf
        best = np.lexsort((np.broadcast_to(ids, every.shape), -every), axis=1)[:, : min(5, n - 1)]
        assert (found[:, : min(5, n - 1)] == ids[best]).all() and (found[:, n - 1 :] == -1).all()


def test_segments_equal_repeated_search_for_the_best_span():
    def best_first(scores, at=0):
        spans = [(sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        total, _, i, j = max(spans, default=(0, 0, 0, 0))
        return best_first(scores[:i], at) + [(i + at, j + at)] + best_first(scores[j:], at + j) if total > 0 else []

    draw = random.Random(2)
    for _ in range(400):
        scores = [draw.choice([-3, -2, -1, 1, 2, 3]) + draw.random() / 100 for _ in range(draw.randint(0, 12))]
        assert [x[:2] for x in segments(np.array(scores))] == best_first(scores)


def test_segments_of_long_texts():
    def best(scores, at):
        """The best span by running totals, then those on both sides of it."""
        total = np.append(0.0, np.cumsum(scores))
        gain = total[1:] - np.minimum.accumulate(total)[:-1]
        if not len(scores) or gain.max() <= 0:
            return []
        end = int(gain.argmax()) + 1
        start = int(total[:end].argmin())
        return [*best(scores[:start], at), (at + start, at + end), *best(scores[end:], at + end)]

    scores = np.random.default_rng(5).normal(-0.2, 1, 4000)
    assert [x[:2] for x in segments(scores)] == best(scores, 0)
    falling = np.tile([1.0, -1.5], 100_000)  # no segment joins another
    assert len(segments(falling)) == 100_000 and len(segments(-falling[::-1] + 0.1)) > 0
