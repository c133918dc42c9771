"""Packing against exhaustive search and against the tokens themselves. All texts here are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from innsight.llm import packing


def _fewest(items, capacity):
    items, best = sorted(items, reverse=True), [len(items)]

    def place(k, bins):
        if len(bins) >= best[0]:
            return
        if k == len(items):
            best[0] = len(bins)
            return
        for b in {used: b for b, used in enumerate(bins) if used + items[k] <= capacity}.values():
            place(k + 1, [*bins[:b], bins[b] + items[k], *bins[b + 1:]])
        place(k + 1, [*bins, items[k]])

    place(0, [])
    return best[0]


def test_reduction_keeps_the_fewest_sequences():
    rng = random.Random(5)
    for _ in range(400):
        capacity = rng.choice([10, 20, 37])
        items = [rng.randint(1, capacity) if rng.random() < 0.7 else rng.randint(capacity // 3, capacity // 2)
                 for _ in range(rng.randint(0, 8))]
        fixed, left = packing.reduce_instance(Counter(items), capacity)
        assert sum(n for n, _ in fixed) + _fewest(list(left.elements()), capacity) == _fewest(items, capacity)


def test_places_hold_every_piece_once_without_gaps():
    rng = random.Random(6)
    counts = {length: rng.randrange(40) for length in range(1, 65)}
    bins, seen = defaultdict(list), Counter()
    for length, first, last, sequence, each, offset in packing.places(counts, 64):
        for nth in range(first, last):
            bins[sequence + (nth - first) // each].append((offset + (nth - first) % each * length, length))
            seen[length] += 1
    assert seen == +Counter(counts)
    for pieces in bins.values():
        assert [sum(size for _, size in sorted(pieces)[:k]) for k in range(len(pieces))] == [at for at, _ in sorted(pieces)]
        assert sum(size for _, size in pieces) <= 64
    total = sum(length * n for length, n in counts.items())
    assert len(bins) <= 1.03 * total / 64 + 1


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_sequences_give_the_documents_back(spark, vocabulary):
    rng = random.Random(4)
    texts = {k: " ".join(rng.choice(["made", "up", "words", "über", "東京", "<|endoftext|>"]) for _ in range(rng.choice([1, 9, 60, 400])))
             for k in range(60)} | {90: None, 91: "", 92: "long " * 9000, 93: texts_end(63), 94: texts_end(64)}
    rows = [(k, text, "clash") for k, text in texts.items()] + [(1, texts[1], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    got = packing.packed(docs, vocabulary, capacity=64).collect()
    encoder = Tokenizer.from_file(vocabulary)
    encoder.encode_special_tokens = True
    expected = Counter()
    for k, text, _ in rows:
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        first = len(ids) % 64 or 64
        for piece, end in enumerate(range(first, len(ids) + 1, 64)):
            start = max(0, end - 64) if piece else 0
            expected[k, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == expected
    bins = defaultdict(list)
    for r in got:
        bins[r.sequence_id].append((r.offset, r.length))
    for pieces in bins.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64


def texts_end(n: int) -> str:
    """A text of ``n`` tokens."""
    return " the" * n


def test_no_documents(spark, vocabulary):
    assert packing.packed(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
