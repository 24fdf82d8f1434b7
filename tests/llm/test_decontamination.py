"""Benchmark items found by random walks, against an exact search by pieces."""

from __future__ import annotations

import random

import pyarrow as pa

from roadtally.llm.decontamination import SHORTEST, SIMILARITY, ItemIndex


def edited(item: list[str], edits: int, rng: random.Random, vocabulary: list[str]) -> list[str]:
    """The words with so many of them dropped, changed or preceded by another one."""
    words = list(item)
    for at in sorted(rng.sample(range(len(words)), edits), reverse=True):
        other = rng.choice(vocabulary)
        words[at:at + 1] = [[], [other], [other, words[at]]][rng.randrange(3)]
    return words


def test_recall_at_the_least_similarity():
    rng = random.Random(8)
    # Few words, some of them very frequent, as in real texts.
    vocabulary = [f"w{int(rng.paretovariate(0.1)) % 100_000}" for _ in range(20_000)]
    items, texts = [], []
    for number in range(600):
        size = SHORTEST + number % 30
        item = rng.choices(vocabulary, k=size)
        items.append(" ".join(item))
        texts.append(" ".join(rng.choices(vocabulary, k=25) + edited(item, size // 5, rng, vocabulary) + rng.choices(vocabulary, k=25)))
    items, texts = pa.array(items), pa.array(texts)
    exact = {(x.text, x.item) for x in ItemIndex(items, SIMILARITY, shortest=1 << 30).leaks(texts)}
    walked = {(x.text, x.item) for x in ItemIndex(items, SIMILARITY).leaks(texts)}
    assert {(i, i) for i in range(600)} <= exact
    assert walked <= exact and len(walked) >= 0.99 * len(exact)


def test_unchanged_items_are_always_found():
    rng = random.Random(9)
    items = [" ".join(f"x{rng.randrange(5000)}" for _ in range(1 + i % 60)) for i in range(1200)]
    found = {(x.text, x.item): x.edits for x in ItemIndex(pa.array(items), SIMILARITY).leaks(pa.array(items))}
    assert all(found[i, i] == 0 for i in range(1200))
