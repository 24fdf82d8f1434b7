"""Fingerprint groups against a plain comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from roadtally.llm.fingerprints import close_pairs, fingerprint_links, joining_links, similar_fingerprints

SCHEMA = "doc_id long, text string, component_id string, print string, id long"


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], radius: int) -> dict[int, int]:
    group = {name: name for name in prints}
    for a in sorted(prints):
        for b in sorted(prints):
            if a < b and (prints[a] ^ prints[b]).bit_count() <= radius:
                low, high = sorted((group[a], group[b]))
                group = {name: low if g == high else g for name, g in group.items()}
    return group


def test_groups_equal_a_plain_search(spark):
    rng = random.Random(7)
    base = [f"w{rng.randrange(5000)}" for _ in range(400)]
    texts = [None, "", " \n", "One two", "one TWO", "é" * 3000, *[" ".join(f"{i}x{at}" for at in range(i)) for i in range(1, 30)]]
    for changes in range(40):
        near = list(base)
        for _ in range(changes % 6):
            near[rng.randrange(400)] = f"new{changes}"
        texts.append(" ".join(near))
    docs = spark.createDataFrame([(i, t, "x", "y", 0) for i, t in enumerate(texts, 1)], SCHEMA)
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts, 1)}
    want = plain_groups(prints, 4)
    rows = similar_fingerprints(docs).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in rows} == {i: (prints[i], want[i]) for i in prints}
    assert all(len(r.fingerprint) == 16 for r in rows) and len(set(want.values())) < len(want)


def test_no_close_pair_is_missed():
    rng = np.random.default_rng(3)
    some = rng.integers(0, 1 << 63, 3000, np.uint64)
    near = some[:1500] ^ (np.uint64(1) << rng.integers(0, 64, 1500, np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 1500, np.uint64))
    got = {(int(x), int(y)) for a, b in close_pairs(some, near, 4) for x, y in zip(a, b)}
    want = {(int(x), int(y)) for x, y in zip(*np.nonzero(np.bitwise_count(some[:, None] ^ near) <= 4))}
    assert got == want and len(want) >= 1500


def test_a_large_group_gives_few_links():
    everyone = np.arange(500)
    pairs = [(np.repeat(everyone, 500), np.tile(everyone, 500))]
    links = [link for a, b in joining_links(500, iter(pairs)) for link in zip(a.tolist(), b.tolist())]
    assert len(links) == 499 and {x for link in links for x in link} == set(range(500))


def test_links_cross_divided_tiles(spark):
    chain = [0]
    for step in range(300):
        chain.append(chain[-1] ^ (0b111 << (step * 3 % 60)))
    prints = spark.createDataFrame([(p,) for p in set(chain)], "print long")
    links = fingerprint_links(prints, radius=3, tile=4).collect()
    group = {p: p for p in set(chain)}
    for a, b in links:
        assert (a ^ b).bit_count() <= 3
        group = {p: group[a] if g == group[b] else g for p, g in group.items()}
    assert len(set(group.values())) == 1


def test_rows_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e", "", "", 0), (5, "a b c d e", "", "", 0), (5, "other words here", "", "", 0),
                                  (None, "nobody else says this at all", "", "", 0)], SCHEMA)
    assert sorted(r.component_id or 0 for r in similar_fingerprints(docs).collect()) == [0, 5, 5, 5]
    assert similar_fingerprints(docs.where("false")).count() == 0
