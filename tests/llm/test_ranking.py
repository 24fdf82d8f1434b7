"""Ranked search against scores computed document by document."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from roadtally.llm import ranking
from roadtally.llm.ranking import best_documents, term_values, term_weight, terms_of

TERMS = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def plain_terms(text: str | None) -> list[str]:
    return TERMS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(texts: dict, items: dict, best: int) -> set[tuple]:
    held = {name: Counter(plain_terms(text)) for name, text in texts.items()}
    held = {name: counts for name, counts in held.items() if counts}
    documents, terms = len(held), sum(sum(c.values()) for c in held.values())
    rows = set()
    for item, text in items.items():
        scored = []
        for name, counts in held.items():
            middle = 100 - 50 + 50 * sum(counts.values()) * documents // terms
            scored.append((-sum(term_weight(documents, sum(t in c for c in held.values()))
                                * (1_000_000_000 * counts[t] // (1000 * counts[t] + 20 * middle))
                                for t in set(plain_terms(text)) if counts[t]), name))
        found = sorted(row for row in scored if row[0] < 0)[:best]
        rows |= {(item, rank, name, -score) for rank, (score, name) in enumerate(found, 1)}
    return rows


def test_terms_are_runs_of_letters_digits_and_characters_beyond_ascii():
    texts = ["Ärger über A-B_c3's ÉTÉ x y", None, "", "\x00\x7f[]`{}", "über" * 3000, "STRASSE straße"]
    assert [[t.decode() for t in terms_of(text)] for text in texts] == [plain_terms(text) for text in texts]


def test_ranking_equals_scores_of_all_documents(spark, monkeypatch):
    monkeypatch.setattr(ranking, "TREE", 128)
    rng = random.Random(2)
    # A few words are in most texts, most words in few; many texts are repeated, so scores tie.
    word = lambda: f"t{int(rng.paretovariate(0.6)) % 700}"
    texts = {i: " ".join(word() for _ in range(rng.choice([1, 5, 40, 90]))) for i in range(1, 900)}
    texts |= {i: texts[i - 900] for i in range(901, 1200)} | {1300: None, 1301: "", 1302: "...", 1303: "t1 " * 20_000}
    items = {1: " ".join(texts[7].split()[:30]), 2: "T1 t1", 3: "nowhere", 4: None, 5: "", 6: " ".join(word() for _ in range(60))}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, rank string").repartition(3)
    benchmark = spark.createDataFrame(list(items.items()), "item_id int, text string")
    got = best_documents(docs, benchmark, best=20)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_ranking(texts, items, 20)


def test_balls_are_left_out_and_nothing_is_lost():
    rng = np.random.default_rng(4)
    topics = np.sort(rng.integers(0, 40, 2000))
    terms = np.concatenate([np.sort(rng.choice(25, 10, replace=False)) + 25 * t for t in topics])
    counts = rng.integers(1, 5, len(terms))
    values = term_values(counts, np.full(len(terms), 30), 2000, 60_000)
    tree = ranking.BallTree(np.arange(0, len(terms) + 1, 10), terms, values, 1000)
    weights = np.zeros(1000, np.int64)
    query = ranking.Query(np.arange(100, 112), np.arange(1000, 1012))
    weights[query.terms] = query.weights
    scores = np.add.reduceat(values * weights[terms], np.arange(0, len(terms), 10))
    visited = []

    class Noted(dict):
        def __getitem__(self, node):
            visited.append(node)
            return super().__getitem__(node)

    tree.leaves = Noted(tree.leaves)
    rows, found = tree.best(query, weights, 10)
    want = np.lexsort([np.arange(2000), -scores])[:10]
    assert rows.tolist() == want.tolist() and found.tolist() == scores[want].tolist()
    assert len(visited) < len(tree.leaves) / 4


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert [tuple(r)[:3] for r in best_documents(docs, items).collect()] == [(1, 1, 1)]
    assert best_documents(docs.where("false"), items).count() == best_documents(docs, items.where("false")).count() == 0
