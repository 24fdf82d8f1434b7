"""Phrases against a count of every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from roadtally.llm.phrases import _ratio, strongest_phrases

SCHEMA = "doc_id long, text string, lang string, phrase string"


def plain_phrases(rows, best: int, least: int) -> set[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, n in counts.items():
        total = sum(v for k, v in n.items() if len(k) == 1)
        often = {k: v for k, v in n.items() if len(k) > 1 and v >= least}
        scored = []
        for words, a in often.items():
            inside = (k for k in often if len(k) > len(words) and any(k[i:i + len(words)] == words for i in range(len(k))))
            if not any(100 * often[k] >= 80 * a for k in inside):
                cuts = [(2_000_000 * a // (n[words[:i]] + n[words[i:]]), i, n[words[:i]], n[words[i:]]) for i in range(1, len(words))]
                score, _, left, right = min(cuts)
                scored.append((-score, -a, " ".join(words).encode(), left, right))
        found |= {(lang, rank, p.decode(), -a, left, right, total, -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:best], 1)}
    return found


@pytest.mark.parametrize("best", [3, 40, 2000])
def test_phrases_equal_a_count_of_all(spark, best):
    rng = random.Random(1)
    fixed = ["out of the woods", "the united states of", "New York", "of the", "x y x y", "ñandú à la carte"]
    rows = []
    for at in range(700):
        parts = [rng.choice(fixed) if rng.random() < 0.4 else f"w{int(rng.paretovariate(0.7)) % 60}" for _ in range(25)]
        rows.append((rng.choice(["  ", " ", "\t"]).join(parts[:12]) + rng.choice([", ", " ", "\n", " "]) + " ".join(parts[12:]),
                     ["en", "de", None, "a b"][int(rng.paretovariate(1)) % 4]))
    rows += [(None, "en"), ("", None), (" ,. ", "fr"), ("only once here", "es"), ("a " * 30_000, "long")]
    docs = spark.createDataFrame([(i, t, lang, "x") for i, (t, lang) in enumerate(rows)], SCHEMA)
    got = [tuple(r) for r in strongest_phrases(docs, best, least=5).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_phrases(rows, best, 5)


def test_scores_are_exact_for_large_numbers(spark):
    a, both = 9_007_199_254_740_993, 2 * 9_007_199_254_740_993 + 1
    got = spark.range(1).select(F.lit(a).alias("a"), F.lit(both).cast("decimal(20, 0)").alias("both")).select(_ratio("a", "both")).first()[0]
    assert got == 2_000_000 * a // both == 999_999


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert strongest_phrases(docs).count() == 0
