"""The strongest phrases of each language, found by growing promising word pairs.

Phrases are scored by how often they occur against how often their parts do.
All frequent words and pairs are counted first. A longer phrase can't score
above a bound that its first pair's counts give, so only pairs whose bound
reaches a level are grown to three and four words. The level starts where the
pairs alone suggest and is lowered for each language until its last listed
score is settled, ties included. Counting passes over the texts keep phrases
out by filters of bounded size, which may let some through but lose none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.llm.words import PART, chunks, find_words, lower_case, mix, run_hashes, word_hashes
from roadtally.session import checkpoint_root, ship_package

BEST = 2000             # phrases listed for each language
LEAST = 30              # occurrences of a phrase
LONGEST = 4             # words of a phrase
UNIT = 2_000_000        # a phrase whose parts never occur without it scores half of it
FILTER_BITS = 26        # a filter has 2 ** 26 bits, 8 MB
TOGETHER = 1 << 19      # bytes of text whose phrases are counted at once

BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?\n\v\f\r"]] = True
IN_PHRASE = ~BREAKS
IN_PHRASE[[0x20, 0x09, PART]] = False
ONLY_SPACE = np.arange(256) != 0x20

ROWS = "lang string, phrase string, n long"


class Pieces(NamedTuple):
    """The words of some texts, and the phrases that start at each."""

    data: np.ndarray        # the words, each followed by one space
    start: np.ndarray       # where each word starts there, and the end
    hashes: np.ndarray      # of the words
    joined: np.ndarray      # whether a word and the next stand in one piece of one text
    lang: np.ndarray        # the number of each word's language

    def phrases(self, size: int) -> np.ndarray:
        """The words at which a phrase of ``size`` words starts."""
        inside = np.ones(max(0, len(self.hashes) - size + 1), bool)
        for step in range(size - 1):
            inside &= self.joined[step:step + len(inside)]
        return np.flatnonzero(inside)


def find_pieces(texts: pa.Array, lang_of: np.ndarray) -> Pieces:
    words = lower_case(find_words(texts, IN_PHRASE))
    sizes = words.end - words.start
    start = np.concatenate([[0], np.cumsum(sizes + 1)])
    data = np.full(start[-1], 0x20, np.uint8)
    data[np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)] = words.data[IN_PHRASE[words.data]]
    text_of = words.texts()
    before = np.cumsum(BREAKS[words.data])
    joined = (before[words.end[:-1] - 1] == before[words.start[1:]]) & (text_of[1:] == text_of[:-1])
    return Pieces(data, start, word_hashes(words), joined, lang_of[text_of])


def slices(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The strings that lie between these places of UTF-8 ``data``."""
    sizes = end - start
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    taken = data[np.repeat(start - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(taken)).cast(pa.string())


def _lang_key(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def keys(langs: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each phrase of ``size`` words; ``langs`` has a hash of the language for each."""
    return mix(run_hashes(hashes, size) ^ (langs[:max(0, len(hashes) - size + 1)] + np.uint64(size)))


class PhraseFilter:
    """A set of phrases as bits of bounded number: it knows every phrase of the set, and few others."""

    def __init__(self, phrases: DataFrame, bits: int = FILTER_BITS):
        def places(batches):
            for batch in batches:
                words = find_words(batch.column("phrase"), ONLY_SPACE)
                hashes, sizes = word_hashes(words), np.diff(words.first)
                langs = np.array([_lang_key(x) for x in batch.column("lang").to_pylist()], np.uint64)
                found = np.zeros(len(sizes), np.uint64)
                for size in np.unique(sizes):
                    own = np.flatnonzero(sizes == size)
                    found[own] = keys(np.repeat(langs, sizes), hashes, size)[words.first[own]]
                found >>= np.uint64(64 - bits)
                yield pa.RecordBatch.from_arrays([pa.array((found >> np.uint64(6)).astype(np.int64)),
                                                  pa.array((np.uint64(1) << (found & np.uint64(63))).view(np.int64))], ["place", "mask"])

        rows = phrases.select("lang", "phrase").mapInArrow(places, "place long, mask long")
        rows = rows.groupBy("place").agg(F.bit_or("mask").alias("mask")).toArrow()
        self.bits = bits
        self.words = np.zeros(1 << (bits - 6), np.uint64)
        self.words[rows["place"].to_numpy()] = rows["mask"].to_numpy().view(np.uint64)

    def holds(self, found: np.ndarray) -> np.ndarray:
        found = found >> np.uint64(64 - self.bits)
        return (self.words[(found >> np.uint64(6)).astype(np.int64)] >> (found & np.uint64(63)) & np.uint64(1)).astype(bool)


def count_phrases(docs: DataFrame, sizes: list[int], wanted: Callable[[int, Callable[[int], np.ndarray]], np.ndarray | bool],
                  least: int = LEAST) -> DataFrame:
    """(lang, phrase, n) of all phrases of these numbers of words that occur ``least`` times or more.

    ``wanted(size, keys)`` tells which of the phrases of ``size`` words, one for
    each word that one may start at, to count; ``keys(k)`` gives the hashes of
    all runs of k words. A null phrase has the number of all words.
    """
    def count(batches):
        for part in chunks(batches, limit=TOGETHER):
            names = part.column("lang").dictionary_encode()
            langs = np.array([_lang_key(x) for x in names.dictionary.to_pylist()], np.uint64)
            pieces = find_pieces(part.column("text"), names.indices.to_numpy())
            if not len(pieces.hashes):
                continue
            known = {}

            def keys_of(size, pieces=pieces, langs=langs, known=known):
                if size not in known:
                    known[size] = keys(langs[pieces.lang], pieces.hashes, size)
                return known[size]

            if 1 in sizes:
                own = np.bincount(pieces.lang)
                yield pa.RecordBatch.from_arrays([names.dictionary.take(pa.array(np.flatnonzero(own))),
                                                  pa.nulls(np.count_nonzero(own), pa.string()), pa.array(own[own > 0])],
                                                 ["lang", "phrase", "n"])
            for size in sizes:
                at = pieces.phrases(size)
                chosen = wanted(size, keys_of)
                at = at if chosen is True else at[chosen[at]]
                _, first, n = np.unique(keys_of(size)[at], return_index=True, return_counts=True)
                at = at[first]
                yield pa.RecordBatch.from_arrays(
                    [names.dictionary.take(pa.array(pieces.lang[at])),
                     slices(pieces.data, pieces.start[at], pieces.start[at + size] - 1), pa.array(n)], ["lang", "phrase", "n"])

    return docs.mapInArrow(count, ROWS).groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(
        (F.col("n") >= least) | F.col("phrase").isNull())


def _ratio(whole: str, parts: str) -> Column:
    """floor(UNIT * whole / parts), exact for any 64-bit numbers."""
    return F.expr(f"cast({UNIT}L * cast({whole} as decimal(19, 0)) div ({parts}) as long)")


def score_phrases(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` (lang, phrase, n) with the score, l and r of their lowest-scoring cut.

    ``unknown`` lists the parts whose number ``counts`` (lang, phrase, n) lacks; those cuts are left out.
    """
    words = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", "n", words.alias("words")).select(
        "lang", "phrase", "n", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut")).select(
        "lang", "phrase", "n", "cut", F.expr("array_join(slice(words, 1, cut), ' ')").alias("left"),
        F.expr("array_join(slice(words, cut + 1, size(words)), ' ')").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side], "left")
    whole = F.expr("cast(l as decimal(19, 0)) + r")
    cuts = cuts.withColumn("both", whole).withColumn("score", _ratio("n", "both"))
    lowest = F.min(F.when(F.col("both").isNotNull(), F.struct("score", "cut", "l", "r"))).alias("lowest")
    unknown = F.array_distinct(F.flatten(F.collect_list(F.expr(
        "filter(array(if(l is null, left, null), if(r is null, right, null)), x -> x is not null)")))).alias("unknown")
    return cuts.groupBy("lang", "phrase", "n").agg(lowest, unknown).select(
        "lang", "phrase", "n", "lowest.score", "lowest.l", "lowest.r", "unknown")


def _parts_within(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, longer): the shorter phrases of two words or more within ``phrases``, and the most frequent holder's number."""
    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), "
                   "i -> array_join(slice(words, i, k), ' '))))")
    longer = phrases.withColumn("words", F.split("phrase", " ")).where("size(words) > 2")
    return longer.select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))


def _grown(docs: DataFrame, words: DataFrame, pairs: DataFrame, levels: DataFrame, least: int) -> DataFrame:
    """All phrases that score their language's level or more, scored, without those that a longer phrase covers."""
    leveled = pairs.join(levels, "lang", "left").withColumn("level", F.coalesce("level", F.lit(0)))
    first = words.select("lang", F.col("phrase").alias("first"), F.col("n").alias("of_first"))
    leveled = leveled.withColumn("first", F.substring_index("phrase", " ", 1)).join(first, ["lang", "first"])
    bound = leveled.withColumn("most", F.expr("cast(of_first as decimal(19, 0)) + n")).where(_ratio("n", "most") >= F.col("level"))
    frequent, growing = PhraseFilter(pairs), PhraseFilter(bound)

    def grows(size, keys_of):
        pair = keys_of(2)
        known, promising = frequent.holds(pair), growing.holds(pair)
        steps = [slice(step, len(pair) - size + 2 + step) for step in range(size - 1)]
        return np.logical_and.reduce([known[s] for s in steps]) & np.logical_or.reduce([promising[s] for s in steps])

    longer = count_phrases(docs, list(range(3, LONGEST + 1)), grows, least).checkpoint()
    counts = words.union(pairs.select("lang", "phrase", "n")).union(longer)

    def reaching(scored):
        return scored.join(levels, "lang", "left").where(F.col("score") >= F.coalesce("level", F.lit(0))).drop("level")

    scored = reaching(score_phrases(longer, counts)).checkpoint()
    # A part that no growing pair belongs to has not been counted yet.
    missing = scored.select("lang", F.explode("unknown").alias("phrase")).distinct().checkpoint()
    if not missing.isEmpty():
        asked = PhraseFilter(missing)
        more = count_phrases(docs, [3], lambda size, keys_of: asked.holds(keys_of(size)), least)
        more = more.join(missing, ["lang", "phrase"], "left_semi").join(longer, ["lang", "phrase"], "left_anti")
        scored = reaching(score_phrases(scored.select("lang", "phrase", "n"), counts.union(more)))
    found = reaching(pairs).select("lang", "phrase", "n", "score", "l", "r").union(scored.drop("unknown"))
    return found.join(_parts_within(longer), ["lang", "phrase"], "left").where("longer is null or 5 * longer < 4 * n").drop("longer")


def strongest_phrases(docs: DataFrame, best: int = BEST, least: int = LEAST, lang_column: str = "lang",
                      text_column: str = "text") -> DataFrame:
    """Each language's ``best`` phrases of 2 to 4 words: lang, rank, phrase, a, l, r, n and score.

    Letters A-Z count as lower case; a phrase doesn't reach over ``.,;:!?`` or
    a line's end. ``a`` is how often it occurs, at least ``least`` times, ``l``
    and ``r`` how often the parts of its weakest cut do, ``n`` the number of
    words in the language, and the score 2,000,000 a / (l + r), rounded down.
    Phrases of which a longer one makes up 80 % are left out. Equal scores are
    ranked by a, then by the phrase. A null language reads as ``und``; null
    texts hold nothing. Languages without frequent phrases have no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    docs = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    counted = count_phrases(docs, [1], lambda size, keys_of: True, least).checkpoint()
    totals = counted.where("phrase is null").select("lang", F.col("n").alias("words"))
    words = counted.where("phrase is not null")
    frequent = PhraseFilter(words)

    def of_frequent(size, keys_of):
        known = frequent.holds(keys_of(1))
        return known[:-1] & known[1:]

    pairs = score_phrases(count_phrases(docs, [2], of_frequent, least), words).drop("unknown").checkpoint()
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    reach, done = 2 * best, []
    while True:
        # The score of the pair at place ``reach``; languages with fewer pairs have no level and are grown whole.
        levels = pairs.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= reach).where(
            F.col("place") == reach).select("lang", F.col("score").alias("level")).checkpoint()
        found = _grown(docs, words, pairs, levels, least).checkpoint()
        reached = found.groupBy("lang").count()
        # Only languages with thousands of frequent pairs have a level, so these are few.
        open_langs = [r.lang for r in levels.join(reached, "lang", "left").where(
            F.coalesce("count", F.lit(0)) < best).select("lang").collect()]
        done.append(found.where(~F.col("lang").isin(open_langs)))
        if not open_langs:
            break
        docs, pairs = (frame.where(F.col("lang").isin(open_langs)) for frame in (docs, pairs))
        reach *= 8
    ranked = reduce(DataFrame.union, done).withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "l", "r",
                                              F.col("words").alias("n"), "score")
