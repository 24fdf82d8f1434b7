"""Tell a text's language by the order of its most frequent letter groups (Cavnar and Trenkle, 1994)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roadtally.llm.words import chunks
from roadtally.session import ship_package

PROFILE = 300   # ranks of a profile
_BITS = np.int64(21)   # of a code point


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_groups(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The groups of one to three letters of all texts, and where each text's begin.

    Letters count as lower case; zero stands for the edge of a word. A group is
    one whole number made of its code points.
    """
    codes = [np.frombuffer((t or "").lower().encode("utf-32-le", "replace"), np.uint32) for t in texts]
    sizes = np.array([len(c) + 2 for c in codes])
    line = np.zeros(int(sizes.sum()), np.int64)
    for code, start in zip(codes, np.cumsum(sizes) - sizes):
        line[start + 1:start + 1 + len(code)] = np.where(_letters()[code], code, 0)
    one, two = line, np.zeros_like(line)
    two[:-1] = line[:-1] << _BITS | line[1:]
    three = np.zeros_like(line)
    three[:-2] = np.where(line[1:-1] > 0, two[:-2] << _BITS | line[2:], 0)
    edge = two < 0
    edge[:-1] = (line[:-1] == 0) & (line[1:] == 0)
    groups = np.stack([one, np.where(edge | (line == 0), 0, two), three], 1)
    return groups.ravel(), np.r_[0, np.cumsum(sizes)] * 3


def _most_frequent(groups: np.ndarray, size: int) -> np.ndarray:
    values, counts = np.unique(groups[groups > 0], return_counts=True)
    return values[np.lexsort((values, -counts))[:size]]


def language_profiles(labelled: DataFrame, size: int = PROFILE, text_column: str = "text",
                      language_column: str = "lang") -> dict[str, list[int]]:
    """Each language's ``size`` most frequent letter groups, in order, counted over all rows.

    Rows with a null text or language are left out. The result has ``size``
    numbers for each language, however long the texts are.
    """
    ship_package(labelled.sparkSession)

    def count(batches):
        for part in chunks(batches):
            names = part.column("lang").to_numpy(zero_copy_only=False)
            groups, first = letter_groups(part.column("text").to_pylist())
            owner = np.repeat(np.arange(len(names)), np.diff(first))
            for name in set(names):
                values, counts = _tally(groups[(names == name)[owner]])
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(values), pa.string()), pa.array(values),
                                                  pa.array(counts)], ["lang", "letters", "n"])

    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("lang"))
    counts = (rows.dropna().mapInArrow(count, "lang string, letters long, n long")
              .groupBy("lang", "letters").agg(F.sum("n").alias("n")))
    top = counts.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(F.desc("n"), "letters")))
    profiles: dict[str, list[int]] = {}
    for row in top.where(F.col("rank") <= size).orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["letters"])
    return profiles


def _tally(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct groups and their counts; few different letters are counted in a table instead of sorted."""
    groups = groups[groups > 0]
    letters = np.unique(groups[groups < 1 << _BITS])
    base = len(letters) + 1
    if not len(letters) or base ** 3 > 1 << 22:
        return np.unique(groups, return_counts=True)
    place = np.zeros(int(letters[-1]) + 1, np.int64)
    place[letters] = np.arange(1, base)
    mask = np.int64((1 << _BITS) - 1)
    parts = [place[groups >> shift & mask] for shift in (2 * _BITS, _BITS, np.int64(0))]
    dense = (parts[0] * base + parts[1]) * base + parts[2]
    counts = np.bincount(dense)
    found = np.flatnonzero(counts)
    names = np.r_[0, letters]
    return (names[found // base**2] << (2 * _BITS) | names[found // base % base] << _BITS | names[found % base],
            counts[found])


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id, lang_pred and score.

    A text's own profile is compared with each language's by how far every
    letter group is out of place; the least total wins, ties go to the first
    name. ``score`` is 1 for equal profiles and 0 for ones without a common
    group. A text that is null or has no letter gets ``und`` and 0, as does
    every text if there are no profiles. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    names = sorted(profiles)
    known = np.unique(np.concatenate([np.array(profiles[n], np.int64) for n in names] or [np.zeros(0, np.int64)]))
    ranks = np.full((len(known) + 1, len(names)), size, np.int64)
    for at, name in enumerate(names):
        ranks[np.searchsorted(known, profiles[name]), at] = np.arange(len(profiles[name]))

    def guess(texts: list[str | None]) -> Iterator[tuple[str, float]]:
        groups, first = letter_groups(texts)
        for low, high in zip(first, first[1:]):
            own = _most_frequent(groups[low:high], size)
            if not len(own) or not len(known):
                yield "und", 0.0
                continue
            at = np.searchsorted(known, own)
            at = np.where(known[np.minimum(at, len(known) - 1)] == own, at, len(known))
            apart = ranks[at]
            apart = np.where(apart < size, np.abs(apart - np.arange(len(own))[:, None]), size).sum(0)
            best = int(apart.argmin())
            yield names[best], 1 - float(apart[best]) / (size * len(own))

    def identify(batches):
        for part in chunks(batches):
            found = list(guess(part.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([x[0] for x in found], pa.string()),
                                              pa.array([x[1] for x in found], pa.float64())],
                                             [id_column, "lang_pred", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        identify, f"`{id_column}` {kind}, lang_pred string, score double")


def held_out(id_column: str | Column = "doc_id") -> Column:
    """Whether a row belongs to the third that models are tested on and never learn from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))
