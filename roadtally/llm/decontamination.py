"""Find benchmark items in documents, also with words changed, added or left out.

A random walk over a text reads a word at each step and then stays or moves on,
as a coin drawn for the step and the word says. Two texts that differ by a few
words fall back into step after each difference, so their walks read mostly the
same words at the same steps: an edit distance has become a Hamming distance
(Chakraborty, Goldenberg and Koucky, 2016). Walks start at every word of items
and documents, each is known by the words of a few sampled steps, and several
walks are repeated. Where an item and a document agree, the exact edit distance
between the item and the words around decides.

An item too short for a walk is cut into one piece more than it may have edits,
so that one piece at least stands unchanged wherever the item does.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.llm.words import chunks, find_words, lower_case, mix, run_hashes, seeds, word_hashes
from roadtally.session import ship_package

SIMILARITY = 0.8
BLOCK_CHARS = 4 << 20            # characters of benchmark items looked for at once
BLOCK_WORDS = 1 << 14            # words walked at once, few enough for the processor's cache
WALKS = 8                        # repetitions, for a recall of 0.99 at the least similarity
SAMPLED = 4                      # steps of each walk that make its key
STRIDE = 5                       # steps from one sampled step to the next, one more or less
SHORTEST = 15                    # items of fewer words are looked for by their pieces


def edits_in(pattern: list[int], text: list[int]) -> int:
    """The least number of words to change, add or drop to find ``pattern`` somewhere in ``text``.

    Bit-parallel (Myers, 1999): one column of the edit table is held in two whole numbers.
    """
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    places: dict[int, int] = defaultdict(int)
    for at, word in enumerate(pattern):
        places[word] |= 1 << at
    up, down, score, best = full, 0, size, size
    for word in text:
        same = places.get(word, 0)
        across = (((same & up) + up) ^ up) | same
        more, less = down | ~(across | up) & full, up & across
        score += bool(more & top) - bool(less & top)
        more, less = more << 1 & full, less << 1 & full
        same |= down
        up, down = less | ~(same | more) & full, more & same
        best = min(best, score)
    return best


def walk_keys(hashes: np.ndarray, walk: int) -> np.ndarray:
    """For the walk from each word: a hash of the words at its sampled steps.

    All walks are followed at once from their last step back: what a walk reads
    after a step is what the walk from the word reached there reads.
    """
    sampled, coins = _walk(hashes, walk)
    keys = np.full(len(hashes) + 1, walk, np.uint64)
    for step in range(sampled[-1], -1, -1):
        if step < sampled[-1]:
            keys[:-1] = np.where((coins & np.uint64(1 << step)) != 0, keys[1:], keys[:-1])
        if step in sampled:
            keys[:-1] = mix(keys[:-1] + hashes)
    return keys[:-1]


def walk_ends(hashes: np.ndarray, walk: int) -> np.ndarray:
    """The place of the last word that the walk from each word reads."""
    sampled, coins = _walk(hashes, walk)
    places = np.arange(len(hashes) + 1)
    for step in range(sampled[-1] - 1, -1, -1):
        places[:-1] = np.where((coins & np.uint64(1 << step)) != 0, places[1:], places[:-1])
    return places[:-1]


def _walk(hashes: np.ndarray, walk: int) -> tuple[list[int], np.ndarray]:
    """The sampled steps of a walk, and each word's coins: bit by bit, whether a step moves on from it."""
    seed = seeds(SAMPLED + 1, walk + 2)
    return [int(at) for at in np.cumsum(STRIDE - 1 + seed[1:] % np.uint64(3)) - STRIDE + 1], mix(hashes + seed[0])


class Leak(NamedTuple):
    text: int        # place of the text in its batch
    item: int        # place of the item in the index
    edits: int
    words: int       # of the item


def _matches(own: np.ndarray, at: np.ndarray, keys: np.ndarray, items: np.ndarray,
             places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each pair of an own key and an equal one of the sorted ``keys``: where the first stands, item and place of the other."""
    low = np.searchsorted(keys, own)
    found = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == own)
    count = np.searchsorted(keys, own[found], "right") - low[found]
    entry = np.repeat(low[found] - np.cumsum(count) + count, count) + np.arange(count.sum())
    return np.repeat(at[found], count), items[entry], places[entry]


class ItemIndex:
    """Benchmark items by the keys of their walks, and those of fewer than ``shortest`` words by their pieces."""

    def __init__(self, items: pa.Array, similarity: float, shortest: int = SHORTEST):
        words = lower_case(find_words(items))
        hashes = word_hashes(words)
        self.items = [hashes[a:b] for a, b in zip(words.first, words.first[1:])]
        self.similarity = similarity
        item_of = words.texts()
        sizes = np.diff(words.first)
        keys, starts = [], []
        for walk in range(WALKS if (sizes >= shortest).any() else 0):
            inside = np.flatnonzero((np.searchsorted(words.first, walk_ends(hashes, walk), "right") - 1 == item_of)
                                    & (sizes[item_of] >= shortest))
            keys.append(walk_keys(hashes, walk)[inside])
            starts.append(inside)
        found = defaultdict(list)
        if keys:
            keys, starts = np.concatenate(keys), np.concatenate(starts)
            order = np.argsort(keys, kind="stable")
            starts = starts[order]
            self.walks = keys[order], item_of[starts], starts - words.first[item_of[starts]]
            # Most keys of documents are in no item: a table of their first bits tells so at once.
            self.shift = np.uint64(64 - max(16, int(len(keys) * 16).bit_length()))
            self.table = np.zeros(1 << 64 - int(self.shift), bool)
            self.table[keys >> self.shift] = True
        else:
            self.walks = None
        walked = set() if self.walks is None else set(self.walks[1].tolist())
        for number, item in enumerate(self.items):
            if number in walked:
                continue
            pieces = min(self.most_edits(len(item)) + 1, len(item))
            cuts = [len(item) * piece // pieces for piece in range(pieces + 1)] if pieces else []
            for low, high in zip(cuts, cuts[1:]):
                found[high - low].append((run_hashes(item[low:high], high - low).view(np.int64)[0], number, low))
        self.pieces = {size: np.array(sorted(rows), np.int64).T for size, rows in found.items()}

    def most_edits(self, words: int) -> int:
        """How many words of an item of so many may differ."""
        return int(words * (1 - self.similarity) + 1e-9)

    def _candidates(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Places in the words that agree with an item: the place, the item and the place in it."""
        reach = SAMPLED * (STRIDE + 1)
        for low in range(0, len(hashes) if self.walks else 0, BLOCK_WORDS):
            block = hashes[low:low + BLOCK_WORDS + reach]
            for walk in range(WALKS):
                own = walk_keys(block, walk)[:BLOCK_WORDS]
                at = np.flatnonzero(self.table[own >> self.shift])
                yield _matches(own[at], at + low, *self.walks)
        for size, pieces in self.pieces.items():
            own = run_hashes(hashes, size).view(np.int64)
            yield _matches(own, np.arange(len(own)), *pieces)

    def leaks(self, texts: pa.Array) -> list[Leak]:
        """The items that each text holds, with the fewest edits seen."""
        words = lower_case(find_words(texts))
        if not len(words.start) or not (self.walks or self.pieces):
            return []
        hashes = word_hashes(words)
        text_of = words.texts()
        hits = np.concatenate([np.stack([text_of[start], item, start - place])
                               for start, item, place in self._candidates(hashes)], 1)
        best: dict[tuple[int, int], Leak] = {}
        for text, number, begin in np.unique(hits, axis=1).T.tolist():
            known = best.get((text, number))
            if known and not known.edits:
                continue
            item = self.items[number]
            size = len(item)
            low, high = int(words.first[text]), int(words.first[text + 1])
            most = self.most_edits(size)
            if begin >= low and np.array_equal(hashes[begin:min(begin + size, high)], item):
                edits = 0
            else:
                wanted, around = item.tolist(), hashes[max(low, begin - most):min(high, begin + size + most)].tolist()
                # Each word that is missing altogether is an edit.
                if size - sum(map(set(around).__contains__, wanted)) > most:
                    continue
                edits = edits_in(wanted, around)
            if edits <= most and (not known or edits < known.edits):
                best[text, number] = Leak(text, number, edits, size)
        return list(best.values())


def _blocks(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[pa.Table]:
    """The items in blocks of bounded size: their ids and texts."""
    items = benchmark.select(F.col(item_column).alias("item"), F.col(text_column).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARS + 1
    for block in range(blocks):
        yield items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id",
                    text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row per document and benchmark item that it holds: the ids, edits, and similarity.

    An item is held if at most 1 - ``similarity`` of its words have to be
    changed, added or dropped; letters A-Z count as lower case. So items of
    fewer than five words are found word for word only, at the default.
    Null texts hold nothing; repeated documents and items each get their rows.
    The benchmark is read in blocks of bounded size, each sent to all tasks;
    documents aren't shuffled.
    """
    ship_package(docs.sparkSession)
    kinds = [docs.schema[id_column].dataType.simpleString(), benchmark.schema[item_column].dataType.simpleString()]
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    shape = f"`{id_column}` {kinds[0]}, `{item_column}` {kinds[1]}, edits int, similarity double"
    result = None
    for items in _blocks(benchmark, item_column, item_text_column):
        names, texts = items["item"].combine_chunks(), items["text"].combine_chunks()

        def search(batches, names=names, texts=texts):
            index = ItemIndex(texts, similarity)
            for part in chunks(batches):
                found = index.leaks(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array([x.text for x in found], pa.int64())),
                     names.take(pa.array([x.item for x in found], pa.int64())),
                     pa.array([x.edits for x in found], pa.int32()),
                     pa.array([1 - x.edits / x.words for x in found], pa.float64())],
                    [id_column, item_column, "edits", "similarity"])

        part = docs.mapInArrow(search, shape)
        result = part if result is None else result.union(part)
    return result


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, text_column: str = "text",
                  item_text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with all their columns; see benchmark_leaks."""
    ship_package(docs.sparkSession)
    for items in _blocks(benchmark.withColumn("item", F.lit(0)), "item", item_text_column):
        def search(batches, texts=items["text"].combine_chunks()):
            index = ItemIndex(texts, similarity)
            for part in chunks(batches, text_column):
                clean = np.ones(part.num_rows, bool)
                clean[[x.text for x in index.leaks(part.column(text_column))]] = False
                yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(search, docs.schema)
    return docs
