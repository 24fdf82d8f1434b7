"""Remove passages that already stand in an earlier document, exactly and to the word.

Every run of ``window`` words is a window. Windows are dealt to buckets by
their minimiser, the smallest hash among the short word runs inside a window:
equal windows have equal minimisers, so they meet, and neighbouring windows
mostly share one, so they travel together as one packed string instead of
word by word. Each bucket is sorted by window, which shows the smallest
document that holds it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.llm.words import (CHUNK_BYTES, PART, Words, chunks, find_words, mix, run_hashes, seeds,
                                 whole_runs, word_hashes, words_between)
from roadtally.session import ship_package

WINDOW = 50
MINIMISER_WORDS = 8
# Bytes of text packed at once, and buckets for each shuffle partition.
PACK_BYTES = 4 << 20
BUCKETS_PER_PARTITION = 8


class Windows(NamedTuple):
    """Windows of a number of texts: first words, texts, and two 64-bit hashes of the words."""

    start: np.ndarray
    text: np.ndarray
    low: np.ndarray
    high: np.ndarray


def windows_of(words: Words, hashes: np.ndarray, size: int) -> Windows:
    """All windows that lie within one text; together their hashes have 128 bits."""
    start = np.flatnonzero(whole_runs(words.first, size))
    other = mix(hashes ^ seeds(1, 99)[0])
    return Windows(start, words.texts()[start], run_hashes(hashes, size)[start], run_hashes(other, size)[start])


def first_holders(windows: Windows, owner: np.ndarray) -> np.ndarray:
    """For each window the smallest owner of an equal one; ``owner`` has the windows' own."""
    if not len(owner):
        return owner
    order = np.lexsort((owner, windows.high, windows.low))
    low, high = windows.low[order], windows.high[order]
    new = np.r_[True, (low[1:] != low[:-1]) | (high[1:] != high[:-1])]
    least = np.empty_like(owner)
    least[order] = owner[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
    return least


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    covers = 1
    while covers * 2 <= width:
        values = np.minimum(values[:-covers], values[covers:])
        covers *= 2
    rest = width - covers
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def spans_of(start: np.ndarray, owner: np.ndarray, apart: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of neighbouring windows of one owner begin and end, as places in the arrays."""
    if not len(start):
        return start, start
    new = (np.diff(start) != 1) | (owner[1:] != owner[:-1])
    if apart is not None:
        new |= apart[1:] != apart[:-1]
    first = np.flatnonzero(np.r_[True, new])
    return first, np.r_[first[1:], len(start)]


def gather(data: np.ndarray, start: np.ndarray, end: np.ndarray, after: int) -> np.ndarray:
    """The pieces data[start:end], each followed by the byte ``after``, as one string."""
    if not len(start):
        return data[:0]
    sizes = end - start + 1
    past = np.cumsum(sizes)
    out = data[np.minimum(np.arange(past[-1]) + np.repeat(start - past + sizes, sizes), len(data) - 1)]
    out[past - 1] = after
    return out


def pack(part: pa.RecordBatch, size: int, buckets: int) -> Iterator[tuple[int, bytes]]:
    """The windows of some documents as (bucket, packed string).

    A window that a smaller document of the same part has too is decided here
    and goes along as a mark without words. So a passage that very many
    documents share leaves a task once, not once for each document.
    """
    ids = part.column("id").cast(pa.int64()).to_numpy(zero_copy_only=False)
    words = find_words(part.column("text"))
    hashes = word_hashes(words)
    windows = windows_of(words, hashes, size)
    if not len(windows.start):
        return
    owner = ids[windows.text]
    decided = first_holders(windows, owner) < owner
    short = min(MINIMISER_WORDS, size)
    least = sliding_least(run_hashes(hashes, short), size - short + 1)[windows.start]
    low, high = spans_of(windows.start, windows.text, np.where(decided, np.uint64(0), least))
    place = (windows.start - words.first[windows.text])[low]
    known = np.where(decided[low], high - low, 0)
    bucket = (mix(least[low]) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.r_[0, np.flatnonzero(np.diff(bucket[order])) + 1, len(order)]
    for own in (order[a:b] for a, b in zip(cuts, cuts[1:])):
        open_ = own[known[own] == 0]
        text = gather(words.data, words.start[windows.start[low[open_]]],
                      words.end[windows.start[high[open_] - 1] + size - 1], PART)
        head = np.concatenate([[len(own)], owner[low[own]], place[own], known[own]]).astype(np.int64)
        yield int(bucket[own[0]]), zstandard.compress(head.tobytes() + text.tobytes(), 1)


def repeated_spans(blobs: Iterable[bytes], size: int) -> list[np.ndarray]:
    """Documents, first windows and ends (one past the last) of a bucket's repeated windows."""
    found, seen, texts, owners, places, held = [], [], [], [], [], 0

    def read():
        data = np.frombuffer(b"".join(texts), np.uint8)
        words = words_between(data, np.r_[0, np.flatnonzero(data == PART) + 1])
        windows = windows_of(words, word_hashes(words), size)
        at = windows.start - words.first[windows.text] + np.concatenate(places)[windows.text]
        seen.append((np.concatenate(owners)[windows.text], at, windows.low, windows.high))
        texts.clear(), owners.clear(), places.clear()

    for blob in map(zstandard.decompress, blobs):
        count = int(np.frombuffer(blob, np.int64, 1)[0])
        owner, place, known = np.frombuffer(blob, np.int64, 3 * count, 8).reshape(3, count)
        found.append(np.stack([owner, place, place + known])[:, known > 0])
        if (known == 0).any():
            owners.append(owner[known == 0])
            places.append(place[known == 0])
            texts.append(blob[8 + 24 * count:])
            held += len(texts[-1])
            if held >= CHUNK_BYTES:
                read()
                held = 0
    if texts:
        read()
    if seen:
        owner, at, low, high = (np.concatenate(x) for x in zip(*seen))
        repeated = np.flatnonzero(first_holders(Windows(at, owner, low, high), owner) < owner)
        repeated = repeated[np.lexsort((at[repeated], owner[repeated]))]
        first, past = spans_of(at[repeated], owner[repeated])
        found.append(np.stack([owner[repeated][first], at[repeated][first], at[repeated][past - 1] + 1]))
    return list(np.concatenate(found, axis=1)) if found else []


def without_spans(part: pa.RecordBatch, size: int) -> pa.RecordBatch:
    """The texts without the words of their repeated windows, and how many words there were."""
    words = find_words(part.column("text"))
    change = np.zeros(len(words.start) + 1, np.int64)
    for text, spans in enumerate(part.column("spans").to_pylist()):
        if spans:
            low, high = words.first[text], words.first[text + 1]
            first = low + np.array([s["first"] for s in spans])
            past = low + np.array([s["past"] for s in spans]) + size - 1
            np.add.at(change, np.minimum(first, high), 1)
            np.add.at(change, np.minimum(past, high), -1)
    kept = np.cumsum(change[:-1]) == 0
    out = gather(words.data, words.start[kept], words.end[kept], 32)
    count = np.r_[0, np.cumsum(kept)][words.first]
    ends = np.r_[0, np.cumsum((words.end - words.start + 1)[kept])][count]
    texts = [out[a:max(a, b - 1)].tobytes() for a, b in zip(ends, ends[1:])]
    total = np.diff(words.first)
    return pa.RecordBatch.from_arrays(
        [part.column("id"), pa.array(total, pa.int64()), pa.array(total - np.diff(count), pa.int64()),
         pa.array(texts, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """Drop every word covered by a run of ``window`` words that also starts in a smaller document.

    Returns one row per input row: the id (whole numbers), n_words, n_removed
    and text, the words left, joined by one space. Windows are judged on the
    input, not on what is left. A null text has no words. Rows with a null id
    keep all words and take none from others; rows that share an id count as
    one document and should hold one text. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def packed(batches):
        for part in chunks(batches, limit=PACK_BYTES):
            rows = list(pack(part, window, buckets))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["bucket", "windows"])

    def sorted_out(batches):
        rows = ((b, w) for x in batches for b, w in zip(x.column("bucket").to_pylist(), x.column("windows")))
        for _, own in groupby(rows, key=lambda row: row[0]):
            spans = repeated_spans((w.as_py() for _, w in own), window)
            if spans:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in spans], ["id", "first", "past"])

    spans = (docs.where("id is not null and text is not null").mapInArrow(packed, "bucket long, windows binary")
             .repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(sorted_out, "id long, first long, past long")
             .groupBy("id").agg(F.collect_list(F.struct("first", "past")).alias("spans")))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.join(spans, "id", "left").select("id", "text", "spans").mapInArrow(
        lambda batches: (without_spans(part, window) for part in chunks(batches)),
        f"id {kind}, n_words long, n_removed long, text string").withColumnRenamed("id", id_column)
