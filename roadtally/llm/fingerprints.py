"""Groups of documents with close SimHash fingerprints, by exact comparison of tiles.

A fingerprint bit tells what most of a text's word runs have in that bit of
their hash. Two fingerprints that differ in few bits also differ by few in how
many bits are set, in all and in every part. So fingerprints are laid out in
tiles by the number of bits set in either half, only tiles whose numbers are
close enough meet, and within a pair of tiles the numbers of ever smaller parts
thin out what is left to be compared with exclusive-or and a bit count. No link
is missed. Of the links within a pair of tiles, those that join something are
returned, so that a large group of near copies never gives all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.llm.components import connected_components
from roadtally.session import checkpoint_root, ship_package

RADIUS = 4              # bits in which linked fingerprints may differ
SHINGLE = 4             # words of a run
TILE = 1 << 16          # fingerprints of a tile, about
TOGETHER = 1 << 14      # comparisons that are made at once rather than divided further
HASHES = 1 << 15        # hashes whose bits are counted at once


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The fingerprint of one text, as a signed number; without words it is 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    runs = max(1, len(words) - shingle + 1) if words else 0
    counts = np.zeros(64, np.int64)
    for low in range(0, runs, HASHES):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[at:at + shingle]), 42)
                           for at in range(low, min(runs, low + HASHES))], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > runs, bitorder="little").view("<i8")[0])


def _parts(prints: np.ndarray, width: int) -> np.ndarray:
    """How many bits are set in each part of ``width`` bits, a row for each fingerprint."""
    shifts = np.arange(0, 64, width, dtype=np.uint64)
    return np.bitwise_count((prints[:, None] >> shifts) & np.uint64((1 << width) - 1)).astype(np.int16)


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int, width: int = 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``left`` and ``right`` of all fingerprints that differ in at most ``radius`` bits, in pieces."""
    if len(left) * len(right) <= TOGETHER or width < 4:
        step = max(1, 64 * TOGETHER // max(1, len(right)))
        for low in range(0, len(left), step):
            a, b = np.nonzero(np.bitwise_count(left[low:low + step, None] ^ right) <= radius)
            if len(a):
                yield a + low, b
        return
    kinds, order, starts = [], [], []
    for prints in (left, right):
        kind, of = np.unique(_parts(prints, width), axis=0, return_inverse=True)
        kinds.append(kind)
        order.append(np.argsort(of, kind="stable"))
        starts.append(np.searchsorted(of[order[-1]], np.arange(len(kind) + 1)))
    for number, kind in enumerate(kinds[0]):
        a = order[0][starts[0][number]:starts[0][number + 1]]
        near = np.flatnonzero(np.abs(kinds[1] - kind).sum(1) <= radius)
        if not len(near):
            continue
        b = np.concatenate([order[1][starts[1][k]:starts[1][k + 1]] for k in near])
        for x, y in close_pairs(left[a], right[b], radius, width // 2):
            yield a[x], b[y]


def joining_links(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Of pairs of places below ``size``, enough to connect all that the pairs connect, and fewer than ``size``."""
    group = np.arange(size)
    for a, b in pairs:
        while len(a):
            of_a, of_b = group[a], group[b]
            apart = of_a != of_b
            a, b, of_a, of_b = a[apart], b[apart], of_a[apart], of_b[apart]
            if not len(a):
                break
            moved, first = np.unique(np.maximum(of_a, of_b), return_index=True)
            yield a[first], b[first]
            target = np.arange(size)
            target[moved] = np.minimum(of_a, of_b)[first]
            while not np.array_equal(further := target[target], target):
                target = further
            group = target[group]


def _half(low_bits: bool) -> Column:
    bits = F.col("print").bitwiseAND(0xFFFFFFFF) if low_bits else F.shiftrightunsigned("print", 32)
    return F.bit_count(bits)


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column print) that connect all within ``radius`` bits."""
    checkpoint_root(prints.sparkSession)
    cells = prints.select("print", _half(False).alias("high"), _half(True).alias("low"))
    sizes = cells.groupBy("high", "low").agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
    # At most 33 x 33 rows, whatever the number of fingerprints.
    tiles = (cells.join(F.broadcast(sizes), ["high", "low"])
             .groupBy("high", "low", F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int").alias("part"))
             .agg(F.collect_list("print").alias("prints"))).checkpoint()
    # Each pair of cells once: the second one comes later, or is the same.
    steps = [(h, w) for h, w in product(range(-radius, radius + 1), repeat=2) if abs(h) + abs(w) <= radius and (h, w) >= (0, 0)]
    steps = F.array(*[F.struct(F.lit(h).alias("h"), F.lit(w).alias("w")) for h, w in steps])
    first = tiles.select(F.col("high").alias("of_high"), F.col("low").alias("of_low"), F.col("part").alias("of_part"),
                         F.col("prints").alias("left"), F.explode(steps).alias("step")).select(
        "*", (F.col("of_high") + F.col("step.h")).alias("high"), (F.col("of_low") + F.col("step.w")).alias("low"))
    meetings = first.join(tiles, ["high", "low"]).where(
        "step.h <> 0 or step.w <> 0 or of_part <= part").select("left", F.col("prints").alias("right"))

    def compare(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                left, right = (batch.column(side)[row].values.to_numpy().view(np.uint64) for side in ("left", "right"))
                both = np.concatenate([left, right])
                pairs = ((a, b + len(left)) for a, b in close_pairs(left, right, radius))
                for a, b in joining_links(len(both), pairs):
                    yield pa.RecordBatch.from_arrays([pa.array(both[a].view(np.int64)), pa.array(both[b].view(np.int64))], ["a", "b"])

    return meetings.mapInArrow(compare, "a long, b long").where("a <> b")


def similar_fingerprints(docs: DataFrame, radius: int = RADIUS, shingle: int = SHINGLE, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """Group documents whose SimHash fingerprints are linked, each differing in at most ``radius`` bits from the next.

    Returns one row per input row: the id, fingerprint (16 hexadecimal digits)
    and component_id, the smallest id reachable over links. Letters A-Z count
    as lower case. Word runs count as often as they occur; a text with fewer
    words than ``shingle`` has one run. Null texts and those without words have
    fingerprint 0 and are linked like any others. A null id is never the
    smallest; rows that share an id are judged each by its own text. Other
    columns are ignored. Texts are read once and never leave their tasks.
    """
    ship_package(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()

    def sign(batches):
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints, pa.int64())], ["id", "print"])

    signed = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        sign, f"id {kind}, print long").checkpoint()
    classes = signed.groupBy("print").agg(F.min("id").alias("first"))
    groups = connected_components(fingerprint_links(classes.select("print"), radius))
    placed = classes.join(groups, classes["print"] == groups["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(least, "component").select("print", "component_id")
    return signed.join(named, "print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
