"""Near-duplicate documents, found with a forest of sorted MinHash signatures.

Every document gets a signature per tree: a row of MinHash values, compared
from the left. Similar documents share long prefixes, so in a tree's sorted
order they stand next to each other. Candidates are neighbours in that order
and, within a region of equal prefixes, the region's smallest document, which
ties large groups of copies together without listing their pairs. Candidates
are confirmed on the documents' full sets. Documents that share a region but
are not yet linked, directly or over others, are then compared within tasks:
first by their signatures, and those that may be similar by their full sets.
Large regions are cut into parts, of which every two meet in a task of their
own, and only links that join groups leave it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.llm.components import connected_components
from roadtally.llm.words import chunks, find_words, lower_case, mix, run_hashes, seeds, word_hashes
from roadtally.session import checkpoint_root, ship_package

TREES = 16          # sorted orders
DEPTH = 8           # MinHash values of a signature
LEAST_DEPTH = 4     # shared values that make a neighbour a candidate
SIGNED = 512        # documents of a region whose signatures are compared in one task, about
SHINGLED = 1 << 19  # and word runs of those whose sets are


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct runs of ``size`` lower-cased words, as sorted 64-bit hashes.

    A text of fewer words has one run, the whole of it; one without words has none.
    """
    words = lower_case(find_words(texts))
    hashes = word_hashes(words)
    runs = run_hashes(hashes, size)
    for low, high in zip(words.first, words.first[1:]):
        if high - low >= size:
            yield np.unique(runs[low:high - size + 1])
        elif high > low:
            yield run_hashes(hashes[low:high], int(high - low)) + np.uint64(high - low)
        else:
            yield hashes[:0]


def signatures(docs: DataFrame, shingle: int, trees: int = TREES, depth: int = DEPTH) -> DataFrame:
    """(id, n_shingles, set_key, signature) of a frame of id and text.

    The minimum is taken over 64 bits, and two bytes of its hash are kept. So
    values of different sets are equal by chance once in 65,536 times, however
    long the texts; the minimum's own first bits are all 0 in long texts.
    """
    factors = (seeds(trees * depth, 7) | np.uint64(1))[:, None]

    def sign(batches):
        for part in chunks(batches):
            sizes, keys, marks = [], [], []
            for own in shingle_sets(part.column("text"), shingle):
                sizes.append(len(own))
                keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                lows = [(own[at:at + 4096] * factors).min(1) for at in range(0, len(own), 4096)]
                marks.append((mix(np.min(lows, 0)) >> np.uint64(48)).astype(">u2").tobytes() if len(own) else None)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sizes, pa.int64()),
                                              pa.array(keys, pa.binary()), pa.array(marks, pa.binary())],
                                             ["id", "n_shingles", "set_key", "signature"])

    return docs.select("id", "text").mapInArrow(
        sign, f"id {docs.schema['id'].dataType.simpleString()}, n_shingles long, set_key binary, signature binary")


def shared_regions(signed: DataFrame, trees: int = TREES, depth: int = DEPTH,
                   least_depth: int = LEAST_DEPTH) -> DataFrame:
    """(tree, label, id, hub) of all that share a region, from (id, signature); the hub is its smallest id."""
    rows = signed.select("id", F.posexplode(F.expr(
        f"transform(sequence(0, {trees - 1}), t -> substring(signature, t * {2 * depth} + 1, {2 * depth}))"))
        .alias("tree", "label")).withColumn("region", F.expr(f"substring(label, 1, {2 * least_depth})"))
    regions = rows.groupBy("tree", "region").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    return rows.join(regions.drop("n"), ["tree", "region"]).select("tree", "label", "id", "hub").checkpoint()


def candidates(shared: DataFrame, least_depth: int = LEAST_DEPTH) -> DataFrame:
    """Pairs (a, b), a < b, of neighbours and hubs of shared_regions."""
    prefix = 2 * least_depth

    def neighbours(batches):
        last = None
        for batch in batches:
            tree, label, own = (batch.column(n).to_pylist() for n in ("tree", "label", "id"))
            left, right = [], []
            for row in zip(tree, label, own):
                if last and last[0] == row[0] and last[1][:prefix] == row[1][:prefix]:
                    left.append(last[2])
                    right.append(row[2])
                last = row
            kind = batch.schema.field("id").type
            yield pa.RecordBatch.from_arrays([pa.array(left, kind), pa.array(right, kind)], ["a", "b"])

    kind = shared.schema["id"].dataType.simpleString()
    beside = (shared.repartitionByRange("tree", "label", "id").sortWithinPartitions("tree", "label", "id")
              .select("tree", "label", "id").mapInArrow(neighbours, f"a {kind}, b {kind}"))
    pairs = beside.union(shared.select(F.col("hub").alias("a"), F.col("id").alias("b")))
    return pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _meetings(rows: DataFrame, weight: str, most: int) -> DataFrame:
    """``rows`` of regions dealt to tasks (tree, region, low, high) so that every two of a region meet.

    A region whose ``weight`` is above ``most`` is cut into parts; ``part`` is a row's own.
    """
    sizes = rows.groupBy("tree", "region").agg(F.ceil(F.sum(weight) / most).cast("int").alias("parts"))
    dealt = rows.join(sizes, ["tree", "region"]).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    other = F.explode(F.expr("sequence(0, parts - 1)"))
    return dealt.select("*", other.alias("other")).withColumn("low", F.least("part", "other")).withColumn(
        "high", F.greatest("part", "other")).drop("other", "parts")


def likely_pairs(table: pa.Table, trees: int, depth: int, least_depth: int, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of rows in different components whose signatures suggest that they are similar enough.

    Two sets ``percent`` % alike share that part of their values on average;
    five standard deviations less are allowed. Rows that meet in several trees
    are paired in the first, those of two parts of a region where both meet.
    """
    count = table.num_rows
    values = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(count, trees * depth)
    prefixes = values.reshape(count, trees, depth)[:, :, :least_depth]
    component = table["component"].combine_chunks().dictionary_encode().indices.to_numpy()
    part = table["part"].to_numpy()
    tree, crossing = table["tree"][0].as_py(), table["low"][0].as_py() != table["high"][0].as_py()
    share = percent / 100
    least = trees * depth * share - 5 * (trees * depth * share * (1 - share)) ** 0.5
    for low in range(0, count, 32):
        own = slice(low, low + 32)
        wanted = (np.arange(count) > np.arange(count)[own, None]) & (component != component[own, None])
        if crossing:
            wanted &= part != part[own, None]
        a, b = np.nonzero(wanted)
        alike = (values[a + low] == values[b]).sum(1) >= least
        a, b = a[alike] + low, b[alike]
        first = (prefixes[a] == prefixes[b]).all(2).argmax(1) == tree
        yield a[first], b[first]


def remaining_links(shared: DataFrame, groups: DataFrame, classes: DataFrame, docs: DataFrame, shingle: int, percent: int,
                    trees: int = TREES, depth: int = DEPTH, least_depth: int = LEAST_DEPTH) -> DataFrame:
    """Links (a, b) that join what shares a region of shared_regions but no component of ``groups``.

    ``classes`` has (id, n_shingles, signature) of all that ``shared`` names.
    """
    kind = docs.schema["id"].dataType.simpleString()
    rows = shared.join(groups, shared["id"] == groups["node"], "left").select(
        "tree", F.expr(f"substring(label, 1, {2 * least_depth})").alias("region"), "id", F.coalesce("component", "id").alias("component"))
    mixed = rows.groupBy("tree", "region").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least <> most")
    rows = rows.join(mixed.select("tree", "region"), ["tree", "region"]).join(classes, "id").withColumn("one", F.lit(1)).checkpoint()
    meeting = ["tree", "region", "low", "high"]

    def promising(table: pa.Table) -> pa.Table:
        found = [np.concatenate(pair) for pair in likely_pairs(table, trees, depth, least_depth, percent)]
        places = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        return table.select(["tree", "region", "id"]).take(pa.array(places.astype(np.int64)))

    chosen = _meetings(rows, "one", SIGNED).groupBy(*meeting).applyInArrow(
        promising, f"tree int, region binary, id {kind}").distinct().checkpoint()

    def sets(batches):
        for part in chunks(batches):
            held = [own.tobytes() for own in shingle_sets(part.column("text"), shingle)]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(held, pa.binary())], ["id", "runs"])

    def joining(table: pa.Table) -> pa.Table:
        runs = [np.frombuffer(own.as_py(), np.uint64) for own in table["runs"]]
        group = table["component"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
        left, right = [], []
        for pairs in likely_pairs(table, trees, depth, least_depth, percent):
            for a, b in zip(*(side.tolist() for side in pairs)):
                if group[a] != group[b]:
                    both = len(np.intersect1d(runs[a], runs[b], assume_unique=True))
                    if 100 * both >= percent * (len(runs[a]) + len(runs[b]) - both):
                        group[group == group[b]] = group[a]
                        left.append(a)
                        right.append(b)
        return pa.table({"a": table["id"].take(pa.array(left, pa.int64())), "b": table["id"].take(pa.array(right, pa.int64()))})

    texts = docs.join(chosen.select("id").distinct(), "id", "left_semi").select("id", "text").mapInArrow(sets, f"id {kind}, runs binary")
    held = rows.join(chosen, ["tree", "region", "id"], "left_semi").join(texts, "id")
    return _meetings(held, "n_shingles", SHINGLED).groupBy(*meeting).applyInArrow(joining, f"a {kind}, b {kind}")


def similar_pairs(pairs: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs whose sets share at least ``percent`` in a hundred of their union."""
    def confirm(batches):
        known, own = None, None
        for part in chunks(batches):
            others = shingle_sets(part.column("text"), shingle)
            first = part.column("a").to_pylist()
            keep = np.zeros(len(first), bool)
            for at, (name, other) in enumerate(zip(first, others)):
                if name != known:
                    known, own = name, next(shingle_sets(part.column("text_a").slice(at, 1), shingle))
                both = len(np.intersect1d(own, other, assume_unique=True))
                keep[at] = 100 * both >= percent * (len(own) + len(other) - both)
            yield part.select(["a", "b"]).filter(pa.array(keep))

    kind = docs.schema["id"].dataType.simpleString()
    with_b = pairs.join(docs.select(F.col("id").alias("b"), "text"), "b")
    with_both = with_b.join(docs.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return with_both.select("a", "b", "text_a", "text").mapInArrow(confirm, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Group documents whose sets of word runs are at least ``percent`` % alike.

    Returns one row per input row: the id, n_shingles, component_id (the
    smallest id reachable over links) and kept (it is that smallest one).
    Letters A-Z count as lower case. Documents with equal sets are one class,
    of which one member is compared. A null text or one without words is
    linked with nothing. Rows with a null id are linked with nothing and kept;
    rows that share an id are one document. Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = signatures(docs, shingle).checkpoint()
    classes = (signed.where("id is not null and n_shingles > 0").groupBy("set_key")
               .agg(F.min("id").alias("first"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles")))
    shared = shared_regions(classes.select(F.col("first").alias("id"), "signature"))
    pairs = candidates(shared).checkpoint()
    linked = connected_components(similar_pairs(pairs, docs, shingle, percent))
    rest = remaining_links(shared, linked, classes.select(F.col("first").alias("id"), "n_shingles", "signature"), docs, shingle, percent)
    links = linked.select(F.col("component").alias("a"), F.col("node").alias("b")).union(rest)
    same = signed.where("id is not null and n_shingles > 0").join(classes.select("set_key", "first"), "set_key")
    edges = links.union(same.where("id <> first").select("first", "id"))
    groups = connected_components(edges)
    found = signed.join(groups, signed["id"] == groups["node"], "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id",
                            text_column: str = "text") -> DataFrame:
    """``docs`` with one document left of each group of near_duplicates, with all columns."""
    dropped = near_duplicates(docs, shingle, percent, id_column, text_column).where("not kept").select(id_column)
    return docs.join(dropped, id_column, "left_anti").select(*docs.columns)
