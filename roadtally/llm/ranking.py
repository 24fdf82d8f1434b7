"""The documents that match query texts best, by exact search in ball trees.

A document is a sparse vector of term values, a query one of term weights, and
the score their inner product, in whole numbers. Each task puts its documents
into ball trees. The centroid and radius of a ball bound the score of all
documents in it, so a query visits the most promising ball first and stops when
no ball left can reach its list. Only terms of the queries take part: others
add nothing to any score, and without them the balls are smaller. As a query
has few of the terms, a ball also knows how far its documents lie from the
centroid in each single term; whichever bound is lower counts.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.llm.items import item_blocks
from roadtally.session import checkpoint_root, ship_package

BEST = 50                   # documents listed for each query
TREE = 4096                 # documents of a ball tree
LEAF = 32                   # documents that are scored together
BLOCK_CHARS = 1 << 18       # characters of queries searched for at once

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z change case.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order."""
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of all documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def term_values(counts: np.ndarray, lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What a term adds to a document for each unit of its weight; grows with its count, less so in long texts."""
    middle = 50 + 50 * lengths * documents // terms
    return 1_000_000_000 * counts // (1000 * counts + 20 * middle)


class Query(NamedTuple):
    terms: np.ndarray       # numbers of its distinct terms
    weights: np.ndarray


class BallTree:
    """Documents as sparse rows in nested balls; rows are numbered in the order given."""

    def __init__(self, first: np.ndarray, terms: np.ndarray, values: np.ndarray, vocabulary: int, leaf: int = LEAF):
        self.first, self.terms, self.values = first, terms, values
        self.squares = np.add.reduceat(values.astype(float) ** 2, first[:-1])
        self.centroids, self.radii, self.most, self.children, self.leaves = [], [], [], [], {}
        self._grow(np.arange(len(first) - 1), vocabulary, leaf)
        self.centroids, self.most = (np.array(x).T.copy() for x in (self.centroids, self.most))  # a row for each term
        self.radii = np.array(self.radii)

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the terms of these rows lie, and where each row begins among them."""
        sizes = self.first[rows + 1] - self.first[rows]
        begin = np.cumsum(sizes) - sizes
        return np.repeat(self.first[rows] - begin, sizes) + np.arange(sizes.sum()), begin

    def _products(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        at, begin = self._entries(rows)
        return np.add.reduceat(self.values[at] * weights[self.terms[at]], begin)

    def _grow(self, rows: np.ndarray, vocabulary: int, leaf: int) -> int:
        at, begin = self._entries(rows)
        terms, values = self.terms[at], self.values[at]
        centre = np.bincount(terms, values, vocabulary) / len(rows)
        apart = self.squares[rows] - 2 * self._products(rows, centre) + centre @ centre
        # Room for rounding: differences of large squares are not exact.
        radius = math.sqrt(max(0.0, apart.max()) + 1e-9 * self.squares[rows].max())
        node = len(self.radii)
        self.centroids.append(centre)
        self.radii.append(radius)
        self.most.append(np.zeros(vocabulary))  # centroid plus distance in each term
        self.children.append(())
        if len(rows) <= leaf:
            self.leaves[node] = rows, terms, values, begin
            np.maximum.at(self.most[node], terms, values)
        else:
            axis = self._dense(rows[apart.argmax()], vocabulary)
            far = (self.squares[rows] - 2 * self._products(rows, axis)).argmax()
            axis -= self._dense(rows[far], vocabulary)
            order = rows[np.argsort(self._products(rows, axis), kind="stable")]
            self.children[node] = tuple(self._grow(half, vocabulary, leaf) for half in np.array_split(order, 2))
            self.most[node] = np.maximum(*(self.most[child] for child in self.children[node]))
        return node

    def _dense(self, row: int, vocabulary: int) -> np.ndarray:
        part = slice(self.first[row], self.first[row + 1])
        return np.bincount(self.terms[part], self.values[part], vocabulary)

    def best(self, query: Query, weights: np.ndarray, count: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the ``count`` best rows that score ``floor`` at least, equal scores by row.

        ``weights`` is the query's weight of every term of the vocabulary.
        """
        length = math.sqrt(float(query.weights.astype(float) @ query.weights))
        in_ball = query.weights @ self.centroids[query.terms] + length * self.radii
        bounds = np.minimum(in_ball, query.weights @ self.most[query.terms]) * (1 + 1e-9) + 1
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        open_balls = [(-bounds[0], 0)]
        while open_balls and -open_balls[0][0] >= floor:
            _, node = heapq.heappop(open_balls)
            for child in self.children[node]:
                heapq.heappush(open_balls, (-bounds[child], child))
            if not self.children[node]:
                members, terms, values, begin = self.leaves[node]
                own = np.add.reduceat(values * weights[terms], begin)
                rows = np.concatenate([rows, members[own >= floor]])
                scores = np.concatenate([scores, own[own >= floor]])
                if len(rows) >= count:
                    keep = np.lexsort([rows, -scores])[:count]
                    rows, scores = rows[keep], scores[keep]
                    floor = max(floor, int(scores[-1])) if len(rows) == count else floor
        order = np.lexsort([rows, -scores])
        return rows[order], scores[order]


def _count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(id, length, terms, counts) of all texts with a term: its number of terms, and those in ``numbers``."""
    def count(batches):
        for batch in batches:
            names, lengths, terms, counts = [], [], [], []
            for at, text in enumerate(batch.column("text")):
                own = terms_of(text.as_py())
                if own:
                    found = [(numbers[term], n) for term, n in Counter(own).items() if term in numbers]
                    names.append(at)
                    lengths.append(len(own))
                    terms.append([term for term, _ in found])
                    counts.append([n for _, n in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(names, pa.int64())), pa.array(lengths, pa.int64()),
                 pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                ["id", "length", "terms", "counts"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(count, f"id {kind}, length long, terms array<int>, counts array<int>")


def _search(vectors: DataFrame, queries: list[Query], documents: int, terms: int, vocabulary: int, best: int) -> DataFrame:
    """(query, id, score) of each task's best documents for every query."""
    def trees(batches):
        waiting, size = [], 0
        for batch in batches:
            for low in range(0, batch.num_rows, TREE):
                waiting.append(batch.slice(low, TREE))
                size += waiting[-1].num_rows
                if size >= TREE:
                    yield pa.Table.from_batches(waiting).combine_chunks()
                    waiting, size = [], 0
        if size:
            yield pa.Table.from_batches(waiting).combine_chunks()

    def search(batches):
        floors = [1] * len(queries)
        weights = np.zeros(vocabulary, np.int64)
        for table in trees(batches):
            table = table.take(pc.sort_indices(table, [("id", "ascending")], null_placement="at_end")).combine_chunks()
            held = table["terms"].combine_chunks()
            sizes = pc.list_value_length(held).to_numpy()
            counts = table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
            values = term_values(counts, np.repeat(table["length"].to_numpy(), sizes), documents, terms)
            tree = BallTree(np.concatenate([[0], np.cumsum(sizes)]), held.flatten().to_numpy(), values, vocabulary)
            for number, query in enumerate(queries):
                weights[query.terms] = query.weights
                rows, scores = tree.best(query, weights, best, floors[number])
                weights[query.terms] = 0
                if len(rows) == best:
                    floors[number] = max(floors[number], int(scores[-1]))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), number, np.int32)),
                                                  table["id"].take(pa.array(rows)).combine_chunks(), pa.array(scores)],
                                                 ["query", "id", "score"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.where("size(terms) > 0").mapInArrow(search, f"query int, id {kind}, score long")


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """For each item, the ``best`` documents that match its terms best: item, rank from 1, document and score.

    Fewer are returned if fewer score above 0. Equal scores are ranked by
    ascending document id, null last. A term counts the more the fewer documents
    hold it and the more often the document does, less so in long documents. An
    item's repeated terms count once. Null texts have no terms: such items get
    no rows, such documents are never listed and count in no statistics. Each
    row of ``items`` is an item of its own, also if ids are repeated.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    result = None
    for block in item_blocks(items, item_column, item_text_column, BLOCK_CHARS):
        asked = [sorted(set(terms_of(text))) for text in block["text"].to_pylist()]
        numbers = {term: number for number, term in enumerate(sorted(set().union(*asked)))}
        vectors = _count_terms(docs, numbers).checkpoint()
        documents, terms = vectors.agg(F.count("*"), F.sum("length")).first()
        holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        queries = []
        for own in asked:
            places = np.array([numbers[term] for term in own], np.int64)
            queries.append(Query(places, np.array([term_weight(documents, holding.get(p, 0)) for p in places.tolist()], np.int64)))
        found = _search(vectors, queries, documents, terms or 1, len(numbers), best)
        ranked = found.withColumn("rank", F.row_number().over(
            Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id")))).where(F.col("rank") <= best)
        names = spark.createDataFrame(
            pa.table({"query": pa.array(range(block.num_rows), pa.int32()), "item": block["item"]}))
        part = ranked.join(F.broadcast(names), "query").select(
            F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score")
        result = part if result is None else result.union(part)
    return result
