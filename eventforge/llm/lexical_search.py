"""Ranked lexical search: the best documents for each of many queries, found with two trees.

A document scores, for every distinct term of a query that it holds, the
term's weight times a share that grows with its occurrences and falls with the
document's length.  All scores are integers, so ranks do not depend on the
order of additions.

Queries and documents are both kept in trees.  A node knows, for every term,
the largest value below it.  The terms of a node of queries, looked up in a node
of documents, give a bound that no pair below them can exceed.  If it stays
below the weakest score that still counts for these queries, the whole batch is
passed over; else the search goes down in both trees.  A first slice of the
corpus is searched before the rest, so that every task knows scores to beat.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .storage import small_batches, stored
from .terms import words

#: Characters of query text searched for at once, which bounds the number of distinct terms.
BLOCK_CHARS = 100_000
#: One in so many documents is searched first.
FIRST_SLICE = 32
#: Documents in a leaf, and nodes below a node.
LEAF, FAN = 16, 8
#: Stands for a missing doc_id, behind all others.
NO_ID = 2**63 - 1


def occurrences(docs: DataFrame, text: str, terms: dict[bytes, int]) -> DataFrame:
    """``doc_id, length, terms, counts`` of documents with words: which of ``terms`` each holds, how often, and all its words."""
    small_batches()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, t in zip(batch.column(0), batch.column(1)):
                found: Counter[bytes] = Counter()
                for part in words(t.as_py()):
                    found.update(part)
                if found:
                    known = found.keys() & terms.keys()
                    rows.append({"doc_id": doc_id.as_py(), "length": found.total(), "terms": [terms[k] for k in known], "counts": [found[k] for k in known]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("doc_id", pa.int64()), ("length", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))]))

    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(count, "doc_id long, length long, terms array<int>, counts array<long>")


@dataclass
class Scoring:
    """What the whole corpus tells about documents and terms.

    ``length_share`` is the percentage of a document's length, relative to the
    mean, that counts against it; ``saturation`` says how slowly more
    occurrences stop to count.
    """

    docs: int
    words: int
    weights: np.ndarray
    length_share: int = 90
    saturation: int = 8

    def values(self, lengths: list[int], owner: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What each term adds to the score of the document that ``owner`` names."""
        share = self.length_share
        norm = np.array([100 - share + share * n * self.docs // self.words for n in lengths], np.int64)
        return self.weights[terms] * (10**9 * counts // (1000 * counts + self.saturation * norm[owner]))


def scoring(table: DataFrame, terms: int, **settings: int) -> Scoring:
    """Corpus statistics of the table of occurrences; what is collected is one count per query term."""
    docs, total = table.agg(F.count("*"), F.sum("length")).first()
    held = np.zeros(terms, np.int64)
    for term, n in table.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    return Scoring(docs, total, np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64), **settings)


class QueryTree:
    """Queries in order of their terms, and above them nodes that hold the terms of up to ``FAN`` nodes each."""

    def __init__(self, queries: list[list[int]]):
        self.order = sorted(range(len(queries)), key=queries.__getitem__)
        nodes = [sorted(queries[q]) for q in self.order]
        self.levels = []
        while True:
            sizes = np.array([len(n) for n in nodes])
            self.levels.insert(0, (np.concatenate(nodes), np.cumsum(sizes) - sizes, sizes))
            if len(nodes) == 1:
                break
            nodes = [sorted(set().union(*nodes[k:k + FAN])) for k in range(0, len(nodes), FAN)]

    def sums(self, values: np.ndarray, level: int, nodes: np.ndarray) -> np.ndarray:
        """The sum of ``values``, one per term in the last dimension, over the terms of each node."""
        terms, first, size = (a if k == 0 else a[nodes] for k, a in enumerate(self.levels[level]))
        start = np.cumsum(size) - size
        at = np.repeat(first - start, size) + np.arange(int(size.sum()))
        return np.add.reduceat(values[..., terms[at]], start, axis=-1)

    def children(self, level: int, nodes: np.ndarray) -> np.ndarray:
        below = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
        return below[below < len(self.levels[level + 1][1])]


class Search:
    """The best documents so far for each query of a tree, in the order of the tree."""

    def __init__(self, tree: QueryTree, top: int, floors: np.ndarray):
        self.tree, self.floors = tree, floors[tree.order]
        self.scores = np.zeros((len(floors), top), np.int64)
        self.ids = np.full((len(floors), top), NO_ID)
        self.set_least()

    def set_least(self) -> None:
        """For each node of queries the score that a document must reach to count for any of them."""
        least = np.maximum(np.maximum(self.scores[:, -1], self.floors), 1)
        self.least = [least]
        for _ in self.tree.levels[1:]:
            least = np.minimum.reduceat(least, np.arange(0, len(least), FAN))
            self.least.insert(0, least)

    def add(self, ids: np.ndarray, lengths: list[int], owner: np.ndarray, terms: np.ndarray, counts: np.ndarray, scoring: Scoring) -> None:
        """Search a batch of documents, given the terms of all of them with the document that holds each."""
        # Documents with the same most frequent term and about the same length stand together, so that nodes have low maxima.
        main = np.zeros(len(ids), np.int64)
        np.maximum.at(main, owner, counts << 32 | terms)
        order = np.lexsort((lengths, main & (2**32 - 1)))
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        owner, values = place[owner], scoring.values(lengths, owner, terms, counts)
        by_leaf = np.argsort(owner, kind="stable")
        self.docs = ids[order], owner[by_leaf], terms[by_leaf], values[by_leaf]
        peaks = np.zeros((-(-len(ids) // LEAF), len(scoring.weights)), np.int64)
        np.maximum.at(peaks, (owner // LEAF, terms), values)
        self.peaks = [peaks]
        while len(peaks) > 1:
            peaks = np.maximum.reduceat(peaks, np.arange(0, len(peaks), FAN), axis=0)
            self.peaks.insert(0, peaks)
        self.visit(0, 0, 0, np.array([0]))

    def visit(self, level: int, node: int, query_level: int, queries: np.ndarray) -> None:
        """Search the documents below a node for the queries below nodes of their tree."""
        queries = queries[self.tree.sums(self.peaks[level][node], query_level, queries) >= self.least[query_level][queries]]
        if not len(queries):
            return
        if query_level + 1 < len(self.tree.levels):
            queries, query_level = self.tree.children(query_level, queries), query_level + 1
            if level + 1 == len(self.peaks):
                return self.visit(level, node, query_level, queries)
        elif level + 1 == len(self.peaks):
            return self.score(node, queries)
        for child in range(node * FAN, min(node * FAN + FAN, len(self.peaks[level + 1]))):
            self.visit(level + 1, child, query_level, queries)

    def score(self, leaf: int, queries: np.ndarray) -> None:
        """Score the documents of a leaf for ``queries`` and keep the best."""
        ids, owner, terms, values = self.docs
        ids = ids[leaf * LEAF:(leaf + 1) * LEAF]
        part = slice(*np.searchsorted(owner, (leaf * LEAF, (leaf + 1) * LEAF)))
        table = np.zeros((len(ids), self.peaks[0].shape[1]), np.int64)
        table[owner[part] - leaf * LEAF, terms[part]] = values[part]
        scores = self.tree.sums(table, len(self.tree.levels) - 1, queries).T
        better = scores.max(axis=1) >= self.least[-1][queries]
        queries, scores = queries[better], scores[better]
        if len(queries):
            scores = np.hstack([self.scores[queries], scores])
            ids = np.hstack([self.ids[queries], np.tile(ids, (len(queries), 1))])
            best = np.lexsort((ids, -scores), axis=1)[:, :self.scores.shape[1]]
            self.scores[queries], self.ids[queries] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)
            self.set_least()

    def found(self) -> pa.RecordBatch:
        """``query, doc_id, score`` of all documents that may count."""
        row, column = np.nonzero(self.scores >= np.maximum(self.floors, 1)[:, None])
        ids = self.ids[row, column]
        return pa.RecordBatch.from_arrays([pa.array(np.array(self.tree.order, np.int32)[row]), pa.array(ids, mask=ids == NO_ID), pa.array(self.scores[row, column])], ["query", "doc_id", "score"])


def search(table: DataFrame, queries: list[list[int]], scoring: Scoring, top: int, floors: np.ndarray) -> DataFrame:
    """``query, doc_id, score`` of the best documents of each task, all that reach the score in ``floors`` and so may count."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Search(QueryTree(queries), top, floors)
        for batch in batches:
            if batch.num_rows:
                lists, ids = batch.column("terms"), batch.column("doc_id").fill_null(NO_ID)
                owner = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
                best.add(ids.to_numpy(), batch.column("length").to_pylist(), owner, lists.flatten().to_numpy().astype(np.int64), batch.column("counts").flatten().to_numpy(), scoring)
        yield best.found()

    return table.mapInArrow(task, "query int, doc_id long, score long")


def best_of(found: DataFrame, top: int) -> DataFrame:
    """``found`` with a ``rank`` of up to ``top`` within each query."""
    order = W.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def top_documents(docs: DataFrame, items: DataFrame, top: int = 10, text: str = "text", item: str = "item_id", **settings: int) -> DataFrame:
    """The ``top`` best documents of each item: ``item_id, rank, doc_id, score``.

    Only scores above 0 count; among equal scores the smaller ``doc_id`` comes
    first.  Null texts and texts without words are neither found nor counted.
    Repeated documents each count; an item that is repeated as a whole counts
    once.  Items are searched in blocks of bounded size.
    """
    items = items.select(F.col(item).alias("item_id"), F.col(text).alias("text")).distinct()
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    block = F.pmod(F.xxhash64("text"), F.lit(blocks))
    found = [search_block(docs, items.where(block == b), top, text, settings) for b in range(blocks)]
    return reduce(DataFrame.unionAll, [f for f in found if f] or [items.selectExpr("item_id", "1 rank", "0L doc_id", "0L score").where("false")])


def search_block(docs: DataFrame, items: DataFrame, top: int, text: str, settings: dict[str, int]) -> DataFrame | None:
    """``top_documents`` for as many items as the tasks can hold; None if they have no terms or there are no documents."""
    found = [(i, {w for part in words(t) for w in part}) for i, t in items.collect()]
    found = [(i, held) for i, held in found if held]
    terms = {w: k for k, w in enumerate(sorted(set().union(*(held for _, held in found))))}
    table = stored(occurrences(docs, text, terms), "occurrences") if terms else None
    if not table or table.isEmpty():
        return None
    about, queries = scoring(table, len(terms), **settings), [[terms[w] for w in held] for _, held in found]
    table, first = table.where(F.size("terms") > 0), F.pmod(F.xxhash64("doc_id", "length"), F.lit(FIRST_SLICE)) == 0
    start = stored(best_of(search(table.where(first), queries, about, top, np.zeros(len(queries), np.int64)), top), "first_slice")
    floors = np.zeros(len(queries), np.int64)
    for query, score in start.where(F.col("rank") == top).select("query", "score").collect():
        floors[query] = score
    both = start.drop("rank").unionAll(search(table.where(~first), queries, about, top, floors))
    names = docs.sparkSession.createDataFrame([(k, i) for k, (i, _) in enumerate(found)], items.select(F.lit(0).alias("query"), "item_id").schema)
    return best_of(both, top).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
