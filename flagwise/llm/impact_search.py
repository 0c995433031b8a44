"""Ranked lexical search: the highest-scoring documents of every query text, exactly.

A document is a vector of impacts, one for each of its terms, and a query one of term counts times
term weights; a score is their inner product. The vectors are sorted by length and searched from the
longest down, in buckets of near equal length. The score of the k-th best document found so far is a
query's bar. By the Cauchy-Schwarz inequality a bucket can only hold a better one if its greatest
length times that of the query reaches the bar. Inside a bucket the heaviest terms of the query are
looked at first: what they give, plus the product of the lengths of what is left of both vectors, is
a bound for each document. Those that reach the bar are scored again in whole numbers.

Only the sorted vectors are searched, in a few rounds that grow, so that most tasks start with high
bars. Queries go to the tasks in blocks of a fixed size, however many there are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagwise.llm.scratch import Scratch

#: Queries that are searched at once, and the most distinct terms that they may have together unless a single one has more.
BLOCK_QUERIES = 1_000
BLOCK_TERMS = 50_000
#: Terms of a query that bound its scores inside a bucket.
HEAVY_TERMS = 8
#: Cells of the table of terms and documents that one bucket fills.
BUCKET_CELLS = 4_000_000
#: Shares of the documents, by length, that the rounds end at.
ROUND_ENDS = (0.02, 0.2, 1.0)

#: Floating-point bounds are raised by this much, so that rounding never hides a document.
SLACK = 1 + 1e-9

#: Letters, digits and all bytes beyond ASCII form terms; anything else separates them. Only A-Z are lower-cased.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: Stands for a null id, which comes after all others.
NO_ID = (1 << 63) - 1


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, in order; a null text has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


@dataclass
class Queries:
    """A block of query texts as vectors over their own terms."""

    ids: list
    vocabulary: dict[bytes, int]
    terms: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def blocks(cls, items: DataFrame, id_col: str, text_col: str) -> Iterator[Queries]:
        block = cls([], {}, [], [])
        for row in items.select(id_col, text_col).distinct().toLocalIterator():
            counts = Counter(terms(row[1]))
            if not counts:
                continue
            if len(block.ids) == BLOCK_QUERIES or block.ids and len(block.vocabulary.keys() | counts.keys()) > BLOCK_TERMS:
                yield block
                block = cls([], {}, [], [])
            block.ids.append(row[0])
            block.terms.append(np.array([block.vocabulary.setdefault(t, len(block.vocabulary)) for t in counts]))
            block.counts.append(np.array(list(counts.values()), dtype=np.int64))
        if block.ids:
            yield block


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Per document that has a term: its number of terms, and how often it holds each term of the vocabulary."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = known.value.get
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                own = batch.slice(start, 1000)
                sizes, offsets, found, times = [], [0], [], []
                for value in own.column(1):
                    words = terms(value.as_py())
                    held = Counter(map(find, words))
                    held.pop(None, None)
                    sizes.append(len(words))
                    found += held.keys()
                    times += held.values()
                    offsets.append(len(found))
                columns = [own.column(0), pa.array(sizes, pa.int64()), _lists(offsets, np.array(found, np.int32)), _lists(offsets, np.array(times, np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "terms", "times"])

    number = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id")
    return docs.select(number, text_col).mapInArrow(run, "doc_id long, n long, terms array<int>, times array<long>").where("n > 0")


def impact_vectors(counted: DataFrame, weights: np.ndarray, documents: int, total: int) -> DataFrame:
    """Per document with a term of the vocabulary: the impact of each such term, and the vector's length.

    Weights are split evenly between both vectors, so lengths count an impact times the root of its term's weight.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lists, times = batch.column(2), batch.column(3).flatten().to_numpy()
            offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            found = lists.flatten().to_numpy()
            size = 75 + 25 * batch.column(1).to_numpy() * documents // total
            impact = 10**9 * times // (1000 * times + 12 * np.repeat(size, np.diff(offsets)))
            length = np.sqrt(np.add.reduceat(weights[found] * (impact.astype(float) ** 2), offsets[:-1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(length), _lists(offsets, found), _lists(offsets, impact.astype(np.int32))],
                names=["doc_id", "length", "terms", "impacts"],
            )

    return counted.where(F.size("terms") > 0).mapInArrow(run, "doc_id long, length double, terms array<int>, impacts array<int>")


class _Best:
    """The best documents found for one query so far."""

    def __init__(self, k: int, bar: int) -> None:
        self._k, self.bar = k, bar
        self.scores = self.ids = np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self._k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self._k:
            self.bar = max(self.bar, int(self.scores[-1]))


def search(vectors: DataFrame, queries: Queries, weights: np.ndarray, bars: list[int], k: int) -> DataFrame:
    """The best ``k`` documents of each query that a task finds at or above the query's bar; ``vectors`` come by falling length."""
    sent = vectors.sparkSession.sparkContext.broadcast((queries.terms, queries.counts, weights, bars))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms_of, counts_of, weight, lowest = sent.value
        best = [_Best(k, bar) for bar in lowest]
        plans = []
        for own, counts in zip(terms_of, counts_of):
            factor = counts * weight[own]
            part = counts**2 * weight[own].astype(float)
            order = np.argsort(-part, kind="stable")
            heavy, rest = order[:HEAVY_TERMS], order[HEAVY_TERMS:]
            plans.append((own, factor, math.sqrt(part.sum()), own[heavy], factor[heavy].astype(float), weight[own[heavy]].astype(float), math.sqrt(part[rest].sum())))
        table = np.zeros((len(weight), max(1, BUCKET_CELLS // len(weight))))
        for batch in batches:
            for start in range(0, batch.num_rows, table.shape[1]):
                bucket = batch.slice(start, table.shape[1])
                ids, length = bucket.column(0).to_numpy(), bucket.column(1).to_numpy()
                longest = length.max() * SLACK
                open_plans = [(b, p) for b, p in zip(best, plans) if p[2] * longest >= b.bar]
                if not open_plans:
                    continue
                lists = bucket.column(2)
                rows, at = lists.flatten().to_numpy(), np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
                table[rows, at] = bucket.column(3).flatten().to_numpy()
                square = length**2
                for found, (own, factor, _, heavy, heavy_factor, heavy_weight, rest) in open_plans:
                    seen = table[heavy, : len(ids)]
                    left = np.sqrt(np.maximum(square * SLACK - heavy_weight @ (seen * seen), 0))
                    likely = np.flatnonzero((heavy_factor @ seen + rest * left) * SLACK >= found.bar)
                    if len(likely):
                        scores = factor @ table[own[:, None], likely].astype(np.int64)
                        good = scores >= found.bar
                        if good.any():
                            found.add(scores[good], ids[likely[good]])
                table[rows, at] = 0
        for number, found in enumerate(best):
            if len(found.ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found.ids), number, np.int32)), pa.array(found.ids), pa.array(found.scores)], names=["query", "doc_id", "score"]
                )

    return vectors.mapInArrow(run, "query int, doc_id long, score long")


def _search_block(docs: DataFrame, queries: Queries, k: int, scratch: Scratch, id_col: str, text_col: str) -> list[tuple]:
    """The rows (query id, rank, document, score) of one block; at most ``k`` for each query."""
    counted = scratch.save(count_terms(docs, queries.vocabulary, id_col, text_col), "term-counts")
    documents, total = counted.agg(F.count("*"), F.sum("n")).first()
    if not documents:
        return []
    weights = np.zeros(len(queries.vocabulary), np.int64)
    for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
    # Documents of equal length are dealt by id, as copies may be a large part of all.
    by_length = impact_vectors(counted, weights, documents, total).repartitionByRange(F.desc("length"), F.xxhash64("doc_id"))
    vectors = scratch.save(by_length.sortWithinPartitions(F.desc("length")), "vectors")
    ends = vectors.agg(F.percentile_approx("length", F.array(*[F.lit(1 - end) for end in ROUND_ENDS[:-1]]), 10_000)).first()[0]
    best = [_Best(k, 1) for _ in queries.ids]
    lengths = [math.sqrt(float(counts**2 @ weights[own])) for own, counts in zip(queries.terms, queries.counts)]
    upper = math.inf
    for lower in [*(ends or []), 0.0]:
        # No shorter document reaches any bar.
        needed = min((b.bar / length for b, length in zip(best, lengths) if length), default=math.inf) / SLACK**2
        bucket = vectors.where((F.col("length") < upper) & (F.col("length") >= max(lower, needed)))
        found = search(bucket, queries, weights, [b.bar for b in best], k)
        order = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        for number, doc, score in found.select("*", order.alias("place")).where(F.col("place") <= k).drop("place").collect():
            best[number].add(np.array([score]), np.array([doc]))
        upper = lower
    scratch.drop(counted)
    scratch.drop(vectors)
    return [
        (query, rank, None if doc == NO_ID else doc, score)
        for query, found in zip(queries.ids, best)
        for rank, (doc, score) in enumerate(zip(found.ids.tolist(), found.scores.tolist()), 1)
    ]


def top_documents(
    docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The ``k`` highest-scoring documents of every item, ranked over all documents.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. Documents with a score of 0 are
    left out, so an item may have fewer, and one without terms or with a null text has none. Equal
    scores come by ascending id, a null id last. Repeated documents are ranked one by one; a repeated
    item counts once. Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "search")
    item_type = items.schema[item_id_col].dataType.simpleString()
    schema = f"item_id {item_type}, rank int, doc_id long, score long"
    found = [
        scratch.save(spark.createDataFrame(_search_block(docs, block, k, scratch, id_col, text_col), schema), "ranks")
        for block in Queries.blocks(items, item_id_col, item_text_col)
    ]
    result = spark.createDataFrame([], schema)
    for part in found:
        result = result.union(part)
    return result
