"""Ranked word search over a corpus with ball trees, exact to the last digit.

Every document is a sparse vector with one coordinate per search word: the
word's weight times how prominent it is in the document.  The score of a
document for an item is the sum of the coordinates of the item's words, an
inner product.  Documents are grouped into balls inside balls, each with a
centre and a radius.  No document of a ball can score higher than the centre
does plus the radius times the length of the item's vector, so the search
opens the most promising ball first and ends when the best one left cannot
reach the results it has.  Only documents in the smallest balls are scored,
in whole numbers; bounds are rounded up, so that rounding never hides a
document.

Each task builds trees over its own documents and keeps the best results of
one tree as the limit for the next.  What leaves a task is the few best
documents per item.  Only words of the items matter, so vectors are short and
the words of the corpus are never collected.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklog.llm.rows import documents_at, stored, written
from worklog.llm.words import ALNUM, hashed_words

TOP = 10
# Documents per tree, entries of their vectors per tree, and documents per smallest ball.
TREE_ROWS = 1 << 13
TREE_ENTRIES = 1 << 22
LEAF_ROWS = 32
# Words of items that are searched at once; more items take further passes.
WORDS_PER_PASS = 1 << 20

_NO_ID = (1 << 63) - 1


class Items(NamedTuple):
    """The items of one pass: their ids, and their words as places in the list of all words."""

    ids: pa.Array
    words: np.ndarray
    offsets: np.ndarray
    places: np.ndarray


class Vectors(NamedTuple):
    """Sparse vectors of some documents: entries of document ``i`` start at ``starts[i]``."""

    docs: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    impacts: np.ndarray
    values: np.ndarray

    def rows(self, chosen: np.ndarray) -> "Vectors":
        sizes = np.diff(np.append(self.starts, len(self.places)))[chosen]
        starts = np.cumsum(sizes) - sizes
        entries = np.arange(sizes.sum()) + np.repeat(self.starts[chosen] - starts, sizes)
        return Vectors(self.docs[chosen], starts, self.places[entries], self.impacts[entries], self.values[entries])

    def dot(self, other: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * other[self.places], self.starts)


class Ball(NamedTuple):
    """Upper bounds of the score per item, and two smaller balls or the documents themselves."""

    bounds: np.ndarray
    parts: tuple["Ball", "Ball"] | None
    vectors: Vectors | None


def item_words(benchmark: DataFrame) -> DataFrame:
    """Distinct words of every item as hashes; several rows of one id are one item."""

    @F.arrow_udf("array<long>")
    def words(texts: pa.Array) -> pa.Array:
        found = [np.unique(run.hashes[a:b]).view(np.int64) for run in hashed_words(texts, ALNUM) for a, b in zip(run.offsets, run.offsets[1:])]
        return pa.array(found, pa.list_(pa.int64()))

    return (
        benchmark.select("item_id", F.explode(words("text")).alias("word"))
        .groupBy("item_id")
        .agg(F.collect_set("word").alias("words"))
    )


def _items(rows: pa.Table) -> Items:
    lists = rows.column("words").combine_chunks()
    flat = lists.flatten().to_numpy().view(np.uint64)
    words, places = np.unique(flat, return_inverse=True)
    sizes = lists.value_lengths().to_numpy()
    return Items(rows.column("item_id").combine_chunks(), words, np.concatenate([[0], np.cumsum(sizes)]), places)


def _count_words(items: Broadcast):
    """Number of words of each text, and how often each item word occurs in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = items.value.words
        for batch in batches:
            for part in hashed_words(batch.column("text"), ALNUM):
                sizes = np.diff(part.offsets)
                place = np.minimum(np.searchsorted(wanted, part.hashes), len(wanted) - 1)
                hits = np.flatnonzero(wanted[place] == part.hashes)
                text = np.searchsorted(part.offsets, hits, "right") - 1
                pairs, counts = np.unique(text * len(wanted) + place[hits], return_counts=True)
                offsets = np.searchsorted(pairs, np.arange(len(part) + 1) * len(wanted)).astype(np.int32)
                yield pa.record_batch(
                    [
                        batch.column("id").slice(part.first, len(part)),
                        pa.array(sizes.astype(np.int64)),
                        pa.ListArray.from_arrays(offsets, (pairs % len(wanted)).astype(np.int32)),
                        pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
                    ],
                    ["id", "n", "places", "counts"],
                )

    return run


def _ball(vectors: Vectors, items: Items, scale: np.ndarray, lengths: np.ndarray) -> Ball:
    """Build a tree, halving the documents along the line between two that lie far apart."""
    n = len(vectors.docs)
    centre = np.bincount(vectors.places, weights=vectors.values, minlength=len(scale)) / n
    squares = np.add.reduceat(vectors.values**2, vectors.starts)
    own = centre @ centre
    # Rounding errors of the three terms are far below a billionth of their size.
    distances = np.maximum(squares - 2 * vectors.dot(centre) + own, 0) + 1e-9 * (squares + own)
    centres = np.add.reduceat((centre * scale)[items.places], items.offsets[:-1])
    bounds = (centres + math.sqrt(distances.max()) * lengths) * (1 + 1e-9) + 1
    if n <= LEAF_ROWS:
        return Ball(bounds, None, vectors)
    ends = []
    for _ in range(2):
        end = np.zeros(len(scale))
        one = vectors.rows(np.array([np.argmax(distances)]))
        end[one.places] = one.values
        ends.append(vectors.dot(end))
        distances = squares - 2 * ends[-1]
    order = np.argpartition(ends[0] - ends[1], n // 2)
    halves = (vectors.rows(np.sort(half)) for half in (order[: n // 2], order[n // 2 :]))
    return Ball(bounds, tuple(_ball(half, items, scale, lengths) for half in halves), None)


def _search(root: Ball, items: Items, best: list[list[tuple[int, int]]]) -> None:
    """Improve the best results per item, (-score, document) in order, by those in a tree."""
    wanted = np.zeros(len(items.words), np.int64)
    for item, results in enumerate(best):
        own = items.places[items.offsets[item] : items.offsets[item + 1]]
        wanted[own] = 1
        queue, made = [(-root.bounds[item], 0, root)], 0
        while queue:
            bound, _, ball = heapq.heappop(queue)
            least = -results[-1][0] if len(results) == TOP else 1
            if -bound < least:
                break
            if ball.parts:
                for part in ball.parts:
                    made += 1
                    heapq.heappush(queue, (max(bound, -part.bounds[item]), made, part))
                continue
            scores = np.add.reduceat(ball.vectors.impacts * wanted[ball.vectors.places], ball.vectors.starts)
            good = np.flatnonzero(scores >= least)
            if len(good):
                results += zip((-scores[good]).tolist(), ball.vectors.docs[good].tolist())
                results.sort()
                del results[TOP:]
        wanted[own] = 0


def _search_all(items: Broadcast, weights: Broadcast, n_docs: int, n_words: int):
    """The best documents of one task for every item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, (weight, scale) = items.value, weights.value
        lengths = np.sqrt(np.add.reduceat(scale[own.places] ** 2, own.offsets[:-1]))
        best: list[list[tuple[int, int]]] = [[] for _ in range(len(own.ids))]
        for batch in batches:
            lists = batch.column("places")
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            places = lists.flatten().to_numpy().astype(np.int64)
            counts = batch.column("counts").flatten().to_numpy().astype(np.int64)
            prominence = 10 + 90 * batch.column("n").to_numpy() * n_docs // n_words
            impacts = weight[places] * (1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(prominence, sizes)))
            docs, starts = batch.column("id").to_numpy(), np.cumsum(sizes) - sizes
            vectors = Vectors(docs, starts, places, impacts, impacts / scale[places])
            first = 0
            while first < len(docs):
                last = max(first + 1, int(np.searchsorted(starts, starts[first] + TREE_ENTRIES)))
                last = min(last, first + TREE_ROWS, len(docs))
                _search(_ball(vectors.rows(np.arange(first, last)), own, scale, lengths), own, best)
                first = last
        rows = [(item, doc, -score) for item, results in enumerate(best) for score, doc in results]
        item, doc, score = (pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([], [], [])))
        yield pa.record_batch([own.ids.take(item), doc, score], ["item_id", "id", "score"])

    return run


def _search_pass(docs: DataFrame, rows: pa.Table, item_type: str) -> DataFrame:
    spark = docs.sparkSession
    found = _items(rows)
    items = spark.sparkContext.broadcast(found)
    vectors = written(docs.mapInArrow(_count_words(items), "id long, n long, places array<int>, counts array<int>"))
    n_docs, n_words = vectors.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(found.words), np.int64)
    counted = vectors.select(F.explode("places").alias("place")).groupBy("place").count().toArrow()
    holders[counted.column("place").to_numpy()] = counted.column("count").to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
    # Bounds hold for any scale of the coordinates; they are tight if each word varies about as much as the others.
    scale = np.sqrt(np.maximum(weight, 1) * np.sqrt((holders + 1) / (n_docs + 1)))
    search = _search_all(items, spark.sparkContext.broadcast((weight, scale)), n_docs, max(n_words, 1))
    return vectors.filter("size(places) > 0").mapInArrow(search, f"item_id {item_type}, id long, score long")


def rank_documents(docs: DataFrame, benchmark: DataFrame, words_per_pass: int = WORDS_PER_PASS) -> DataFrame:
    """The ``TOP`` documents of ``docs`` for every item of ``benchmark``, best first.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``, ``benchmark``
    ``item_id`` and ``text``; other columns are ignored.  Words are runs of
    ASCII letters and digits and of characters beyond ASCII, compared without
    regard to the case of A-Z.  Returns ``item_id``, ``rank``, ``doc_id`` and
    ``score``; a document that shares no word with an item, or only words that
    nearly all documents have, scores 0 and is not listed.

    Equal scores are ranked by id, rows without an id last.  Rows that repeat
    an id are ranked each on their own.  A null text has no words.  Several
    rows of one item id are one item; an item without words has no results.
    """
    items = stored(item_words(benchmark))
    passes = -(-(items.agg(F.sum(F.size("words"))).first()[0] or 0) // words_per_pass)
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), "text")
    found = docs.sparkSession.createDataFrame([], f"item_id {item_type}, id long, score long")
    for k in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).toArrow()
        if len(part):
            found = found.union(_search_pass(texts, part, item_type))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= TOP)
        .select("item_id", "rank", F.nullif("id", F.lit(_NO_ID)).alias("doc_id"), "score")
    )


def run_ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents for every benchmark item, among all documents."""
    return rank_documents(documents_at(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
