"""Benchmark decontamination: find test items quoted in training documents.

The items' windows of consecutive words are searched in all documents at once
by the Wu-Manber method, with words as symbols.  For windows of one length a
shift table tells, from the two words at the end of the current position, how
far the search may jump without missing a window.  Where it may not jump,
the two words select the few windows that end in them, and comparing all
words confirms or rejects each.  Many positions of a batch of documents
advance together as numpy arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worklog.llm.rows import documents_at, stored
from worklog.llm.words import ALNUM, hashed_words, mix

WINDOW = 10
# Windows searched in one pass over the documents; each takes about 120 bytes in a Python worker.
WINDOWS_PER_PASS = 1_000_000
_TABLE_BITS = 20
_LANE = 64
_FACTOR = np.uint64(0xD6E8FEB86659FD93)

_FOUND = "struct<n_words:int,spans:array<struct<first:int,last:int>>,items:array<string>>"


class Patterns(NamedTuple):
    """Windows of one length with their search tables."""

    words: np.ndarray  # a row of word hashes per window, ordered by the hash of the last block
    blocks: np.ndarray  # that hash per window
    shifts: np.ndarray  # how far a position may jump, by block
    items: list[list[str]]  # the items that hold each window


def _blocks(words: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Hash of the last ``size`` words at each position."""
    last = words[ends]
    return mix(last * _FACTOR + words[ends - 1]) if size == 2 else mix(last * _FACTOR)


def build_patterns(windows: list[tuple[bytes, list[str]]]) -> list[Patterns]:
    """Search tables for windows given as packed word hashes, one set per length."""
    found = []
    for length in sorted({len(w) // 8 for w, _ in windows}):
        own = [(w, items) for w, items in windows if len(w) // 8 == length]
        words = np.frombuffer(b"".join(w for w, _ in own), np.uint64).reshape(-1, length)
        size = min(2, length)
        shifts = np.full(1 << _TABLE_BITS, length - size + 1, dtype=np.uint8)
        for end in range(size - 1, length):
            flat, at = np.ascontiguousarray(words[:, end - size + 1 : end + 1]).ravel(), np.arange(len(words)) * size
            block = _blocks(flat, at + size - 1, size)
            np.minimum.at(shifts, (block >> np.uint64(64 - _TABLE_BITS)).astype(np.int64), length - 1 - end)
        order = np.argsort(block, kind="stable")
        found.append(Patterns(words[order], block[order], shifts, [own[i][1] for i in order]))
    return found


def search(words: np.ndarray, text_starts: np.ndarray, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """First word and window number of every occurrence within one text.

    ``text_starts`` gives, for the texts in ``words``, where each begins; an
    occurrence may not reach over such a point.
    """
    length = patterns.words.shape[1]
    size = min(2, length)
    lanes = np.arange(length - 1, len(words), _LANE)
    stops = np.minimum(lanes + _LANE, len(words))
    firsts, numbers = [], []
    while len(lanes):
        block = _blocks(words, lanes, size)
        jump = patterns.shifts[(block >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)].astype(np.int64)
        here = jump == 0
        if here.any():
            ends, block = lanes[here], block[here]
            low = np.searchsorted(patterns.blocks, block, "left")
            count = np.searchsorted(patterns.blocks, block, "right") - low
            ends = np.repeat(ends, count)
            tried = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
            for k in range(length):
                same = words[ends - (length - 1) + k] == patterns.words[tried, k]
                ends, tried = ends[same], tried[same]
            begins = ends - (length - 1)
            whole = np.searchsorted(text_starts, begins, "right") == np.searchsorted(text_starts, ends, "right")
            firsts.append(begins[whole])
            numbers.append(tried[whole])
        lanes = lanes + np.maximum(jump, 1)
        going = lanes < stops
        lanes, stops = lanes[going], stops[going]
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *firsts]), np.concatenate([empty, *numbers])


def _occurrences(texts: pa.Array, patterns: list[Patterns]) -> pa.Array:
    """Per text: number of words, merged spans of quoted words, and the items quoted."""
    rows = []
    for run in hashed_words(texts, ALNUM):
        spans: dict[int, list[tuple[int, int]]] = {}
        items: dict[int, set[str]] = {}
        for own in patterns:
            length = own.words.shape[1]
            firsts, numbers = search(run.hashes, run.offsets[:-1], own)
            texts_of = np.searchsorted(run.offsets, firsts, "right") - 1
            for text, first, number in zip(texts_of.tolist(), firsts.tolist(), numbers.tolist()):
                first -= int(run.offsets[text])
                spans.setdefault(text, []).append((first, first + length - 1))
                items.setdefault(text, set()).update(own.items[number])
        for i in range(len(run)):
            merged: list[dict[str, int]] = []
            for first, last in sorted(spans.get(i, ())):
                if merged and first <= merged[-1]["last"] + 1:
                    merged[-1]["last"] = max(merged[-1]["last"], last)
                else:
                    merged.append({"first": first, "last": last})
            count = int(run.offsets[i + 1] - run.offsets[i])
            rows.append({"n_words": count, "spans": merged, "items": sorted(items.get(i, ()))})
    span = pa.struct([("first", pa.int32()), ("last", pa.int32())])
    return pa.array(rows, pa.struct([("n_words", pa.int32()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]))


def _finder(tables: Broadcast):
    """The search over one pass's tables as a column function."""

    @F.arrow_udf(_FOUND)
    def occurrences(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _occurrences(texts, tables.value)

    return occurrences


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of the items (packed word hashes) with the items that hold each."""

    @F.arrow_udf("array<binary>")
    def windows(texts: pa.Array) -> pa.Array:
        found = []
        for run in hashed_words(texts, ALNUM):
            for i in range(len(run)):
                words = run.hashes[run.offsets[i] : run.offsets[i + 1]]
                width = min(window, len(words))
                found.append([words[k : k + width].tobytes() for k in range(len(words) - width + 1)] if width else [])
        return pa.array(found, pa.list_(pa.binary()))

    return (
        benchmark.select(F.col("item_id").cast("string").alias("item"), F.explode(windows("text")).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item").alias("items"))
    )


def quoted_words(spans: Column) -> Column:
    """Number of words that a list of spans covers, overlaps counted once."""
    start = F.struct(F.lit(-1).alias("last"), F.lit(0).cast("long").alias("n"))

    def add(seen: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["last"] - F.greatest(seen["last"], span["first"] - 1))
        return F.struct(F.greatest(seen["last"], span["last"]).alias("last"), (seen["n"] + new).alias("n"))

    return F.aggregate(F.array_sort(spans), start, add, lambda seen: seen["n"])


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, windows_per_pass: int = WINDOWS_PER_PASS
) -> DataFrame:
    """Add to every document which benchmark items it quotes, and where.

    Words are runs of ASCII letters and digits and of characters beyond
    ASCII, compared without regard to the case of A-Z.  An item is quoted if
    ``window`` of its consecutive words occur, or the whole item if it is
    shorter.  ``benchmark`` has ``item_id`` and ``text``; several rows of one
    id are one item.  An item without an id marks the words it shares but
    cannot be listed.

    The result keeps all columns and rows of ``docs`` and adds the column
    ``quotes`` (in place of one of that name) with ``n_words``, ``spans``
    (first and last word, from 0) and ``items`` (ids as sorted strings).  A
    null or empty text has no words; without items nothing is quoted.

    The windows of one pass are held by every worker; a benchmark with more
    than ``windows_per_pass`` is searched in several passes over the documents.
    """
    spark = docs.sparkSession
    windows = stored(item_windows(benchmark, window))
    passes = max(1, -(-windows.count() // windows_per_pass))
    found = []
    for k in range(passes):
        part = windows.filter(F.pmod(F.xxhash64("window"), F.lit(passes)) == k).toArrow().to_pydict()
        tables = spark.sparkContext.broadcast(
            build_patterns([(bytes(w), sorted(i)) for w, i in sorted(zip(part["window"], part["items"]))])
        )

        found.append(f"_found_{k}")
        docs = docs.withColumn(found[-1], _finder(tables)("text"))
        if k + 1 < passes:
            docs = stored(docs)
    quotes = F.struct(
        F.col(f"{found[0]}.n_words").alias("n_words"),
        F.flatten(F.array(*(F.col(f"{c}.spans") for c in found))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(f"{c}.items") for c in found))))).alias("items"),
    )
    return docs.withColumn("quotes", quotes).drop(*found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that quote no benchmark item; all columns stay."""
    columns = [F.col(f"_doc.`{c}`").alias(c) for c in docs.columns]
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc"), "text")
    return find_benchmark_items(packed, benchmark).filter(F.size("quotes.spans") == 0).select(*columns)


def run_benchmark_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document quote benchmark items, and a digest of which items."""
    docs = documents_at(spark, folder).select("doc_id", "text")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    hit = quoted_words(F.col("quotes.spans"))
    return (
        find_benchmark_items(docs, benchmark)
        .select("doc_id", "quotes", hit.alias("n_hit"))
        .select(
            "doc_id",
            F.col("quotes.n_words").cast("long").alias("n_words"),
            "n_hit",
            F.size("quotes.items").cast("long").alias("n_items"),
            F.sha2(F.array_join("quotes.items", ","), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
            F.col("quotes.items").alias("items"),
            F.col("quotes.spans").alias("spans"),
        )
    )
