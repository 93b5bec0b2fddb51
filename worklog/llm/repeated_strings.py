"""Removing long strings that occur more than once, by a depth-limited radix sort of suffixes.

A suffix array would put all suffixes of the corpus in order; to find strings
of ``LENGTH`` bytes that start in two places it is enough to order suffixes
by their first ``LENGTH`` bytes.  The sort goes from coarse digits to fine
ones, most significant first, and looks at a suffix again only while others
still share its digits.  After the last pass, groups of equal suffixes are
exactly the repeated strings.

Suffixes do not move one by one.  Every string of ``LENGTH`` bytes has an
anchor, the place of the smallest 8-byte hash near its start, which depends
on the string alone.  Neighbouring suffixes with the same anchor form one
piece, about 50 suffixes on average.  Its first digit is the part common to
all suffixes that an anchor can have; pieces whose digit nobody shares drop
out.  If all bytes of a piece also occur elsewhere, all of its strings are
repeated at once.  Only pieces in between, at the edges of repeated text, are
cut into smaller ones with longer digits for the next pass, down to single
suffixes.

Digits are compared as 64-bit hashes.  Memory per task stays flat for texts
of any length, and a string that a third of all documents share is counted on
every partition before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklog.llm.rows import documents_at, written
from worklog.llm.words import SLICE_BYTES, byte_slices, mix
from worklog.operators.skew import join_frequent

LENGTH = 200
# An anchor lies at most this far behind the start of its string.
REACH = 100
# Suffixes per piece in each pass, by their distance to the anchor.
PASSES = (REACH + 1, 10, 1)

_ROWS = 4096
_BASE = 0x5851F42D4C957F2D
_WIDTH = REACH + LENGTH
_UP = np.array([pow(_BASE, k, 1 << 64) for k in range(_WIDTH)], np.uint64)
_DOWN = np.array([pow(_BASE, -k, 1 << 64) for k in range(_WIDTH + 1)], np.uint64)
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOW = np.uint64((1 << 32) - 1)

PIECE = "doc long, anchor int, near short, far short, digit long, whole long"

# Reference statement for small tables of ASCII texts: the documents' bytes covered by repeated strings.
REPEATED_STRINGS_SQL = f"""
WITH starts AS (
  SELECT doc_id, unnest(range(1, length(text) - {LENGTH - 2})) AS at, text FROM documents WHERE length(text) >= {LENGTH}),
strings AS (SELECT doc_id, at, count(*) OVER (PARTITION BY substring(text, at, {LENGTH})) AS n FROM starts),
covered AS (SELECT DISTINCT doc_id, unnest(range(at, at + {LENGTH})) AS at FROM strings WHERE n > 1)
SELECT d.doc_id, coalesce(strlen(d.text), 0) AS n_bytes, count(c.at) AS n_removed
FROM documents d LEFT JOIN covered c USING (doc_id) GROUP BY ALL
"""


def _smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onwards = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(onwards[: len(values) - width + 1], upto[width - 1 : len(values)])


def _first_pieces(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchor, nearest and farthest string start of every piece; ``bounds`` says where texts begin and end."""
    for skip in range(0, len(data) - LENGTH + 1, SLICE_BYTES):
        part = data[skip : skip + SLICE_BYTES + LENGTH - 1]
        starts = np.arange(len(part) - LENGTH + 1)
        ends = bounds[np.searchsorted(bounds, starts + skip, "right")]
        starts = starts[starts + skip + LENGTH <= ends]
        if not len(starts):
            continue
        grams = np.ndarray(len(part) - 7, "<u8", np.ascontiguousarray(part), strides=(1,))
        order = (mix(grams) & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
        anchors = (_smallest_within(order, REACH + 1)[starts] & _LOW).astype(np.int64)
        cuts = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        firsts, lasts = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(anchors)]]) - 1
        anchors = anchors[firsts]
        yield anchors + skip, anchors - starts[lasts], anchors - starts[firsts]


def _finer(near: np.ndarray, far: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Cut pieces at multiples of ``width``: row of the old piece, number of the part, nearest and farthest."""
    first = near // width
    count = far // width - first + 1
    row = np.repeat(np.arange(len(near)), count)
    part = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + first[row]
    return row, part, np.maximum(near[row], part * width), np.minimum(far[row], part * width + width - 1)


def _digits(
    data: np.ndarray, anchors: np.ndarray, part: np.ndarray, near: np.ndarray, far: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the bytes that all suffixes of a part have in common, and of all bytes that the piece covers."""
    found = np.empty((2, len(anchors)), np.uint64)
    for k in range(0, len(anchors), _ROWS):
        some = slice(k, k + _ROWS)
        at = np.clip(anchors[some, None] + np.arange(-REACH, LENGTH), 0, len(data) - 1)
        sums = np.zeros((len(at), _WIDTH + 1), np.uint64)
        np.cumsum(_CODES[data[at]] * _UP, axis=1, out=sums[:, 1:])
        rows, low = np.arange(len(at)), part[some] * width
        high = np.minimum(low + width - 1, REACH)
        for kind, first, last, salt in (
            (0, REACH - low, _WIDTH - high, low),
            (1, REACH - far[some], _WIDTH - near[some], near[some] * LENGTH + far[some]),
        ):
            total = (sums[rows, last] - sums[rows, first]) * _DOWN[first]
            found[kind, some] = mix(mix(total) + salt.astype(np.uint64))
    return found[0].view(np.int64), found[1].view(np.int64)


def _pieces(width: int, first_pass: bool):
    """Make the pieces of one pass from texts, or from texts and the pieces still open."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column("doc").to_numpy(zero_copy_only=False)
            for first, data, bounds in byte_slices(batch.column("text")):
                if first_pass:
                    found = _first_pieces(data, bounds)
                else:
                    lists = batch.column("open").slice(first, len(bounds) - 1)
                    anchor, near, far = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in lists.flatten().flatten())
                    text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
                    found = [(anchor + bounds[text], near, far)]
                for anchor, near, far in found:
                    row, part, near, far = _finer(near, far, width)
                    anchor = anchor[row]
                    text = np.searchsorted(bounds, anchor, "right") - 1
                    digit, whole = _digits(data, anchor, part, near, far, width)
                    columns = docs[first + text], (anchor - bounds[text]).astype(np.int32), near.astype(np.int16)
                    columns += far.astype(np.int16), digit, whole
                    yield pa.record_batch([pa.array(c) for c in columns], ["doc", "anchor", "near", "far", "digit", "whole"])

    return run


def _sorted_out(pieces: DataFrame) -> DataFrame:
    """Pieces that share their digit with another: whether they are ``repeated`` as a whole, and whether still ``open``.

    A piece is open if others with the same digit differ from it.  Of pieces
    that are equal as a whole, one goes on for the others to meet.
    """
    place = F.xxhash64("doc", "anchor")
    ends = F.min(place).alias("one"), F.max(place).alias("other"), F.count("*").alias("size")
    digits = pieces.groupBy("digit").agg(F.min("whole").alias("low"), F.max("whole").alias("high"), *ends)
    digits = written(digits.filter("one <> other").select("digit", "size", F.expr("low <> high").alias("mixed")))
    shared = written(join_frequent(pieces, digits, ["digit"], "size", pieces.count()).drop("size"))
    mixed = shared.filter("mixed")
    equal = written(mixed.groupBy("digit", "whole").agg(*ends))
    columns = ["doc", "anchor", "near", "far"]
    return (
        join_frequent(mixed, equal, ["digit", "whole"], "size", mixed.count())
        .select(*columns, F.expr("one <> other").alias("repeated"), (F.col("one") == place).alias("open"))
        .union(shared.filter("NOT mixed").select(*columns, F.lit(True), F.lit(False)))
    )


def repeated_starts(docs: DataFrame) -> DataFrame:
    """Where strings of ``LENGTH`` bytes start that also start elsewhere: ``doc``, ``first``, ``last``.

    ``docs`` has a key ``doc`` and ``text``; rows of one key are one document.
    """
    pieces = docs.mapInArrow(_pieces(PASSES[0], True), PIECE)
    found = []
    for k, width in enumerate(PASSES):
        if k:
            pieces = docs.join(still_open, "doc").mapInArrow(_pieces(width, False), PIECE)
        state = written(_sorted_out(written(pieces)))
        found.append(
            state.filter("repeated").select("doc", F.expr("anchor - far").alias("first"), F.expr("anchor - near").alias("last"))
        )
        still_open = state.filter("open").groupBy("doc").agg(F.collect_list(F.struct("anchor", "near", "far")).alias("open"))
    return found[0].union(found[1]).union(found[2])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the covered spans of each text and cut them out."""
    for batch in batches:
        spans, kept = [], []
        texts = batch.column("text").cast(pa.large_binary())
        for text, starts in zip(texts, batch.column("starts")):
            text, merged = text.as_py(), []
            for start in sorted((s["first"], s["last"] + LENGTH) for s in starts.as_py() or ()):
                if merged and start[0] <= merged[-1][1]:
                    merged[-1] = merged[-1][0], max(merged[-1][1], start[1])
                else:
                    merged.append(start)
            edges = [0, *(edge for span in merged for edge in span), len(text)]
            spans.append([{"first": a, "end": b} for a, b in merged])
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        span = pa.struct([("first", pa.int32()), ("end", pa.int32())])
        yield pa.record_batch(
            [batch.column("doc_id"), texts.cast(pa.binary()), pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())],
            ["doc_id", "bytes", "spans", "kept"],
        )


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Cut every byte out of the documents that a repeated string of ``LENGTH`` bytes covers.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    string is repeated if it also starts anywhere else, in the same document
    or another; this is judged on the texts as they came.  Returns a row per
    input row: ``doc_id``, ``bytes`` (the text as UTF-8), ``spans`` (removed
    stretches by byte, without the end) and ``kept`` (the bytes that are left;
    a cut may fall inside a character).

    A null text counts as empty.  Texts shorter than ``LENGTH`` bytes stay as
    they are.  Rows that repeat both id and text are one document that was
    delivered twice: they do not make each other's strings repeated.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "text").alias("doc"))
    starts = repeated_starts(keyed.select("doc", "text").filter(F.octet_length("text") >= LENGTH))
    starts = starts.groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("starts"))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    span = "array<struct<first:int,end:int>>"
    return keyed.join(starts, "doc", "left").mapInArrow(_without, f"doc_id {doc_id}, bytes binary, spans {span}, kept binary")


def run_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many bytes lie in repeated strings, and a digest of the rest."""
    n_bytes = F.octet_length("bytes").cast("long")
    return remove_repeated_strings(documents_at(spark, folder)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
