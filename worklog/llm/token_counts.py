"""Token counts under a byte-level BPE vocabulary.

Texts are split into pre-tokens, and each distinct pre-token of a batch is
merged once.  All of them lie in one ragged array of symbols.  In every round
each sequence finds its adjacent pair of lowest rank and merges all its
occurrences at the same time as all other sequences; a sequence without a
known pair is finished, and its surviving symbols are its tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklog.llm.rows import documents_at

# How this family of vocabularies cuts texts: contractions, then letters, digits or other marks with an optional space.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MAX_TOKENS = 512
# Pre-tokens gathered before they are merged, and finished ones that a worker remembers.
TOKENS_AT_ONCE = 400_000
REMEMBERED = 1_000_000
_NEVER = np.int64(1) << np.int64(40)


class Vocabulary(NamedTuple):
    """Merge rules: the pairs as sorted keys, with the rank and the new symbol of each."""

    first_symbols: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    special: list[str]


def byte_names() -> list[str]:
    """The character that stands for each byte in vocabulary files.

    Printable bytes stand for themselves; the others take the characters from
    U+0100 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file in JSON form with a byte-level BPE model."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    ids = content["model"]["vocab"]
    rules = [rule.split(" ") if isinstance(rule, str) else rule for rule in content["model"]["merges"]]
    pairs = np.array([ids[a] << 32 | ids[b] for a, b in rules], np.int64)
    order = np.argsort(pairs, kind="stable")
    return Vocabulary(
        np.array([ids[name] for name in byte_names()], np.int64),
        pairs[order],
        order.astype(np.int64),
        np.array([ids[a + b] for a, b in rules], np.int64)[order],
        [token["content"] for token in content["added_tokens"]],
    )


def merged_lengths(pre_tokens: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """Number of tokens of each pre-token; none of them may be empty."""
    pre_tokens = pre_tokens.cast(pa.large_binary())
    _, offsets, data = pre_tokens.buffers()
    bounds = np.frombuffer(offsets, np.int64)[pre_tokens.offset : pre_tokens.offset + len(pre_tokens) + 1]
    lengths = np.diff(bounds)
    symbols = vocabulary.first_symbols[np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]]
    counts = lengths.copy()
    rows = np.arange(len(pre_tokens))
    while len(rows):
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        pair = np.append(symbols[:-1] << np.int64(32) | symbols[1:], -1)
        pair[starts[1:] - 1] = -1
        found = np.minimum(np.searchsorted(vocabulary.pairs, pair), len(vocabulary.pairs) - 1)
        rank = np.where(vocabulary.pairs[found] == pair, vocabulary.ranks[found], _NEVER)
        lowest = np.minimum.reduceat(rank, starts)
        going = lowest < _NEVER
        counts[rows] = lengths
        hit = (rank == np.repeat(lowest, lengths)) & (rank < _NEVER)
        at = np.flatnonzero(hit)
        # In a run such as "aaa" neighbouring occurrences overlap; every second one counts, from the left.
        begins = np.concatenate([[True], np.diff(at) > 1]) if len(at) else np.zeros(0, bool)
        run_start = at[begins][np.cumsum(begins) - 1] if len(at) else at
        at = at[(at - run_start) % 2 == 0]
        symbols[at] = vocabulary.merged[found[at]]
        keep = np.repeat(going, lengths)
        lengths = lengths - np.add.reduceat(np.bincount(at, minlength=len(symbols)), starts)
        keep[at + 1] = False
        symbols, rows, lengths = symbols[keep], rows[going], lengths[going]
    return counts


class _Counter:
    """Counts tokens in one worker and remembers pre-tokens it has merged."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.split = regex.compile(PRE_TOKEN).findall
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, longest_first))) if longest_first else None
        self.known: dict[str, int] = {}

    def texts(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Token counts of the texts, in runs."""
        pre_tokens: list[str] = []
        ends: list[int] = []
        special: list[int] = []
        for value in texts:
            text = value.as_py() or ""
            parts = self.special.split(text) if self.special else [text]
            special.append(len(parts) - 1)
            for part in parts:
                pre_tokens += self.split(part)
            ends.append(len(pre_tokens))
            if len(pre_tokens) >= TOKENS_AT_ONCE:
                yield self._count(pre_tokens, ends) + special
                pre_tokens, ends, special = [], [], []
        yield self._count(pre_tokens, ends) + np.array(special, np.int64)

    def _count(self, pre_tokens: list[str], ends: list[int]) -> np.ndarray:
        coded = pa.array(pre_tokens, pa.large_string()).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [token for token in distinct if token not in self.known]
        if new:
            self.known.update(zip(new, merged_lengths(pa.array(new, pa.large_string()), self.vocabulary).tolist()))
        lengths = np.fromiter((self.known[token] for token in distinct), np.int64, len(distinct))
        sums = np.concatenate([[0], np.cumsum(lengths[coded.indices.to_numpy()])]).astype(np.int64)
        return np.diff(sums[np.concatenate([[0], ends]).astype(np.int64)])


def _tokens(vocabulary: Broadcast):
    @F.arrow_udf("bigint")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _Counter(vocabulary.value)
        for texts in batches:
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *counter.texts(texts)]), pa.int64())

    return tokens


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens of the whole ``text``, to every row.

    Counts are those of the ``tokenizers`` library for the same file, without
    added begin or end tokens; a special token spelled out in a text counts
    as that one token.  A null or empty text has none.  All rows and other
    columns stay; a column ``n_tokens`` is replaced.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    return docs.withColumn("n_tokens", _tokens(vocabulary)("text"))


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(documents_at(spark, folder).select("doc_id", "text"), path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"),
    )
