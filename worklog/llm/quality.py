"""Text quality as perplexity under an n-gram model of trusted documents.

The model is an interpolated modified Kneser-Ney model over whole characters
of any script; it grows with the trusted text.  Its counts stay spread over the
cluster.  Documents are dealt to blocks of bounded size, and each block sends
its distinct n-grams, a few percent of its characters, to be joined with the
counts of every order.  The probabilities come back to the block, which then
scores its documents.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklog.llm.rows import documents_at, stored

ORDER = 4
# Texts count as if they followed line breaks.
_START = "\n" * (ORDER - 1)
# Bytes of text that are scored together, and characters that are looked at in one step.
BLOCK_BYTES = 32 << 20
SLICE_CHARACTERS = 1 << 16
_BASE = np.uint64(0x5851F42D4C957F2D)
# Rows of labels that may be sent to all executors instead of shuffling the texts.
BROADCAST_LABELS = 5_000_000
# A document may be this many times as far above its language's median as the 25 % quantile is below it.
TOLERANCE = 6.0
# Short texts are drawn towards their language's typical value as if they had this many typical characters more.
PRIOR_CHARACTERS = 100


class Ngrams:
    """The n-grams that end at each character of some pieces of text, each piece led by ``ORDER - 1`` characters.

    ``keys`` are the hashes of the different n-grams in ascending order; their 64
    bits only have to tell the n-grams of one block apart.  ``first`` is a
    place of each, and ``piece`` the number of the piece that each place is in.
    """

    def __init__(self, pieces: list[str]) -> None:
        self._characters = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        lengths = np.array([len(p) for p in pieces], dtype=np.int64) - len(_START)
        self.piece = np.repeat(np.arange(len(pieces)), lengths)
        begins = np.arange(len(self.piece)) + len(_START) * self.piece
        wide = self._characters.astype(np.uint64)
        keys = np.zeros(len(wide) - len(_START), dtype=np.uint64)
        for k in range(ORDER):
            keys ^= keys >> np.uint64(31)
            keys *= _BASE
            keys += wide[k : k + len(keys)]
        keys = keys[begins]
        self._order = np.argsort(keys)
        keys = keys[self._order]
        self._is_new = np.concatenate([[True], keys[1:] != keys[:-1]])
        self.first = self._order[self._is_new]
        self._begins = begins[self.first]
        self.keys = keys[self._is_new]

    def texts(self, keys: slice | np.ndarray = slice(None)) -> list[str]:
        """The n-gram of each key, or of the chosen ones."""
        joined = self._characters[self._begins[keys][:, None] + np.arange(ORDER)].tobytes().decode("utf-32-le")
        return [joined[i : i + ORDER] for i in range(0, len(joined), ORDER)]

    def counts(self) -> np.ndarray:
        """How often each n-gram occurs."""
        return np.diff(np.append(np.flatnonzero(self._is_new), len(self._order)))

    def spread(self, values: np.ndarray) -> np.ndarray:
        """A value per key, given to every place where its n-gram occurs."""
        spread = np.empty(len(self._order), dtype=values.dtype)
        spread[self._order] = np.repeat(values, self.counts())
        return spread


def pieces_of(texts: Iterable[str | None], characters: int = SLICE_CHARACTERS) -> Iterator[tuple[list[int], list[str]]]:
    """Cut texts into pieces and group them to steps of bounded size; gives each piece's text by its place."""
    rows: list[int] = []
    pieces: list[str] = []
    size = 0
    for row, text in enumerate(texts):
        led = _START + (text or "")
        for begin in range(0, len(led) - len(_START), characters):
            rows.append(row)
            pieces.append(led[begin : begin + characters + len(_START)])
            size += len(pieces[-1])
            if size >= characters:
                yield rows, pieces
                rows, pieces, size = [], [], 0
    if pieces:
        yield rows, pieces


def count_ngrams(texts: DataFrame) -> DataFrame:
    """How often each n-gram of the highest order occurs in the column ``text``: ``gram``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Longer slices repeat fewer n-grams in the rows sent to Spark.
            for _, pieces in pieces_of(batch.column("text").to_pylist(), 4 * SLICE_CHARACTERS):
                grams = Ngrams(pieces)
                yield pa.RecordBatch.from_arrays([pa.array(grams.texts()), pa.array(grams.counts())], ["gram", "n"])

    counts = texts.select("text").filter("text IS NOT NULL").mapInArrow(count, "gram string, n bigint")
    return counts.groupBy("gram").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> list[float]:
    """The three discounts of modified Kneser-Ney smoothing, for counts of one, two, and more."""
    n1, n2, n3, n4 = (
        float(x or 0) for x in counts.agg(*(F.sum((F.col("n") == k).cast("long")) for k in (1, 2, 3, 4))).first()
    )
    if not (n1 and n2 and n3):
        return [0.5, 0.5, 0.5]
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return [min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1)]


def kneser_ney(grams: DataFrame, counts: DataFrame) -> DataFrame:
    """Probability ``p`` of the last character of each ``gram``, given the others; each n-gram is wanted once.

    ``counts`` has the n-grams of the highest order in the trusted text
    (``gram``, ``n``).  Lower orders count before how many different characters
    an n-gram occurs.  The lowest one falls back on all Unicode characters
    alike, so that no text is impossible.
    """
    shorter = F.expr("substring(gram, 2)")
    by_order = {ORDER: stored(counts)}
    wanted = {ORDER: grams.select("gram")}
    for order in range(ORDER - 1, 0, -1):
        by_order[order] = stored(by_order[order + 1].groupBy(shorter.alias("gram")).agg(F.count("*").alias("n")))
        wanted[order] = wanted[order + 1].select(shorter.alias("gram")).distinct()

    below = wanted[1].select(F.lit("").alias("shorter")).distinct().withColumn("below", F.lit(1.0 / (sys.maxunicode + 1)))
    for order in range(1, ORDER + 1):
        discounts = F.array(*map(F.lit, _discounts(by_order[order])))
        own = by_order[order].withColumn("discount", F.element_at(discounts, F.least("n", F.lit(3)).cast("int")))
        context = F.expr(f"substring(gram, 1, {order - 1})").alias("context")
        contexts = own.groupBy(context).agg(F.sum("n").alias("total"), F.sum("discount").alias("left"))
        seen = F.coalesce(F.col("n") - F.col("discount"), F.lit(0.0))
        chance = F.coalesce((seen + F.col("left") * F.col("below")) / F.col("total"), F.col("below"))
        below = (
            wanted[order]
            .select("gram", context, shorter.alias("shorter"))
            .join(own, "gram", "left")
            .join(contexts, "context", "left")
            .join(below, "shorter")
            .select(F.col("gram").alias("shorter"), chance.alias("below"))
        )
    return below.toDF("gram", "p")


def _block_ngrams(block: pa.Table) -> pa.Table:
    """The distinct n-grams of a block of documents."""
    found: list[str] = []
    known = np.zeros(0, dtype=np.uint64)
    for _, pieces in pieces_of(block["text"].to_pylist()):
        grams = Ngrams(pieces)
        places = np.searchsorted(known, grams.keys)
        is_new = np.searchsorted(known, grams.keys, side="right") == places
        found += grams.texts(is_new)
        known = np.insert(known, places[is_new], grams.keys[is_new])
    number = np.full(len(found), block["block"][0].as_py(), dtype=np.int64)
    return pa.table({"block": pa.array(number), "gram": pa.array(found, pa.string())})


def _block_costs(block: pa.Table, chances: pa.Table) -> pa.Table:
    """Characters of each document of a block, and the sum of their negative log-probabilities."""
    lengths, costs = np.zeros(len(block), dtype=np.int64), np.zeros(len(block))
    if len(chances):
        # Each n-gram is a piece of its own here: its last character, led by the others.
        known = Ngrams(chances["gram"].to_pylist())
        cost = -np.log(chances["p"].to_numpy()[known.first])
        for rows, pieces in pieces_of(block["text"].to_pylist()):
            grams = Ngrams(pieces)
            own = grams.spread(cost[np.searchsorted(known.keys, grams.keys)])
            np.add.at(costs, rows, np.bincount(grams.piece, own, len(pieces)))
            np.add.at(lengths, rows, np.bincount(grams.piece, minlength=len(pieces)))
    return pa.table({"doc_id": block["doc_id"], "lang": block["lang"], "n": lengths, "cost": costs})


def score_texts(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, characters ``n`` and summed ``cost`` of every document under the model of ``counts``."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BLOCK_BYTES + 1)).alias("block")
    dealt = docs.select(block, "doc_id", "lang", "text")
    grams = stored(dealt.groupBy("block").applyInArrow(_block_ngrams, "block bigint, gram string"))
    wanted = stored(grams.select("gram").distinct())
    chances = grams.join(kneser_ney(wanted, counts), "gram").select("block", "gram", F.col("p").cast("float").alias("p"))
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema if f.name in ("doc_id", "lang")}
    schema = f"doc_id {kinds['doc_id']}, lang {kinds['lang']}, n bigint, cost double"
    return dealt.groupBy("block").cogroup(chances.groupBy("block")).applyInArrow(_block_costs, schema)


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that ``labels`` (``doc_id``, ``quality``, ``toxic``) call good and harmless, in every row about them."""
    good = labels.groupBy(F.col("doc_id").alias("_labelled")).agg(
        F.min(F.coalesce((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), F.lit(False))).alias("_good")
    )
    good = good.filter("_good").select("_labelled")
    if good.count() <= BROADCAST_LABELS:
        good = F.broadcast(good)
    return docs.join(good, F.col("doc_id") == F.col("_labelled"), "left_semi")


def score_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Perplexity of every document under a model of the ``trusted`` ones, and whether it is good text.

    The bound is set per ``lang`` from quantiles over all documents: as far
    above the median as ``TOLERANCE`` times the distance from the 25 % quantile.
    Returns ``doc_id``, ``lang``, ``n_chars``, ``perplexity``,
    ``bound`` and ``good`` for every row.

    Documents without a language share one bound.  A null or empty text has no
    perplexity and is not good.  Without trusted text all n-grams are equally
    likely, and every document with text is good.
    """
    scored = stored(score_texts(docs, count_ngrams(trusted)))
    mean = F.when(F.col("n") > 0, F.col("cost") / F.col("n"))
    low, middle = (F.percentile_approx(mean, q, F.lit(10_000)) for q in (0.25, 0.5))
    levels = scored.groupBy("lang").agg(low.alias("low"), middle.alias("typical"))
    levels = levels.select(F.col("lang").alias("_lang"), "low", "typical")
    drawn = (F.col("cost") + PRIOR_CHARACTERS * F.col("typical")) / (F.col("n") + PRIOR_CHARACTERS)
    bound = F.col("typical") + TOLERANCE * (F.col("typical") - F.col("low"))
    return scored.join(F.broadcast(levels), F.col("lang").eqNullSafe(F.col("_lang"))).select(
        "doc_id",
        "lang",
        F.col("n").alias("n_chars"),
        F.exp(mean).alias("perplexity"),
        F.exp(bound).alias("bound"),
        ((F.col("n") > 0) & (drawn <= bound)).alias("good"),
    )


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, with the labelled good ones as trusted text."""
    docs = documents_at(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return score_quality(docs, trusted_documents(docs, labels))
