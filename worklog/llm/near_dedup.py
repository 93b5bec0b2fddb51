"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Every text becomes its set of word shingles and a signature of minima
   under many hash functions.  Texts with equal sets form one class, so
   copies cost nothing further on.
2. Classes whose signatures agree on all rows of a band share a bucket.  In
   each bucket every class is compared with one leader, the member that meets
   most others over all buckets: in a group of edited copies that is the
   original.  A bucket of n members thus gives n - 1 pairs.
3. A pair is compared a batch of hash functions at a time and dropped as soon
   as the posterior probability that it reaches the threshold falls below the
   chosen miss probability.  Survivors are confirmed on their full sets.
4. Members that their leader did not link may still be linked to other members
   of the bucket.  They are compared pair by pair, except for pairs that have
   too few of the shingles in common in which they differ from the leader.
   Where many members meet, further leaders connect most of them before that.
5. Connected classes form a component.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklog.llm.graph import components
from worklog.llm.rows import documents_at, keep_documents, stored, text_key
from worklog.llm.words import SPACED, hashed_words, shingle_hashes

BANDS = 25
BAND_ROWS = 5
BATCH = 25
MISS_PROBABILITY = 1e-5
# Keys of 16 bytes each that may be sent to all executors instead of shuffling the texts.
BROADCAST_KEYS = 1_000_000
# Pairs for each row of members left up to which they are compared without further leaders.
PAIRS_PER_MEMBER = 256
_SHINGLES_AT_ONCE = 1024


def _multipliers(count: int) -> np.ndarray:
    """Odd 64-bit factors, one per hash function."""
    return np.random.default_rng(20_240_229).integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    low = np.full(len(multipliers), 0xFFFFFFFF, dtype=np.uint32)
    for k in range(0, len(shingles), _SHINGLES_AT_ONCE):
        hashes = shingles[k : k + _SHINGLES_AT_ONCE, None] * multipliers
        np.minimum(low, (hashes >> np.uint64(32)).min(axis=0).astype(np.uint32), out=low)
    return low.view(np.int32)


def _signatures(width: int):
    """Column function: size of a text's shingle set, a 128-bit key of the set, and its signature."""
    multipliers = _multipliers(BANDS * BAND_ROWS)

    @F.arrow_udf("struct<n_shingles:bigint,key:bigint,key2:bigint,signature:array<int>>")
    def signatures(texts: pa.Array) -> pa.Array:
        sizes, keys, others, found = [], [], [], []
        for run in hashed_words(texts, SPACED):
            for i in range(len(run)):
                shingles = np.unique(shingle_hashes(run.hashes[run.offsets[i] : run.offsets[i + 1]], width))
                sizes.append(len(shingles))
                keys.append(shingles.sum(dtype=np.uint64))
                others.append(np.bitwise_xor.reduce(shingles * multipliers[0]) if len(shingles) else 0)
                found.append(_signature(shingles, multipliers))
        flat = np.concatenate(found) if found else np.zeros(0, np.int32)
        offsets = np.arange(len(found) + 1, dtype=np.int32) * len(multipliers)
        return pa.StructArray.from_arrays(
            [
                pa.array(sizes, pa.int64()),
                pa.array(np.array(keys, np.uint64).view(np.int64)),
                pa.array(np.array(others, np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
            ],
            ["n_shingles", "key", "key2", "signature"],
        )

    return signatures


def _shingle_sets(width: int):
    """Column function: the shingle set of a text as sorted hashes."""

    @F.arrow_udf("array<bigint>")
    def shingle_sets(texts: pa.Array) -> pa.Array:
        found = []
        for run in hashed_words(texts, SPACED):
            for i in range(len(run)):
                words = run.hashes[run.offsets[i] : run.offsets[i + 1]]
                found.append(np.unique(shingle_hashes(words, width)).view(np.int64))
        return pa.array(found, pa.list_(pa.int64()))

    return shingle_sets


def fewest_matches(compared: int, threshold: float, miss: float = MISS_PROBABILITY) -> int:
    """Fewest agreeing hash functions at which a pair stays a candidate.

    With all similarities equally likely beforehand, ``m`` matches among
    ``compared`` functions leave the similarity at ``threshold`` or above with
    the probability that ``compared + 1`` trials of that chance succeed at most
    ``m`` times.
    """
    below = 0.0
    for m in range(compared + 1):
        n = compared + 1
        below += math.comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        if below >= miss:
            return m
    return compared


def _may_match(a: Column, b: Column, threshold: float) -> Column:
    """Compare signatures batch by batch; false once the posterior drops below the miss probability."""
    total = BANDS * BAND_ROWS
    tests = []
    for compared in range(BATCH, total + 1, BATCH):
        same = F.filter(F.zip_with(F.slice(a, 1, compared), F.slice(b, 1, compared), lambda x, y: x == y), lambda x: x)
        tests.append(F.size(same) >= fewest_matches(compared, threshold))
    return reduce(lambda x, y: x & y, tests)


def _likely(pairs: DataFrame, candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """The pairs (``a``, ``b``) whose signatures leave a chance that they reach the threshold."""
    one = candidates.select(F.col("row").alias("a"), F.col("signature").alias("in_a"))
    other = candidates.select(F.col("row").alias("b"), F.col("signature").alias("in_b"))
    may_match = _may_match(F.col("in_a"), F.col("in_b"), float(threshold))
    return pairs.join(one, "a").join(other, "b").filter(may_match).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets reach the threshold."""
    one = sets.select(F.col("row").alias("a"), F.col("shingles").alias("in_a"))
    other = sets.select(F.col("row").alias("b"), F.col("shingles").alias("in_b"))
    common = F.size(F.array_intersect("in_a", "in_b"))
    union = F.size("in_a") + F.size("in_b") - common
    return (
        pairs.join(one, "a")
        .join(other, "b")
        .filter(common * threshold.denominator >= union * threshold.numerator)
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, width: int = 5, threshold: str = "0.8") -> DataFrame:
    """Group documents that are linked by similar word-shingle sets.

    Words are runs of characters other than white space, with A-Z in lower
    case; a text shorter than ``width`` words is one shingle.  Two documents
    are linked if their sets have a Jaccard similarity of ``threshold`` (a
    decimal, compared exactly) or more.  ``docs`` needs ``doc_id`` and
    ``text``; other columns are ignored.

    Returns a row per input row: ``doc_id``, ``text_key``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, its own included)
    and ``kept``, true for exactly one row of each component.  Null, empty and
    blank texts have no shingles and are linked with nothing.  Ids count as
    largest where null; rows that repeat an id are separate documents.
    """
    exact = Fraction(threshold)
    signed = stored(
        docs.select("doc_id", text_key(F.col("text")).alias("text_key"), _signatures(width)("text").alias("s"))
        .select("doc_id", "text_key", "s.*")
        .withColumn("row", F.monotonically_increasing_id())
    )
    filled = signed.filter("n_shingles > 0")
    classes = stored(
        filled.groupBy("key", "key2").agg(
            F.min("row").alias("row"), F.first("signature").alias("signature")
        )
    )
    links = _links(docs, signed, classes, width, exact)
    groups = components(links)

    members = filled.join(classes.select("key", "key2", F.col("row").alias("class")), ["key", "key2"])
    members = members.join(groups, F.col("class") == F.col("node"), "left").select(
        "doc_id", "text_key", "n_shingles", "row", F.coalesce("component", "class").alias("component")
    )
    members = stored(members.union(signed.filter("n_shingles = 0").select("doc_id", "text_key", "n_shingles", "row", -1 - F.col("row"))))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id"), F.col("row")))
    chosen = members.groupBy("component").agg(first.alias("first"))
    return members.join(chosen, "component").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"),
    )


def _links(docs: DataFrame, signed: DataFrame, classes: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Confirmed links between classes that connect every component."""
    band = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64(i, F.slice(F.col("signature"), i * BAND_ROWS + 1, BAND_ROWS)),
    )
    banded = classes.select("row", F.explode(band).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    members = stored(banded.join(shared, "bucket"))
    central = members.groupBy("row").agg(F.sum(F.col("size") - 1).alias("weight"))
    # A byte of each minimum is enough to compare: unequal minima rarely agree in it, equal ones always do.
    short = F.transform("signature", lambda x: (x.bitwiseAND(255) - 128).cast("tinyint"))
    candidates = stored(central.join(classes, "row").select("row", short.alias("signature")))
    sets = _candidate_sets(docs, signed, candidates, width)

    weighed = members.join(central, "row")
    leaders = stored(weighed.groupBy("bucket").agg(F.max(F.struct("weight", "row")).alias("best")))
    leaders = leaders.select("bucket", F.col("best.row").alias("b"))
    led = members.select("bucket", F.col("row").alias("a")).join(leaders, "bucket")
    pairs = stored(led.filter("a <> b").select("a", "b").distinct())
    links = stored(_confirmed(_likely(pairs, candidates, threshold), sets, threshold))

    return links.union(_links_past_leaders(pairs, links, candidates, sets, threshold))


def _links_past_leaders(
    pairs: DataFrame, links: DataFrame, candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Links between members of a bucket that their common leader does not connect.

    One end of such a link is not linked to the leader.  Then some shingle sets
    both ends apart from the leader: both have it and the leader lacks it, or
    both lack it and the leader has it.  (Otherwise the two would share at most
    what the unlinked end shares with the leader, and span at least as much.)
    All members of different components that meet at such a shingle, and can
    still reach the threshold, are compared.

    Where that is too many pairs for the number of members, each shingle first
    gets a leader of its own, the member that differs least from the first
    leader, and the others are compared with it; so their number counts once,
    not squared.  The next members take their turns as long as that adds links.
    """
    groups = stored(components(links))
    label = candidates.join(groups, F.col("row") == F.col("node"), "left")
    label = stored(label.select("row", F.coalesce("component", "row").alias("component")))
    around = stored(pairs.join(label.toDF("a", "component"), "a").join(label.toDF("b", "leading"), "b"))
    added, missing = F.array_except("own", "leader"), F.array_except("leader", "own")
    # A shingle that only the leader has is marked by its complement.
    differing = (
        around.join(around.filter("component <> leading").select("b").distinct(), "b")
        .join(sets.toDF("a", "own"), "a")
        .join(sets.toDF("b", "leader"), "b")
        .select("a", "b", "component", F.size("own").alias("size"), F.concat(added, F.transform(missing, F.bitwise_not)).alias("shingles"))
    )
    each = differing.withColumn("distance", F.size("shingles")).withColumn("shingle", F.explode("shingles")).drop("shingles")
    each = _meeting_places(stored(each), threshold)
    keys = ["b", "shingle"]
    found = links.limit(0)
    while True:
        sizes = each.groupBy(*keys).count().agg(F.sum("count"), F.sum(F.expr("count * (count - 1) DIV 2"))).first()
        if sizes[0] is None:
            return found
        fresh = None
        if sizes[1] > PAIRS_PER_MEMBER * sizes[0]:
            nearest = each.groupBy(*keys).agg(F.min(F.struct("distance", "a", "component")).alias("nearest"))
            each = each.join(nearest, keys).filter("a <> nearest.a")
            further = each.filter("component <> nearest.component")
            further = further.select(F.least("a", "nearest.a").alias("a"), F.greatest("a", "nearest.a").alias("b")).distinct()
            fresh = stored(_confirmed(_likely(further, candidates, threshold), sets, threshold))
            each = each.drop("nearest")
        if fresh is None or fresh.isEmpty():
            return found.union(stored(_confirmed(_likely(_pairs_left(each), candidates, threshold), sets, threshold)))
        found = found.union(fresh)
        groups = stored(components(links.union(found)).toDF("a", "joined"))
        each = each.join(groups, "a", "left").withColumn("component", F.coalesce("joined", "component")).drop("joined")
        split = each.groupBy(*keys).agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
        each = stored(each.join(split.select(*keys), keys, "left_semi"))


def _meeting_places(each: DataFrame, threshold: Fraction) -> DataFrame:
    """The rows at which a member can meet one of another component for the first time and still reach the threshold with it.

    ``each`` has a row per member ``a``, leader ``b`` and differing ``shingle``.
    Two sets A and C that differ from the leader in D and E reach the threshold
    t only if D and E have at least half of
    |D| + |E| - (|A| + |C|) * (1 - t) / (1 + t) shingles in common.  In a fixed
    order, the rarest first, that many must follow from the first common one
    on.  So members that each resemble the leader, but not each other, do not
    meet at the shingles that all of them share.  Adds each member's part of the
    number ``needed`` and the number ``following``, in the same unit.
    """
    keys = ["b", "shingle"]
    whole, gap = threshold.denominator + threshold.numerator, threshold.denominator - threshold.numerator
    each = each.withColumn("needed", F.col("distance") * whole - F.col("size") * gap).drop("size")
    groups = each.groupBy(*keys).agg(
        F.count("*").alias("members"), F.min("needed").alias("least"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    shared = each.join(groups.filter("low <> high").drop("low", "high"), keys)
    onwards = Window.partitionBy("b", "a").orderBy(F.desc("members"), "shingle")
    shared = shared.withColumn("following", F.row_number().over(onwards) * (2 * whole))
    return stored(shared.filter("needed + least <= following").drop("members", "least"))


def _pairs_left(each: DataFrame) -> DataFrame:
    """All pairs of different components that meet and can reach the threshold."""
    keys = ["b", "shingle"]
    one = each.select(*keys, "a", "component", "needed", "following")
    other = one.toDF(*keys, "c", "other", "other_needed", "other_following")
    reachable = F.expr("a < c AND component <> other AND needed + other_needed <= least(following, other_following)")
    return one.join(other, keys).filter(reachable).select("a", F.col("c").alias("b")).distinct()


def _candidate_sets(docs: DataFrame, signed: DataFrame, candidates: DataFrame, width: int) -> DataFrame:
    """Full shingle sets of one document of each candidate class."""
    wanted = signed.join(candidates.select("row"), "row").select("doc_id", "text_key", "row")
    if candidates.count() <= BROADCAST_KEYS:
        wanted = F.broadcast(wanted)
    texts = docs.select(F.col("doc_id").alias("id"), "text", text_key(F.col("text")).alias("key"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key"))
    return stored(
        texts.join(wanted, same)
        .select("row", _shingle_sets(width)("text").alias("shingles"))
        .dropDuplicates(["row"])
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, threshold: str = "0.8") -> DataFrame:
    """The documents with one row per group of near-duplicates; all columns stay."""
    return keep_documents(docs, near_duplicates(docs, width, threshold).filter("kept"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85 % of their three-word shingles."""
    return near_duplicates(documents_at(spark, folder), width=3, threshold="0.85").drop("text_key")
