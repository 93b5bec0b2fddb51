"""Mix the sources of a corpus to target weights, spread evenly over output shards.

The words of a source form one stream, its documents in random order, cut into
blocks of equal length.  A source's target fixes how many of its blocks the
mix takes: all of them once per full pass, then some more.  A splitting tree
deals these quotas to the output shards: at every node one half of the shards
receives its number of blocks, and how many of each source is drawn from the
multivariate hypergeometric distribution, as if the node's blocks had been
shuffled together.  Quotas stay exact at every level.  Each shard then takes
its own run of the source's permuted blocks, and its pieces get a random order.

Nothing is sorted or numbered globally: positions in a stream come from sums
over small groups of documents, and permutations are computed, not stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklog.llm.rows import documents_at, stored, text_key

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 8192
MAX_REPEATS = 3
SHARDS = 64
GROUP_ROWS = 50_000
_PERMUTATION_ROUNDS = 32


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _let(value: Column, use) -> Column:
    """Evaluate ``value`` once and hand it to ``use``."""
    return F.transform(F.array(value), use)[0]


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on ``parts`` only."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def hypergeometric(total: Column, marked: Column, taken: Column, chance: Column) -> Column:
    """How many of ``marked`` among ``total`` blocks are in a sample of ``taken``, at quantile ``chance``.

    The distribution is summed over eight standard deviations around its mean.
    """
    total, marked, taken = (c.cast("double") for c in (total, marked, taken))
    mean = F.when(total > 0, taken * marked / total).otherwise(0.0)
    spread = F.when(total > 1, F.sqrt(mean * (1 - marked / total) * (total - taken) / (total - 1))).otherwise(0.0) * 8 + 8
    low = F.greatest(F.lit(0.0), taken + marked - total, F.floor(mean - spread).cast("double")).cast("long")
    high = F.least(taken, marked, F.ceil(mean + spread).cast("double")).cast("long")

    def draw(ends: Column) -> Column:
        low, steps = ends["low"], F.sequence(ends["low"], ends["high"] - 1)

        def weight(w: Column, k: Column) -> Column:
            """Weight of ``k + 1`` from that of ``k``."""
            return w * (marked - k) * (taken - k) / ((k + 1) * (total - marked - taken + k + 1))

        one = F.struct(F.lit(1.0).alias("w"), F.lit(1.0).alias("sum"))
        everything = F.aggregate(
            steps,
            one,
            lambda s, k: _let(
                weight(s["w"], k), lambda w: F.struct(w.alias("w"), (s["sum"] + w).alias("sum"))
            ),
            lambda s: s["sum"],
        )
        start = F.struct(F.lit(1.0).alias("w"), (everything * chance - 1.0).alias("left"), low.alias("k"))
        found = F.aggregate(
            steps,
            start,
            lambda s, k: F.when(s["left"] < 0, s).otherwise(
                _let(
                    weight(s["w"], k),
                    lambda w: F.struct(w.alias("w"), (s["left"] - w).alias("left"), (k + 1).alias("k")),
                )
            ),
            lambda s: s["k"],
        )
        return F.when(ends["high"] > low, found).otherwise(low)

    return _let(F.struct(low.alias("low"), high.alias("high")), draw)


def permuted(place: Column, size: Column, *key: Column) -> Column:
    """A random permutation of ``0 .. size - 1`` at ``place``, by the swap-or-not shuffle."""

    def swap(x: Column, i: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, i), size) - x, size)
        return F.when(F.xxhash64(*key, i, F.greatest(x, partner)) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_PERMUTATION_ROUNDS)), place, swap)


def targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: the total shared by weight, no source above its limit.

    ``sources`` has a row per source with ``source_size`` and ``weight``.  What
    a source cannot give because of ``max_repeats`` goes to the others by
    weight.  Adds ``target``.  A source without weight gives nothing.
    """
    limit = F.col("source_size") * float(max_repeats)
    order = Window.orderBy("_full_at", "number")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.coalesce(F.greatest(F.col("weight"), F.lit(0)), F.lit(0)).cast("double")
    # Sources reach their limits in the order of limit per weight as the common level rises.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum(
        "_weight"
    ).over(onwards)
    open_level = F.first(F.when(F.col("_level") < F.col("_full_at"), F.col("_level")), ignorenulls=True).over(everything)
    return (
        sources.withColumn("_weight", weight)
        .withColumn("_limit", F.when(F.col("_weight") > 0, limit).otherwise(0.0))
        .withColumn("_full_at", F.when(F.col("_weight") > 0, limit / F.col("_weight")).otherwise(float("inf")))
        .withColumn("_level", F.when(F.col("_weight") > 0, level))
        .withColumn("_open", open_level)
        .withColumn("target", F.least("_limit", F.coalesce(F.col("_open") * F.col("_weight"), F.col("_limit"))))
        .drop("_weight", "_limit", "_full_at", "_level", "_open")
    )


def _quotas(sources: DataFrame, block_words: int, max_repeats: int) -> DataFrame:
    """Block length, number of blocks and number of block draws of each source.

    The last draw takes only ``part`` words, so that the words taken meet the
    target whatever the length of a block.
    """
    size = F.col("source_size")
    words = F.least(F.round("target").cast("long"), size * max_repeats)
    return (
        targets(sources, max_repeats)
        .filter("source_size > 0")
        .withColumn("width", F.ceil(size / F.ceil(size / block_words)))
        .withColumn("blocks", F.ceil(size / F.col("width")))
        .withColumn("rest", words % size)
        .withColumn("part", F.col("rest") % F.col("width"))
        .withColumn(
            "draws",
            F.floor(words / size) * F.col("blocks")
            + F.floor(F.col("rest") / F.col("width"))
            + (F.col("part") > 0).cast("long"),
        )
        .drop("rest")
    )


def _split(nodes: DataFrame, seed: int) -> DataFrame:
    """One level of the tree: each node's shards in two halves, its quotas drawn between them."""
    all_blocks = F.aggregate("quotas", F.lit(0).cast("long"), lambda s, q: s + q["draws"])
    half = F.floor(F.col("shards") / 2)

    def one_source(state: Column, quota: Column) -> Column:
        chance = _uniform(F.lit(seed), F.col("shard"), F.col("shards"), quota["number"])
        taken = hypergeometric(state["total"], quota["draws"], state["taken"], chance)
        return _let(
            taken,
            lambda n: F.struct(
                (state["total"] - quota["draws"]).alias("total"),
                (state["taken"] - n).alias("taken"),
                F.concat(state["drawn"], F.array(n)).alias("drawn"),
            ),
        )

    start = F.struct(
        F.col("total").alias("total"),
        F.floor(F.col("total") * F.col("half") / F.col("shards")).alias("taken"),
        F.array().cast("array<bigint>").alias("drawn"),
    )
    drawn = F.aggregate("quotas", start, one_source, lambda s: s["drawn"])

    def child(shard: Column, shards: Column, quota) -> Column:
        return F.struct(
            shard.alias("shard"), shards.alias("shards"), F.zip_with("quotas", "drawn", quota).alias("quotas")
        )

    def quota(q: Column, first: Column, draws: Column) -> Column:
        return F.struct(q["number"].alias("number"), first.alias("first"), draws.alias("draws"))

    left = child(F.col("shard"), F.col("half"), lambda q, n: quota(q, q["first"], n))
    right = child(
        F.col("shard") + F.col("half"),
        F.col("shards") - F.col("half"),
        lambda q, n: quota(q, q["first"] + n, q["draws"] - n),
    )
    return (
        nodes.withColumn("total", all_blocks)
        .withColumn("half", half)
        .withColumn("drawn", drawn)
        .select(F.explode(F.array(left, right)).alias("node"))
        .select("node.*")
        .filter("shards > 0")
    )


def deal_blocks(quotas: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Which blocks of each source go to which shard.

    Returns a row per draw: ``number`` (of the source), ``block``, ``pass_no``,
    ``shard`` and ``limit``, the words taken from the block if not all.
    """
    quota = F.struct("number", F.lit(0).cast("long").alias("first"), F.col("draws").cast("long").alias("draws"))
    nodes = quotas.agg(F.array_sort(F.collect_list(quota)).alias("quotas")).select(
        F.lit(0).cast("long").alias("shard"), F.lit(shards).cast("long").alias("shards"), "quotas"
    )
    for _ in range((shards - 1).bit_length()):
        nodes = _split(nodes, seed)
    runs = nodes.select("shard", F.explode("quotas").alias("q")).select("shard", "q.*").filter("draws > 0")
    draws = (
        runs.repartition("number", "shard")
        .withColumn("draw", F.explode(F.expr("sequence(first, first + draws - 1)")))
        .select("number", "shard", "draw")
        .join(F.broadcast(quotas.select("number", "blocks", "part", F.col("draws").alias("all"))), "number")
    )
    pass_no = F.floor(F.col("draw") / F.col("blocks"))
    return draws.select(
        "number",
        "shard",
        pass_no.alias("pass_no"),
        permuted(F.col("draw") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("number"), pass_no).alias("block"),
        F.when((F.col("draw") == F.col("all") - 1) & (F.col("part") > 0), F.col("part")).alias("limit"),
    )


def _placed(docs: DataFrame, weights: DataFrame, block_words: int, max_repeats: int, seed: int):
    """Every document with its place in the stream of its source, and the sources with their quotas."""
    sized = stored(
        docs.select(
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            text_key(F.col("text")).alias("text_key"),
        )
    )
    groups = max(1, sized.count() // GROUP_ROWS)
    order = F.xxhash64(F.lit(seed), "doc_id", "text_key")
    sized = sized.withColumn("order", order).withColumn("part", F.pmod("order", F.lit(groups)))
    sums = stored(sized.groupBy("source", "part").agg(F.sum("size").alias("words")))
    wanted = weights.select(F.col("source").alias("_source"), "weight")
    sources = sums.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = sources.join(wanted, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    sources = sources.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    sources = stored(sources)
    quotas = stored(_quotas(sources, block_words, max_repeats))
    sources = targets(sources, max_repeats).join(quotas.select("number", "width"), "number", "left")

    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = sums.select(
        F.col("source").alias("_source"),
        F.col("part").alias("_part"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("begins"),
    )
    within = Window.partitionBy("source", "part").orderBy("order", "doc_id", "text_key")
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .join(begins, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
        .withColumn("start", F.col("begins") + F.col("before"))
        .drop("_source", "_part", "part", "order", "before", "begins")
    )
    sources = sources.withColumnRenamed("source", "_source")
    placed = placed.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    return stored(placed), quotas


def _pieces(placed: DataFrame, quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """The parts of documents that the mix takes, with shard and place in it."""
    start, end = F.col("start"), F.col("start") + F.col("size")
    block_start = F.col("block") * F.col("width")
    first, last = F.greatest(start, block_start), F.least(end, block_start + F.col("width"))
    cut = (
        placed.filter("size > 0")
        .withColumn("block", F.explode(F.sequence(F.floor(start / F.col("width")), F.floor((end - 1) / F.col("width")))))
        .select(
            "doc_id",
            "text_key",
            "number",
            "start",
            "size",
            "block",
            (first - start).alias("first_word"),
            (last - first).alias("words"),
            (first - block_start).alias("offset"),
        )
    )
    taken = F.least("words", F.coalesce(F.col("limit") - F.col("offset"), F.col("words")))
    return (
        cut.join(deal_blocks(quotas, shards, seed), ["number", "block"])
        .withColumn("n_words", taken)
        .filter("n_words > 0")
        .withColumn("place", F.xxhash64(F.lit(seed), "number", "start", "first_word", "pass_no"))
        .select("doc_id", "text_key", "number", "start", "size", "shard", "place", "pass_no", "first_word", "n_words")
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    shards: int = SHARDS,
    block_words: int = BLOCK_WORDS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """The mixed corpus: pieces of documents by shard, in random order within it.

    ``weights`` (``source``, ``weight``, one row per source) says how the words
    of the mix are shared; the mix has as many words as ``docs``.  No document
    is used more than ``max_repeats`` times.  The result has the columns of
    ``docs``, with the text of the piece, and ``shard``, ``place`` (order by it
    within the shard), ``first_word`` and ``n_words`` (replacing columns of
    those names).  Most pieces are whole documents; one that crosses the end
    of a block is cut there.

    A null source is a source of its own.  Texts that are null or have no words
    add nothing.  Rows that repeat both id and text count as separate documents
    with the same text.  The same input and ``seed`` give the same mix.
    """
    placed, quotas = _placed(docs, weights, block_words, max_repeats, seed)
    pieces = _pieces(placed, quotas, shards, seed).select(
        F.struct(F.col("doc_id").alias("id"), F.col("text_key").alias("text")).alias("_piece_of"),
        F.struct("shard", "place", "first_word", "n_words", "size").alias("_piece"),
    )
    key = F.struct(F.col("doc_id").alias("id"), text_key(F.col("text")).alias("text"))
    texts = docs.withColumn("_key", key).dropDuplicates(["_key"])
    words = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    part = F.array_join(F.slice(words, (F.col("_piece.first_word") + 1).cast("int"), F.col("_piece.n_words").cast("int")), "")
    text = F.when(F.col("_piece.n_words") == F.col("_piece.size"), F.col("text")).otherwise(part)
    added = ["shard", "place", "first_word", "n_words"]
    return (
        texts.join(pieces, F.col("_key").eqNullSafe(F.col("_piece_of")))
        .withColumn("text", text)
        .withColumns({c: F.col(f"_piece.{c}") for c in added})
        .drop("_key", "_piece_of", "_piece")
    )


def words_taken(docs: DataFrame, weights: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Per document its size in words, its source's size and target, and how many of its words the mix takes."""
    placed, quotas = _placed(docs, weights, BLOCK_WORDS, MAX_REPEATS, seed)
    taken = _pieces(placed, quotas, shards, seed).groupBy("number", "start").agg(F.sum("n_words").alias("taken"))
    own = taken.select(F.col("number").alias("_number"), F.col("start").alias("_start"), "taken")
    here = (F.col("number") == F.col("_number")) & (F.col("start") == F.col("_start")) & (F.col("size") > 0)
    return placed.join(own, here, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source"
    )


def rotating_weights(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Weights for the sources in the order of their names, a missing name last, repeating ``weights``."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    choices = F.array(*(F.lit(w) for w in weights))
    return docs.select("source").distinct().select("source", F.get(choices, place % len(weights)).alias("weight"))


def run_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all documents by rotating source weights takes from each document."""
    docs = documents_at(spark, folder)
    return words_taken(docs, rotating_weights(docs))
