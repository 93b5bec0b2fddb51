"""What each quality filter removes, in every order of the filters.

Several filters run one after the other on a corpus, and they overlap: what
the first removes, the second can no longer remove.  This audit counts, for
each part of the corpus and each order of the filters, what every step keeps
and removes, how much of its work earlier filters had done already, and how
many documents labelled good or toxic it costs.

Each document fails a set of filters, its mask, and the counts of masks per
part say all there is to know.  Four filters look at one text alone.  The
fifth removes repeats: a document fails it if any document with a smaller id
has the same text.  The corpus is read as a stream in a few micro-batches.
For every distinct text the stream's state holds the smallest id seen so far
and how its document was counted.  When a smaller id arrives, that count is
taken back and made again with the mask of a repeat, so the counts are right
after every batch, in whatever order files arrive.

Texts are known by a 128-bit hash, and the state of some thousand of them is
kept and updated together, as one compressed table.  It takes a few dozen
bytes per distinct text; if that is more than the executors can hold in
memory, set Spark's state store provider to RocksDB.
"""

from __future__ import annotations

import itertools
import json
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from worklog.session import checkpoint_dir

# A document fails the filter of each letter if: A it is short, B it repeats
# its words, C it shouts, D it holds markup characters, E its text was seen before.
FILTERS = "ABCDE"
REPEAT = 1 << FILTERS.index("E")

TEXT = ["hash1", "hash2"]
CELL = ["part", "mask", "good", "toxic"]
_CELL_TYPES = "part string, mask int, good boolean, toxic boolean"
_NO_ID = (1 << 63) - 1


def failed_filters(text: Column) -> Column:
    """Bits of the filters that a text fails on its own; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, "[ \t-\r]+"), "")
    chars = F.length(text)
    capitals = chars - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = [
        F.size(words) < 100,
        100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        100 * capitals > 10 * chars,
        text.rlike("[#$%&*|]"),
    ]
    mask = F.lit(0)
    for bit, fail in enumerate(fails):
        mask = mask + F.when(fail, 1 << bit).otherwise(0)
    return mask


def _gather_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count equal documents once per batch of rows, so that a text's many copies do not all travel to one task.

    Copies of a smaller id in the same batch lose their id: they are repeats already.
    """
    for batch in batches:
        rows = batch.to_pandas()
        rows["id"] = rows["id"].where(rows["id"] == rows.groupby(TEXT)["id"].transform("min"), -1)
        rows = rows.groupby(["bucket", *TEXT, "id", *CELL], as_index=False).size().rename(columns={"size": "n"})
        yield pa.RecordBatch.from_pandas(rows, preserve_index=False)


def _packed(rows: pd.DataFrame) -> bytes:
    sink = pa.BufferOutputStream()
    table = pa.Table.from_pandas(rows, preserve_index=False)
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _settle(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Count new documents of a bucket of texts; take back the counts of first documents that are so no longer."""
    # A bucket's rows come in several frames, each with an index of its own.
    new = pd.concat(frames, ignore_index=True).drop(columns="bucket").assign(known=False)
    if state.exists:
        known = pa.ipc.open_stream(bytes(state.get[0])).read_pandas().assign(known=True)
        new = pd.concat([known, new], ignore_index=True)
    smallest = new["id"].where(new["id"] >= 0, _NO_ID).groupby([new[c] for c in TEXT]).transform("min")
    first = new["id"] == smallest
    state.update((_packed(new[first].drop(columns="known")),))
    changed = new[~(first & new["known"])]
    late = changed[changed["known"]]
    repeats = changed["mask"].where(first[changed.index], changed["mask"] | REPEAT)
    changes = pd.concat([changed.assign(mask=repeats), late.assign(n=-late["n"])])
    yield changes.groupby(CELL, as_index=False)["n"].sum()


def _stream(table: DataFrame, path: str, batches: int) -> DataFrame:
    """The table at ``path``, a folder of parts or one file, as a stream of about ``batches`` batches."""
    spark, files = table.sparkSession, table.inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    reader = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", max(1, -(-len(files) // batches)))
    if len(files) == 1 and files[0].endswith("/" + name):
        # Streams watch folders, so a single file is read by its name from the folder that holds it.
        return reader.option("pathGlobFilter", name).parquet(path.rstrip("/")[: -len(name)])
    return reader.parquet(path)


def count_masks(spark: SparkSession, path: str, labels: DataFrame, batches: int = 4) -> DataFrame:
    """Number of documents per part, mask of failed filters and label: ``part``, ``mask``, ``good``, ``toxic``, ``n``."""
    table = spark.read.parquet(path)
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    target = f"{checkpoint_dir(spark)}/filter-audit-{uuid.uuid4().hex}"
    # Buckets grow in number with the files, so that each stays small.
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * len(table.inputFiles()))
    text = F.coalesce("text", F.lit(""))
    rows = (
        _stream(table, path, batches)
        .select(
            "doc_id",
            F.xxhash64(text).alias("hash1"),
            F.xxhash64(F.lit(1), text).alias("hash2"),
            F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"),
            F.coalesce("lang", F.lit("")).alias("part"),
            failed_filters(F.col("text")).alias("mask"),
        )
        .join(known, "doc_id", "left")
        .select(
            F.pmod("hash1", F.lit(buckets)).alias("bucket"),
            *TEXT,
            "id",
            "part",
            "mask",
            F.coalesce("good", F.lit(False)).alias("good"),
            F.coalesce("toxic", F.lit(False)).alias("toxic"),
        )
        .mapInArrow(_gather_copies, f"bucket long, hash1 long, hash2 long, id long, {_CELL_TYPES}, n long")
    )
    changes = rows.groupBy("bucket").applyInPandasWithState(
        _settle, f"{_CELL_TYPES}, n long", "first binary", "append", GroupStateTimeout.NoTimeout
    )
    query = changes.writeStream.format("parquet").option("checkpointLocation", f"{target}/progress")
    query.trigger(availableNow=True).start(f"{target}/counts").awaitTermination()
    return spark.read.schema(f"{_CELL_TYPES}, n long").parquet(f"{target}/counts").groupBy(*CELL).agg(F.sum("n").alias("n"))


def audit_orders(masks: DataFrame) -> DataFrame:
    """Counts for every part, order of the filters and step, from the number of documents per mask."""
    steps = [
        {
            "filter_order": "".join(order),
            "step": k + 1,
            "bit": 1 << FILTERS.index(order[k]),
            "before": sum(1 << FILTERS.index(letter) for letter in order[:k]),
        }
        for order in itertools.permutations(FILTERS)
        for k in range(len(order))
    ]
    every_step = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,bit:int,before:int>>")
    fails = F.col("mask").bitwiseAND(F.col("bit")) != 0
    here = F.col("mask").bitwiseAND(F.col("before")) == 0
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    over_orders = Window.partitionBy("part", "bit")
    return (
        masks.select("*", F.inline(every_step))
        .groupBy("part", "filter_order", "step", "bit")
        .agg(
            total(here & ~fails).alias("kept"),
            total(here & fails).alias("removed"),
            total(~here & fails).alias("redundant"),
            total(F.col("mask") == F.col("bit")).alias("unique_fails"),
            total(here & fails & F.col("good")).alias("good_lost"),
            total(here & fails & F.col("toxic")).alias("toxic_lost"),
        )
        .withColumn("shapley", F.sum("removed").over(over_orders))
        .drop("bit")
    )


def audit_filters(spark: SparkSession, path: str, labels: DataFrame, batches: int = 4) -> DataFrame:
    """Audit the filters over the documents at ``path`` in every order.

    The documents need ``doc_id``, ``text`` and ``lang``, the part they belong
    to; ``labels`` needs ``doc_id``, ``quality`` and ``toxic``.  Other columns
    are ignored.  Returns a row per part, ``filter_order`` and ``step`` with
    the documents ``kept`` after the step, ``removed`` by it, ``redundant``
    (failing it, removed before), ``unique_fails`` (failing nothing else),
    ``good_lost`` and ``toxic_lost``, and ``shapley``, what the step's filter
    removes summed over all orders.

    A null text counts as empty, a null part as an empty string.  Rows with
    the same id do not repeat each other; a row without an id repeats every
    row that has the same text and an id.  Documents without a label are
    neither good nor toxic; of several labels, any one counts.  Without
    documents there are no rows.
    """
    return audit_orders(count_masks(spark, path, labels, batches))


def run_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit over all documents of a folder, by language."""
    return audit_filters(spark, f"{folder}/documents.parquet", spark.read.parquet(f"{folder}/labels.parquet"))
