"""Fixity audit of WARC archives: find damaged records by comparing hash trees.

Every record of an archive file is hashed, and ranges of offsets are hashed
over their records in order; sixteen neighbouring ranges form the next larger
one, up to the whole file.  Two replicas with equal roots are equal.  Where
roots differ, only the ranges below them are compared, level by level, down to
the records.  Replicas exchange hashes, never contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklog.llm.rows import stored

RANGE_BYTES = 1 << 16
FAN_OUT = 16
RECORDS_PER_FILE = 20_000


def warc_record(url: Column, content: Column, record_id: Column, date: str) -> Column:
    """A WARC 1.0 resource record as text; nulls count as empty."""
    content = F.coalesce(content, F.lit(""))
    digest = F.md5(F.coalesce(record_id.cast("string"), F.lit("")))
    uuid = F.regexp_replace(digest, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    header = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "),
        F.coalesce(url, F.lit("")),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Record-ID: <urn:uuid:"),
        uuid,
        F.lit(">\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(content).cast("string"),
        F.lit("\r\n\r\n"),
    )
    return F.concat(header, content, F.lit("\r\n\r\n"))


def warc_manifest(pages: DataFrame, date: str = "2024-01-01T00:00:00Z", per_file: int = RECORDS_PER_FILE) -> DataFrame:
    """Where each page lies when pages are archived as WARC files, with the hash of its record.

    ``pages`` has ``page_id``, ``url`` and ``html``.  Returns ``file``,
    ``offset``, ``length``, ``sha256`` and ``record_id``.  Pages are dealt to
    files by id and lie in them in order of id; a file holds about ``per_file``
    records.
    """
    files = max(1, -(-pages.count() // per_file))
    record = warc_record(F.col("url"), F.col("html"), F.col("page_id"), date)
    records = pages.select(
        F.pmod(F.xxhash64("page_id", "url"), F.lit(files)).alias("number"),
        F.octet_length(record).cast("long").alias("length"),
        F.sha2(record, 256).alias("sha256"),
        F.col("page_id").alias("record_id"),
        F.xxhash64("url").alias("order"),
    )
    earlier = Window.partitionBy("number").orderBy("record_id", "order").rowsBetween(Window.unboundedPreceding, -1)
    return records.select(
        F.format_string("pages-%06d.warc", "number").alias("file"),
        F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"),
        "length",
        "sha256",
        "record_id",
    )


def _ranges(entries: DataFrame, *parts: str) -> DataFrame:
    """Hash each range (``file``, ``node``) over what it holds, in order."""
    return entries.groupBy("file", "node").agg(
        F.sha2(F.to_json(F.array_sort(F.collect_list(F.struct(*parts)))), 256).alias("hash")
    )


def hash_tree(manifest: DataFrame, levels: int) -> list[DataFrame]:
    """Hashes of the offset ranges of every file, from the smallest ranges to the largest."""
    leaves = manifest.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES))
    tree = [stored(_ranges(leaves, "offset", "length", "sha256"))]
    for _ in range(levels):
        below = tree[-1].withColumnRenamed("node", "child").withColumn("node", F.floor(F.col("child") / FAN_OUT))
        tree.append(stored(_ranges(below, "child", "hash")))
    return tree


def _differing(one: DataFrame, other: DataFrame) -> DataFrame:
    """Ranges whose hashes differ or that only one replica has."""
    pair = one.withColumnRenamed("hash", "_one").join(other.withColumnRenamed("hash", "_other"), ["file", "node"], "full")
    return pair.filter(~F.col("_one").eqNullSafe(F.col("_other"))).select("file", "node")


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which two replicas of an archive differ.

    Both have ``file``, ``offset``, ``length``, ``sha256`` and ``record_id``
    per record.  Returns ``file``, ``offset``, ``record_id``, ``state``
    (``changed``, ``missing`` in the replica, or ``extra`` there) and both
    hashes.  Equal archives, and two empty ones, give no rows.

    A null file or offset is read as an empty name or as -1.  Several records at
    one offset are compared together and reported once.
    """
    original, replica = (
        stored(
            side.select(
                F.coalesce("file", F.lit("")).alias("file"),
                F.coalesce("offset", F.lit(-1)).cast("long").alias("offset"),
                "length",
                "sha256",
                "record_id",
            )
        )
        for side in (original, replica)
    )
    furthest = max(side.agg(F.max("offset")).first()[0] or 0 for side in (original, replica))
    levels = 0
    while furthest // RANGE_BYTES >= FAN_OUT**levels:
        levels += 1
    trees = [hash_tree(side, levels) for side in (original, replica)]

    differing = _differing(trees[0][-1], trees[1][-1])
    for level in range(levels - 1, -1, -1):
        above = stored(differing).withColumnRenamed("node", "parent")
        below = [
            tree[level].withColumn("parent", F.floor(F.col("node") / FAN_OUT)).join(above, ["file", "parent"], "left_semi")
            for tree in trees
        ]
        differing = _differing(*(side.drop("parent") for side in below))
    differing = stored(differing)

    def records(side: DataFrame, name: str) -> DataFrame:
        inside = side.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)).join(differing, ["file", "node"], "left_semi")
        digest = F.array_join(F.array_sort(F.collect_list("sha256")), ",")
        return inside.groupBy("file", "offset").agg(digest.alias(f"{name}_sha256"), F.min("record_id").alias(f"{name}_id"))

    state = (
        F.when(F.col("replica_sha256").isNull(), "missing").when(F.col("original_sha256").isNull(), "extra").otherwise("changed")
    )
    return (
        records(original, "original")
        .join(records(replica, "replica"), ["file", "offset"], "full")
        .filter(~F.col("original_sha256").eqNullSafe(F.col("replica_sha256")))
        .select(
            "file",
            "offset",
            F.coalesce("original_id", "replica_id").alias("record_id"),
            state.alias("state"),
            "original_sha256",
            "replica_sha256",
        )
    )
