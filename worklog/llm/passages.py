"""Passages that nearly repeat across documents, found with compact windows.

A document is a sequence of word shingles.  Under one hash function every long
enough part of it has a smallest shingle; all parts with the same smallest
shingle form one compact window: they begin at or after its left end, end at or
before its right end, and hold its centre.  The windows are the nodes of the
Cartesian tree over the hashes that span enough words, about two per fifty
words.  Two documents share a long passage only if windows with the same
centre meet, so windows are joined by their centre instead of comparing
documents.  Where windows of any hash function meet, the aligned passages are
compared shingle by shingle.

A passage that occurs in very many documents is linked from each of them to
one of them, not between all pairs.  Windows that share no passage with that
one document are compared further among themselves.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklog.llm.rows import documents_at, stored, written
from worklog.llm.words import SPACED, Words, hashed_words, mix, run_hashes, shingle_hashes

WIDTH = 5
MIN_WORDS = 50
FUNCTIONS = 4
# Words by which neighbouring alignments of one passage may differ.
SHIFT_STEP = 10
# Rows of 24 bytes each that may be sent to all executors instead of shuffling texts.
BROADCAST_ROWS = 2_000_000
# Odd multipliers of the hashes that name what a window has and the one it met lacks.
DIFFERENCE_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
# Share of all windows from which on a value counts as frequent, and the groups its windows are dealt to.
FREQUENT_SHARE = 1e-4
FREQUENT_GROUPS = 64


def compact_windows(hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Centre, first and last position of every window of ``least`` or more positions.

    ``hashes`` holds all sequences; each lies in ``starts[i]:stops[i]``.  One
    level of all Cartesian trees is split at a time, at every occurrence of
    the smallest hash; of equal hashes the leftmost is the smaller.

    Where one word is repeated over and over, neighbouring hashes are equal.
    Such a run counts as one occurrence with two windows: its last position is
    the centre of all parts that hold it, its first position that of the parts
    that end within the run.
    """
    found = []
    while True:
        lengths = stops - starts
        long = lengths >= least
        starts, lengths = starts[long], lengths[long]
        if not len(starts):
            break
        # Only what is still to be split is looked at, part after part.
        bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        part = np.repeat(np.arange(len(starts)), lengths)
        places = np.arange(bounds[-1]) + (starts - bounds[:-1])[part]
        values = hashes[places]
        at = np.flatnonzero(values == np.minimum.reduceat(values, bounds[:-1])[part])
        apart = (np.diff(at) != 1) | (np.diff(part[at]) != 0)
        run_first, run_last = at[np.append(True, apart)], at[np.append(apart, True)]
        part = part[run_first]
        run_first, run_last = places[run_first], places[run_last]
        first_in_part = np.concatenate([[True], part[1:] != part[:-1]])
        begins = np.where(first_in_part, starts[part], np.concatenate([[0], run_last[:-1] + 1]))
        ends = (starts + lengths)[part]
        wide = ends - begins >= least
        found.append((run_last[wide], begins[wide], ends[wide] - 1))
        wide = (run_first < run_last) & (run_last + 1 - begins >= least)
        found.append((run_first[wide], begins[wide], run_last[wide]))
        last_in_part = np.append(first_in_part[1:], True)
        starts = np.concatenate([begins, run_last[last_in_part] + 1])
        stops = np.concatenate([run_first, ends[last_in_part]])
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(part) for part in zip(*found))


def _windows(width: int, min_words: int, functions: int):
    """Column function: all compact windows of a text, by centre.

    A long passage reaches half its length to one side of its centre at least.
    So ``value`` stands for the centre and the shingle that far before or after
    it, with a row for either that lies in the window.  This keeps passages
    apart that share only a few words around the centre, such as a frequent
    line.  The last bits of ``value`` name the hash function.
    """
    kind = pa.struct([("value", pa.int64()), *((c, pa.int32()) for c in ("centre", "first", "last"))])
    least = min_words - width + 1
    aside = least // 2
    factors = np.random.default_rng(50).integers(0, 1 << 63, functions, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    @F.arrow_udf("array<struct<value:bigint,centre:int,first:int,last:int>>")
    def windows(texts: pa.Array) -> pa.Array:
        columns: list[list[np.ndarray]] = [[] for _ in kind]
        counts = []
        for run in hashed_words(texts, SPACED):
            # Shingles that reach over the end of a text are cut off by ``stops``.
            shingles = shingle_hashes(run.hashes, width)
            starts = run.offsets[:-1]
            stops = np.maximum(starts, run.offsets[1:] - (width - 1))
            tables = []
            for k in range(functions):
                centre, first, last = compact_windows(mix(shingles * factors[k]), starts, stops, least)
                for side in (-aside, aside):
                    inside = (centre + side >= first) & (centre + side <= last)
                    own, beside = shingles[centre[inside]], shingles[centre[inside] + side]
                    value = mix(mix(own + np.uint64(side > 0)) + beside) & ~np.uint64(15) | np.uint64(k)
                    tables.append((value.view(np.int64), centre[inside], first[inside], last[inside]))
            value, centre, first, last = (np.concatenate(part) for part in zip(*tables))
            text = np.searchsorted(run.offsets, centre, "right") - 1
            order = np.argsort(text, kind="stable")
            counts.append(np.bincount(text, minlength=len(run)))
            begins = run.offsets[text[order]]
            columns[0].append(value[order])
            for column, places in zip(columns[1:], (centre, first, last)):
                column.append((places[order] - begins).astype(np.int32))
        flat = [np.concatenate(c) if c else np.zeros(0, f.type.to_pandas_dtype()) for c, f in zip(columns, kind)]
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(counts) if counts else [])]).astype(np.int32)
        values = pa.StructArray.from_arrays([pa.array(c) for c in flat], fields=list(kind))
        return pa.ListArray.from_arrays(pa.array(offsets), values)

    return windows


def aligned_ranges(windows: list[dict[str, int]]) -> list[dict[str, int]]:
    """Where windows overlap, with the range they are aligned to in the other document.

    Windows only join if their alignments differ by a few inserted words.
    Neighbouring passages that stand in another order or further apart in the
    other document thus keep ranges of their own.  The other range is as long as
    the window unless ``home_last`` gives its end.
    """
    bands: list[list[dict[str, int]]] = []
    for w in sorted(windows, key=lambda w: w["shift"]):
        if not bands or w["shift"] - bands[-1][-1]["shift"] > SHIFT_STEP:
            bands.append([])
        bands[-1].append(w)
    found: list[dict[str, int]] = []
    for band in bands:
        joined: dict[str, int] | None = None
        for w in sorted(band, key=lambda w: w["first"]):
            there = {"home_first": w["first"] + w["shift"], "home_last": w.get("home_last", w["last"] + w["shift"])}
            if joined is None or w["first"] > joined["last"]:
                joined = {"first": w["first"], "last": w["last"], **there}
                found.append(joined)
            else:
                joined["last"] = max(joined["last"], w["last"])
                joined["home_first"] = min(joined["home_first"], there["home_first"])
                joined["home_last"] = max(joined["home_last"], there["home_last"])
    return found


def _overlaps():
    """Column function: the aligned ranges of a pair of documents."""
    kind = pa.list_(pa.struct([(c, pa.int32()) for c in ("first", "last", "home_first", "home_last")]))

    @F.arrow_udf("array<struct<first:int,last:int,home_first:int,home_last:int>>")
    def overlaps(groups: pa.Array) -> pa.Array:
        return pa.array([aligned_ranges(group) for group in groups.to_pylist()], kind)

    return overlaps


def _cut(width: int):
    """Column function: the shingles of a text in each of the given ranges.

    Only two parts of documents are compared at a time, so 32 bits of each hash
    tell their shingles apart.
    """

    @F.arrow_udf("array<struct<first:int,last:int,shingles:array<int>>>")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        wanted = ranges.to_pylist()
        rows = []
        for run in hashed_words(texts, SPACED):
            for i in range(len(run)):
                hashes = shingle_hashes(run.hashes[run.offsets[i] : run.offsets[i + 1]], width)
                shingles = (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)
                rows.append(
                    [{**r, "shingles": shingles[max(0, r["first"]) : r["last"] + 1]} for r in wanted[run.first + i]]
                )
        kind = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("shingles", pa.list_(pa.int32()))])
        return pa.array(rows, pa.list_(kind))

    return cut


def _best_part(common: np.ndarray, least: int, gain: int, loss: int) -> tuple[int, int] | None:
    """Start and stop of the part of ``least`` places or more with the best balance, if common places gain and others lose.

    None if every such part loses.
    """
    if len(common) < least:
        return None
    sums = np.concatenate([[0], np.cumsum(np.where(common, gain, -loss))])
    balance = sums[least:] - np.minimum.accumulate(sums)[: len(sums) - least]
    latest = int(np.argmax(balance))
    return (int(np.argmin(sums[: latest + 1])), latest + least) if balance[latest] >= 0 else None


def exact_repeats(here: np.ndarray, there: np.ndarray, least: int) -> list[tuple[int, int, int, float]]:
    """Parts of ``here`` of ``least`` places or more that occur unchanged in ``there``, as ``best_match`` gives them."""
    if min(len(here), len(there)) < least:
        return []
    own, other = (shingle_hashes(x.astype(np.int64).view(np.uint64), least) for x in (here, there))
    runs, places = np.unique(other, return_index=True)
    at = np.minimum(np.searchsorted(runs, own), len(runs) - 1)
    begins = np.flatnonzero(runs[at] == own)
    places = places[at[begins]]
    # Runs that follow each other on both sides are one repeat.
    cuts = np.flatnonzero((np.diff(begins) != 1) | (np.diff(places) != 1)) + 1
    groups = zip(np.split(begins, cuts), np.split(places, cuts))
    return [(int(own[0]), int(own[-1]) + least - 1, int(other[0]), 1.0) for own, other in groups if len(own)]


def best_match(here: np.ndarray, there: np.ndarray, least: int, threshold: Fraction) -> list[tuple[int, int, int, float]]:
    """Parts of ``here`` that reach the threshold against a part of ``there``.

    Returns first and last place, the first place in ``there``, and the
    similarity.  Every common shingle speaks for a part and every other one
    against it, weighed so that a part below the threshold loses; the part with
    the best balance is taken, then what lies on either side of it is searched.
    Its counterpart in ``there`` is found in the same way, or is as long as the
    part and begins where its first shingle occurs.  A part that fails after all
    is searched again with less patience for differences, in the end for exact
    repeats only.
    """
    found = []
    common_here = np.isin(here, there)
    gain = threshold.denominator - threshold.numerator
    pending = [(0, len(here), threshold.numerator)]
    while pending:
        start, stop, loss = pending.pop()
        part = _best_part(common_here[start:stop], least, gain, loss)
        if part is None:
            continue
        begin, end = start + part[0], start + part[1]
        own = np.unique(here[begin:end])
        shortest = int((end - begin) * threshold)
        counterpart = _best_part(np.isin(there, own), shortest, gain, loss) or (0, 0)
        aligned = int(np.argmax(there == here[begin]))
        best = (0.0, 0)
        for first, last in (counterpart, (aligned, aligned + end - begin)):
            other = np.unique(there[first:last])
            common = len(np.intersect1d(own, other, assume_unique=True))
            union = len(own) + len(other) - common
            if common * threshold.denominator >= union * threshold.numerator:
                best = max(best, (common / union, -first))
        if best[0]:
            found.append((begin, end - 1, -best[1], best[0]))
        elif loss < gain * len(here):
            pending.append((begin, end, 2 * loss))
        else:
            found += [(begin + first, begin + last, *rest) for first, last, *rest in exact_repeats(here[begin:end], there, least)]
        pending += [(start, begin, loss), (end, stop, loss)]
    return sorted(found)


def _matches(least: int, threshold: Fraction):
    """Column function: the passages that two aligned parts of documents have in common."""

    @F.arrow_udf("array<struct<first:int,last:int,there:int,similarity:double>>")
    def matches(here: pa.Array, there: pa.Array) -> pa.Array:
        rows = []
        for own, other in zip(here, there):
            found = best_match(own.values.to_numpy(), other.values.to_numpy(), least, threshold)
            rows.append([dict(zip(("first", "last", "there", "similarity"), part)) for part in found])
        ends = [("first", pa.int32()), ("last", pa.int32()), ("there", pa.int32())]
        return pa.array(rows, pa.list_(pa.struct([*ends, ("similarity", pa.float64())])))

    return matches


def _surroundings(width: int, reach: int):
    """Column function: the shingles up to ``reach`` places before and after each given place of a text.

    Zero stands for places outside the text.
    """

    @F.arrow_udf("array<struct<centre:int,near:array<int>>>")
    def surroundings(texts: pa.Array, centres: pa.Array) -> pa.Array:
        wanted = centres.flatten().to_numpy()
        counts = pc.list_value_length(centres).to_numpy()
        bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        near = np.zeros((len(wanted), 2 * reach + 1), np.int32)
        for run in hashed_words(texts, SPACED):
            shingles = np.maximum(shingle_hashes(run.hashes, width) >> np.uint64(32), 1).astype(np.uint32).view(np.int32)
            rows = slice(bounds[run.first], bounds[run.first + len(run)])
            text = np.repeat(np.arange(len(run)), counts[run.first : run.first + len(run)])
            begins, ends = run.offsets[text], run.offsets[text + 1] - (width - 1)
            places = (begins + wanted[rows])[:, None] + np.arange(-reach, reach + 1)
            inside = (places >= begins[:, None]) & (places < ends[:, None])
            near[rows][inside] = shingles[places[inside]]
        steps = pa.array(np.arange(len(wanted) + 1, dtype=np.int32) * (2 * reach + 1))
        parts = [pa.array(wanted), pa.ListArray.from_arrays(steps, pa.array(near.ravel()))]
        return pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(parts, ["centre", "near"]))

    return surroundings


def compare_surroundings(here: np.ndarray, there: np.ndarray, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Whether each row of ``here`` shares a passage around its centre with that of ``there``, and keys for what differs.

    The keys are the smallest hashes of the shingles that ``there`` lacks, so
    that rows with a slightly changed passage in common are likely to share one.
    A key of zero stands for none.
    """
    count, size = here.shape
    reach = size // 2
    rows = np.arange(count)
    known = here != 0
    same = (here == there) & known
    before = np.logical_and.accumulate(same[:, :reach][:, ::-1], axis=1).sum(axis=1)
    after = np.logical_and.accumulate(same[:, reach + 1 :], axis=1).sum(axis=1)
    linked = before + after >= reach
    of_row = rows[:, None].astype(np.uint64) << np.uint64(32)
    values = here.view(np.uint32).astype(np.uint64)
    common = np.isin(of_row | values, of_row | there.view(np.uint32).astype(np.uint64)) & known
    for row in np.flatnonzero(~linked & (common.sum(axis=1) >= (reach + 1) * threshold)):
        start = int(np.argmax(known[row]))
        parts = best_match(here[row][known[row]], there[row][there[row] != 0], reach + 1, threshold)
        linked[row] = any(first <= reach - start <= last for first, last, *_ in parts)
    keys = []
    for factor in DIFFERENCE_FACTORS:
        hashes = np.where(known & ~common, mix(values * np.uint64(factor)), np.uint64(0xFFFFFFFFFFFFFFFF)).min(axis=1)
        keys.append(np.where((known & ~common).any(axis=1), hashes, 0))
    return linked, np.stack(keys, axis=1).astype(np.uint64).view(np.int64)


def _compared_surroundings(threshold: Fraction):
    """Column function for ``compare_surroundings``."""

    @F.arrow_udf("struct<linked:boolean,keys:array<bigint>>")
    def compared(here: pa.Array, there: pa.Array) -> pa.Array:
        own, other = (np.stack(x.to_numpy(zero_copy_only=False)) for x in (here, there))
        linked, keys = compare_surroundings(own, other, threshold)
        steps = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1])
        return pa.StructArray.from_arrays([pa.array(linked), pa.ListArray.from_arrays(steps, pa.array(keys.ravel()))], ["linked", "keys"])

    return compared


def _small(frame: DataFrame) -> DataFrame:
    """Send a stored table to all executors if its size allows it."""
    return F.broadcast(frame) if frame.count() <= BROADCAST_ROWS else frame


def _frequent(windows: DataFrame) -> DataFrame:
    """Values that hold a ``FREQUENT_SHARE`` of the given windows or more; by that at most 1 / ``FREQUENT_SHARE`` rows."""
    counts = windows.groupBy("value").count().filter("count > 1")
    return counts.filter(F.col("count") >= windows.count() * FREQUENT_SHARE).select("value", F.lit(True).alias("frequent"))


def _meetings(texts: DataFrame, width: int, min_words: int, functions: int) -> DataFrame:
    """Windows that share their value with another window, ``there``.

    All windows of a value meet the one of its smallest document.  The windows
    are shuffled once; both the search for that document and the join with it
    read this shuffle.  Frequent values are dealt to several groups, whose
    smallest documents then meet that of the first group.  Which values are
    frequent is estimated on a hundredth of the documents: this balances the
    work and leaves no window out.
    """

    def windows(of: DataFrame) -> DataFrame:
        return of.select("doc", F.explode(_windows(width, min_words, functions)("text")).alias("w")).select("doc", "w.*")

    frequent = stored(_frequent(stored(windows(texts.filter("pmod(doc, 100) = 0")))))
    group = F.when(F.col("frequent"), F.expr(f"pmod(hash(doc), {FREQUENT_GROUPS})")).otherwise(-1)
    dealt = (
        windows(texts)
        .join(F.broadcast(frequent), "value", "left")
        .select("value", group.alias("group"), "doc", "centre", "first", "last")
        .repartition("value", "group")
    )
    place = F.struct("doc", "centre", "first", "last")
    is_home = place == F.col("there")
    homes = dealt.groupBy("value", "group").agg(F.min(place).alias("there"), F.max("doc").alias("other"))
    homes = homes.filter("there.doc <> other OR group >= 0").drop("other")
    met = written(dealt.join(homes, ["value", "group"]).filter(~is_home | (F.col("group") >= 0)))
    heads = met.filter(is_home).drop("there")
    top = heads.groupBy("value").agg(F.min(place).alias("there"))
    heads = heads.join(F.broadcast(top), "value").filter(~is_home)
    return met.filter(~is_home).drop("group").unionByName(heads.drop("group"))


def _cuts(docs: DataFrame, ranges: DataFrame, width: int) -> DataFrame:
    """The shingles of each range (``doc``, ``first``, ``last``), with the id of its document."""
    wanted = stored(ranges.distinct().groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("ranges")))
    texts = docs.select("doc_id", "text", _key().alias("doc")).join(_small(wanted), "doc")
    cuts = texts.select("doc", "doc_id", F.explode(_cut(width)("text", "ranges")).alias("c")).select("doc", "doc_id", "c.*")
    return stored(cuts.dropDuplicates(["doc", "first", "last"]))


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def _passages(pairs: DataFrame, least: int, threshold: Fraction) -> DataFrame:
    """What pairs of cut ranges have in common, by places in the documents."""
    return pairs.withColumn("m", F.explode(_matches(least, threshold)("shingles", "there"))).select(
        "doc",
        "doc_id",
        (F.greatest("first", F.lit(0)) + F.col("m.first")).alias("from"),
        (F.greatest("first", F.lit(0)) + F.col("m.last")).alias("to"),
        "other_id",
        (F.greatest("home_first", F.lit(0)) + F.col("m.there")).alias("other_from"),
        F.col("m.similarity").alias("similarity"),
    )


def _without_passage(windows: DataFrame, passages: DataFrame) -> DataFrame:
    """Windows whose centre lies in none of the passages."""
    known = _small(passages.select(F.col("doc").alias("_doc"), "from", "to"))
    return windows.join(known, F.expr("doc = _doc AND centre BETWEEN from AND to"), "left_anti")


def repeated_runs(keys: np.ndarray, at: np.ndarray, text: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Join equal runs of a text that overlap or adjoin, as where a few words are said over and over.

    Run ``i`` has the key ``keys[i]`` and begins at place ``at[i]`` of ``text[i]``;
    places ascend.  Returns the first and last run of each stretch, in order of
    the first, then all runs by stretch and where each stretch begins among them.
    """
    order = np.argsort(keys, kind="stable")
    new = (np.diff(keys[order]) != 0) | (np.diff(text[order]) != 0) | (np.diff(at[order]) > length)
    begins, ends = np.flatnonzero(np.append(True, new)), np.flatnonzero(np.append(new, True))
    by_place = np.argsort(order[begins])
    sizes = (ends - begins + 1)[by_place]
    starts = np.cumsum(sizes) - sizes
    runs = order[np.arange(len(order)) + np.repeat(begins[by_place] - starts, sizes)]
    return order[begins[by_place]], order[ends[by_place]], runs, starts


def _runs(width: int, length: int):
    """Column function: all runs of ``length`` shingles that hold one of the given places of a text.

    Equal runs that overlap or adjoin are one row: the first begins ``at``, the
    last ``until``.  ``open`` tells whether a run holds one of the places given
    as open.
    """
    kind = pa.struct([("at", pa.int32()), ("until", pa.int32()), ("key", pa.int64()), ("open", pa.bool_())])

    def holding(places: pa.Array, run: Words, size: int) -> np.ndarray:
        lists = places.slice(run.first, len(run))
        at = lists.flatten().to_numpy() + np.repeat(run.offsets[:-1], pc.list_value_length(lists).to_numpy())
        steps = np.bincount(np.maximum(at - length + 1, 0), minlength=size + 1) - np.bincount(at + 1, minlength=size + 1)
        return np.cumsum(steps)[:size] > 0

    @F.arrow_udf("array<struct<at:int,until:int,key:bigint,open:boolean>>")
    def runs(texts: pa.Array, places: pa.Array, opened: pa.Array) -> pa.Array:
        columns: list[list[np.ndarray]] = [[np.zeros(0, t)] for t in (np.int32, np.int32, np.int64, bool)]
        counts = []
        for run in hashed_words(texts, SPACED):
            size = int(run.offsets[-1])
            keys = run_hashes(shingle_hashes(run.hashes, width), length)
            wanted, is_open = holding(places, run, size), holding(opened, run, size)
            at = np.flatnonzero(wanted[: len(keys)])
            text = np.searchsorted(run.offsets, at, "right") - 1
            inside = at + length + width - 1 <= run.offsets[text + 1]
            at, text = at[inside], text[inside]
            if not len(at):
                counts.append(np.zeros(len(run), np.int64))
                continue
            first, last, members, starts = repeated_runs(keys[at], at, text, length)
            text = text[first]
            counts.append(np.bincount(text, minlength=len(run)))
            columns[0].append((at[first] - run.offsets[text]).astype(np.int32))
            columns[1].append((at[last] - run.offsets[text]).astype(np.int32))
            columns[2].append(keys[at[first]].view(np.int64))
            columns[3].append(np.logical_or.reduceat(is_open[at[members]], starts))
        offsets = np.concatenate([[0], *counts]).cumsum().astype(np.int32)
        values = pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in columns], fields=list(kind))
        return pa.ListArray.from_arrays(pa.array(offsets), values)

    return runs


def _unchanged(docs: DataFrame, windows: DataFrame, rest: DataFrame, width: int, least: int) -> DataFrame:
    """Unchanged passages of windows in ``rest`` and of all windows that they share a value with.

    Every run of ``least`` shingles around a centre is looked up as a whole, so
    documents with the same run meet whatever else shares the value.  Where a
    document repeats a run over and over, the whole stretch has no other shingles
    than one run, so it is compared with one run of the other document.  Returns
    ranges as ``_around_centres`` does.
    """
    values = rest.select("value").distinct()
    centres = windows.join(values, "value", "left_semi").select("doc", "centre", F.lit(None).cast("int").alias("open"))
    centres = centres.union(rest.select("doc", "centre", F.col("centre").alias("open")))
    wanted = stored(centres.groupBy("doc").agg(F.collect_set("centre").alias("centres"), F.collect_set("open").alias("open")))
    texts = docs.select("text", _key().alias("doc")).join(_small(wanted), "doc").dropDuplicates(["doc"])
    dealt = texts.select("doc", F.explode(_runs(width, least)("text", "centres", "open")).alias("r")).select("doc", "r.*").repartition("key")
    homes = dealt.groupBy("key").agg(F.min(F.struct("doc", "at")).alias("there"), F.max("doc").alias("other"), F.max("open").alias("open"))
    homes = homes.filter("open AND there.doc <> other").select("key", "there")
    met = dealt.join(homes, "key").filter("doc <> there.doc").withColumn("shift", F.col("there.at") - F.col("at"))
    # Runs that overlap are one passage; those further apart are told apart where they are compared.
    part = F.floor(F.col("at") / least)
    met = met.groupBy("doc", F.col("there.doc").alias("home"), "shift", part.alias("part")).agg(
        F.min("at").alias("first"), (F.max("until") + (least - 1)).alias("last"), (F.max("there.at") + (least - 1)).alias("home_last")
    )
    return stored(met.select("doc", "home", F.struct("first", "last", "shift", "home_last").alias("w")))


def _further_meetings(docs: DataFrame, windows: DataFrame, width: int, least: int, threshold: Fraction) -> list[DataFrame]:
    """Windows of one value that share a passage with each other, but not with the home that they met.

    The smallest window of each group is its next home, ``there``.  Windows
    that share no passage with it go on in smaller groups, by what they have in
    place of its shingles (see ``compare_surroundings``).  So a frequent line,
    shared by documents that have nothing else in common, is compared once for
    each of them, not for each pair.  The homes of later groups come after
    those of earlier ones, so this ends.
    """
    place = ["doc", "centre", "first", "last"]
    # The same two shingles are one group, whichever hash functions chose them.
    members = windows.groupBy(F.expr("value & ~15L").alias("group"), "doc", "centre").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    near: DataFrame | None = None
    found: list[DataFrame] = []
    while True:
        groups = members.groupBy("group").agg(F.min(F.struct(*place)).alias("there"), F.max("doc").alias("high"))
        groups = groups.filter("there.doc <> high").drop("high")
        met = stored(members.join(groups, "group").filter("doc <> there.doc OR centre <> there.centre").select(*place, "there").distinct())
        if met.isEmpty():
            return found
        if near is None:
            near = _near(docs, met.select("doc", "centre").union(met.select("there.doc", "there.centre")), width, least - 1)
        homes = near.select(F.struct("doc", "centre").alias("home"), F.col("near").alias("home_near"))
        compared = stored(
            met.join(near, ["doc", "centre"])
            .join(homes, F.struct("there.doc", "there.centre") == F.col("home"))
            .select(*place, "there", _compared_surroundings(threshold)("near", "home_near").alias("c"))
        )
        linked = F.col("c.linked") & (F.col("doc") != F.col("there.doc"))
        found.append(compared.filter(linked).drop("c"))
        members = (
            compared.filter(~linked)
            .select(*place, "there", F.explode("c.keys").alias("key"))
            .filter("key <> 0")
            .select(F.xxhash64("there.doc", "there.centre", "key").alias("group"), *place)
        )


def _near(docs: DataFrame, places: DataFrame, width: int, reach: int) -> DataFrame:
    """The shingles around each of the places (``doc``, ``centre``)."""
    wanted = stored(places.groupBy("doc").agg(F.collect_set("centre").alias("centres")))
    texts = docs.select("text", _key().alias("doc")).join(_small(wanted), "doc")
    return stored(texts.select("doc", F.explode(_surroundings(width, reach)("text", "centres")).alias("n")).select("doc", "n.*"))


def _around_centres(windows: DataFrame, least: int) -> DataFrame:
    """The range ``w`` of ``doc`` that a window and the one it meets, ``there``, both reach, and its ``shift`` in ``home``."""
    before = F.least(F.col("centre") - F.col("first"), F.col("there.centre") - F.col("there.first"))
    after = F.least(F.col("last") - F.col("centre"), F.col("there.last") - F.col("there.centre"))
    meeting = windows.filter(F.col("doc") != F.col("there.doc")).filter(before + after + 1 >= least)
    return meeting.select(
        "doc",
        F.col("there.doc").alias("home"),
        F.struct(
            (F.col("centre") - before).alias("first"),
            (F.col("centre") + after).alias("last"),
            (F.col("there.centre") - F.col("centre")).alias("shift"),
        ).alias("w"),
    )


def _compared(docs: DataFrame, meeting: DataFrame, width: int, least: int, threshold: Fraction) -> DataFrame:
    """The passages that documents share in the ranges where they meet."""
    pairs = stored(
        meeting.groupBy("doc", "home")
        .agg(F.collect_set("w").alias("ws"))
        .select("doc", "home", F.explode(_overlaps()("ws")).alias("p"))
        .select("doc", "home", "p.*")
    )
    cuts = _cuts(docs, pairs.select("doc", "first", "last").union(pairs.select("home", "home_first", "home_last")), width)
    there = cuts.toDF("home", "other_id", "home_first", "home_last", "there")
    pairs = pairs.join(cuts, ["doc", "first", "last"]).join(there, ["home", "home_first", "home_last"])
    return stored(_passages(pairs, least, threshold))


def repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, similarity: str = "0.8", width: int = WIDTH, functions: int = FUNCTIONS
) -> DataFrame:
    """Passages of at least ``min_words`` words that nearly repeat in another document.

    Passages count as repeated if their sets of ``width``-word shingles have a
    Jaccard similarity of ``similarity`` or more; exact repeats always do.
    ``docs`` needs ``doc_id`` and ``text``.  Returns a row per passage and
    document: ``doc_id``, ``first_word`` and ``last_word`` (from 0),
    ``other_id`` and ``other_first_word`` for the document it is linked to, and
    ``similarity``.  One document of each group of sharers only appears as
    ``other_id``; removing the listed passages therefore leaves one copy.

    Null and short texts have no passages.  Rows that repeat both id and text
    count as one document.
    """
    threshold = Fraction(similarity)
    least = min_words - width + 1
    texts = docs.filter("text IS NOT NULL").select("text", _key().alias("doc"))
    windows = _meetings(texts, width, min_words, functions)
    found = _compared(docs, _around_centres(windows, least), width, least, threshold)
    rest = stored(_without_passage(windows, found))
    found = found.union(_compared(docs, _unchanged(docs, windows, rest, width, least), width, least, threshold))
    further = _further_meetings(docs, _without_passage(rest, found), width, least, threshold)
    if further:
        found = found.union(_compared(docs, _around_centres(reduce(DataFrame.union, further), least), width, least, threshold))
    # A wide range can hold part of a neighbouring passage, which another range has as a whole.
    earlier = Window.partitionBy("doc", "other_id").orderBy("from", F.desc("to"), "other_from").rowsBetween(Window.unboundedPreceding, -1)
    return (
        found.withColumn("reached", F.max("to").over(earlier))
        .filter("reached IS NULL OR reached < to")
        .select(
            "doc_id",
            F.col("from").alias("first_word"),
            (F.col("to") + width - 1).alias("last_word"),
            "other_id",
            F.col("other_from").alias("other_first_word"),
            "similarity",
        )
    )


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All passages of fifty words or more that repeat across documents."""
    return repeated_passages(documents_at(spark, folder))
