"""Languages of a document as a mixture, inferred by expectation-maximisation.

Each language is a distribution over byte trigrams, counted on labelled
documents.  A document is taken as a mixture: each of its trigrams comes from
one of its languages, with unknown proportions.  Expectation-maximisation
finds the proportions for a set of languages; a further language joins the
set only if it raises the log-likelihood by more than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worklog.llm.rows import documents_at
from worklog.llm.words import byte_slices

UNKNOWN = "und"
# Trigrams are counted in this many cells, so a model takes 256 KB per language whatever it was trained on.
CELLS = 1 << 16
SMOOTHING = 0.5
MAX_ROUNDS = 30
# Two models' worth of evidence: a language must explain at least this many trigrams far better than the others.
PENALTY = 12.0
TRIGRAMS_AT_ONCE = 1 << 20

_FOUND = "struct<lang:string,score:double,languages:array<struct<lang:string,share:double>>>"


class LanguageModel(NamedTuple):
    """Trigram probabilities, a column per language."""

    languages: list[str]
    chances: np.ndarray


def _letters() -> np.ndarray:
    """Byte classes: letters in lower case, bytes of characters beyond ASCII as they are, all else one gap."""
    table = np.zeros(256, dtype=np.uint32)
    for byte in range(256):
        if byte >= 128 or chr(byte).isalpha():
            table[byte] = byte | 32 if byte < 128 else byte
    return table


_LETTERS = _letters()


def trigram_cells(data: np.ndarray) -> np.ndarray:
    """The cell of each byte trigram that holds a letter; runs of other characters read as one gap."""
    codes = _LETTERS[data]
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = (codes[1:] != 0) | (codes[:-1] != 0)
    codes = np.concatenate([[0], codes[keep], [0]]).astype(np.uint32)
    if len(codes) < 3:
        return np.zeros(0, np.int64)
    grams = (codes[:-2] << np.uint32(16)) | (codes[1:-1] << np.uint32(8)) | codes[2:]
    grams = grams[(grams & np.uint32(0x00FFFF)) != 0]
    return ((grams * np.uint32(2_654_435_761)) >> np.uint32(16)).astype(np.int64)


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Count the trigrams of every labelled document (``text``, ``lang``).

    Rows without a text or language teach nothing.  Each task sums its own
    counts before they are shuffled, and the driver receives at most ``CELLS``
    counts per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for first, data, bounds in byte_slices(batch.column("text")):
                for i in range(len(bounds) - 1):
                    cells = trigram_cells(data[bounds[i] : bounds[i + 1]])
                    own = totals.setdefault(langs[first + i], np.zeros(CELLS, np.int64))
                    np.add.at(own, cells, 1)
        for lang, own in totals.items():
            cells = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(cells), pa.string()), pa.array(cells, pa.int32()), pa.array(own[cells])],
                ["lang", "cell", "n"],
            )

    rows = labelled.select("lang", "text").filter("lang IS NOT NULL AND text IS NOT NULL")
    counts = rows.mapInArrow(count, "lang string, cell int, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    number = {lang: i for i, lang in enumerate(languages)}
    cells = np.full((CELLS, len(languages)), SMOOTHING)
    if languages:
        columns = np.array([number[lang] for lang in table["lang"].to_pylist()], np.int64)
        cells[table["cell"].to_numpy(), columns] += table["n"].to_numpy()
        cells /= cells.sum(axis=0)
    return LanguageModel(languages, cells)


def _proportions(chances: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, float]:
    """Mixture proportions by expectation-maximisation, and the log-likelihood they reach."""
    shares, before = start, -np.inf
    for _ in range(MAX_ROUNDS):
        mixed = chances @ shares
        reached = float(np.log(mixed).sum())
        if reached - before < 0.01:
            break
        before = reached
        shares = shares * ((1.0 / mixed) @ chances) / len(chances)
    return shares, reached


def infer_mixture(cells: np.ndarray, model: LanguageModel) -> dict[int, float]:
    """Languages of a text with their shares, chosen by penalised likelihood."""
    chances = model.chances[cells]
    single = np.log(chances).sum(axis=0)
    chosen = [int(np.argmax(single))]
    shares, reached = np.ones(1), float(single[chosen[0]])
    while len(chosen) < len(model.languages):
        mixed = chances[:, chosen] @ shares
        # How steeply the likelihood rises as a language gets its first share.
        slopes = (1.0 / mixed) @ chances
        slopes[chosen] = -np.inf
        joining = int(np.argmax(slopes))
        # The likelihood is concave in the shares, so this bounds what the language can add.
        if slopes[joining] - len(cells) <= PENALTY:
            break
        start = np.append(shares * 0.8, 0.2)
        new_shares, new_reached = _proportions(chances[:, [*chosen, joining]], start)
        if new_reached - reached <= PENALTY:
            break
        chosen, shares, reached = [*chosen, joining], new_shares, new_reached
    return dict(zip(chosen, (shares / shares.sum()).tolist()))


def _identify(model: Broadcast):
    @F.arrow_udf(_FOUND)
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = model.value
        languages = own.languages
        share = pa.struct([("lang", pa.string()), ("share", pa.float64())])
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("languages", pa.list_(share))])
        for texts in batches:
            rows = []
            for _, data, bounds in byte_slices(texts):
                for i in range(len(bounds) - 1):
                    cells = trigram_cells(data[bounds[i] : bounds[i + 1]])
                    if not len(cells) or not languages:
                        rows.append({"lang": UNKNOWN, "score": 0.0, "languages": []})
                        continue
                    # A long text is weighed in equal parts whose shares are averaged.
                    parts = np.array_split(cells, -(-len(cells) // TRIGRAMS_AT_ONCE))
                    total = np.zeros(len(languages))
                    for part in parts:
                        for k, x in infer_mixture(part, own).items():
                            total[k] += x * len(part) / len(cells)
                    order = [k for k in np.argsort(-total, kind="stable").tolist() if total[k] > 0]
                    found = [{"lang": languages[k], "share": float(total[k])} for k in order]
                    rows.append({"lang": found[0]["lang"], "score": min(1.0, found[0]["share"]), "languages": found})
            yield pa.array(rows, kind)

    return identify


def has_letter(text: Column) -> Column:
    """Whether a text holds a letter of any script."""
    return F.coalesce(text, F.lit("")).rlike(r"\p{L}")


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the column ``language`` with the main language, its share and all languages found.

    Keeps all rows and columns of ``docs`` (a column ``language`` is
    replaced) and looks at ``text`` only.  A text that is null or holds no
    letter is ``und`` with score 0, as is every text if the model knows no
    language.
    """
    found = _identify(docs.sparkSession.sparkContext.broadcast(model))("text")
    nothing = F.struct(
        F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.col("_language.languages").alias("languages")
    )
    return (
        docs.withColumn("_language", found)
        .withColumn("language", F.when(has_letter(F.col("text")), F.col("_language")).otherwise(nothing))
        .drop("_language")
    )


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids, never used for training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_on_documents(docs: DataFrame) -> LanguageModel:
    """A model from the labels that the documents carry, without the held-out quarter."""
    return fit_languages(docs.filter(~held_out(F.col("doc_id"))))


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents in which a language was recognised; all columns stay."""
    columns = [F.col(f"_doc.`{c}`").alias(c) for c in docs.columns]
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc"), "text")
    return identify_languages(packed, model).filter(F.col("language.lang") != UNKNOWN).select(*columns)


def run_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with a model from the labels outside the held-out quarter."""
    docs = documents_at(spark, folder)
    return identify_languages(docs.select("doc_id", "text"), fit_on_documents(docs)).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.languages").alias("languages"),
    )
