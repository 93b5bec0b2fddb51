"""Repeated strings against an exhaustive count; all texts are made up."""

import collections
import hashlib
import os
import random

import pytest

from worklog.llm.repeated_strings import LENGTH, remove_repeated_strings, run_repeated_strings

SCHEMA = "doc_id long, doc string, text string, open int"


def exhaustive(texts: dict[int, str | None]) -> dict[int, tuple]:
    """Count every string of the given length, then cut out what repeated ones cover."""
    data = {i: (t or "").encode() for i, t in texts.items()}
    count = collections.Counter(d[k : k + LENGTH] for d in data.values() for k in range(len(d) - LENGTH + 1))
    result = {}
    for i, d in data.items():
        covered = bytearray(len(d) + 1)
        for k in range(len(d) - LENGTH + 1):
            if count[d[k : k + LENGTH]] > 1:
                covered[k : k + LENGTH] = b"\1" * LENGTH
        spans = sum(covered[k] and not covered[k - 1] for k in range(len(d)))
        left = bytes(b for b, c in zip(d, covered) if not c)
        result[i] = len(d), sum(covered), spans, hashlib.sha256(left).hexdigest()
    return result


def result_of(frame) -> dict[int, tuple]:
    return {
        r.doc_id: (len(r.bytes), len(r.bytes) - len(r.kept), len(r.spans), hashlib.sha256(r.kept).hexdigest())
        for r in frame.collect()
    }


@pytest.fixture(scope="module")
def texts():
    random.seed(5)
    words = ["".join(random.choices("abcdé", k=random.randint(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(random.choices(words, k=n))
    passage, line, base = text(60), text(30), text(400)
    texts = [None, "", "a", "x" * 199, "y" * 200, "z" * 201, "ab" * 300, base, base, f"{base} {base}", text(20_000)]
    for size in range(196, 206):  # strings around the limit, with other text on both sides
        texts += [text(20) + "|" + base[50 : 50 + size] + "|" + text(20)]
    for _ in range(30):
        edited = base.split()
        for _ in range(random.randint(1, 9)):
            edited[random.randrange(len(edited))] = random.choice(words)
        texts.append(" ".join(edited))
    texts += [f"{text(random.randint(0, 50))} {passage} {line} {text(30)}" for _ in range(20)]
    texts += [f"{line} {text(random.randint(20, 60))}\n{line}" for _ in range(20)] + [text(90) for _ in range(20)]
    return dict(enumerate(texts))


def test_equals_exhaustive_count(spark, texts):
    docs = spark.createDataFrame([(i, "extra", t, 1) for i, t in texts.items()], SCHEMA).repartition(5)
    expected = exhaustive(texts)
    assert sum(e[1] > 0 for e in expected.values()) > 60
    assert result_of(remove_repeated_strings(docs)) == expected


def test_repeated_rows_are_one_document(spark, texts):
    rows = [(1, "", texts[7], 0), (1, "", texts[7], 0), (2, "", texts[10], 0), (None, "", "q" * 100, 0)]
    found = remove_repeated_strings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 4 and not any(r.spans for r in found)
    assert remove_repeated_strings(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_tables(spark, data_root, name):
    folder = os.path.join(data_root, name)
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").distinct().collect()}
    found = {tuple(r) for r in run_repeated_strings(spark, folder).collect()}
    assert found == {(i, *rest) for i, rest in exhaustive(docs).items()}
