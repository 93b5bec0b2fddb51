"""The filter audit against a document-by-document replay; all texts are made up."""

import collections
import itertools
import os
import re

import pytest

from worklog.llm.filter_audit import audit_filters, run_filter_audit

DOCS = "label string, doc_id long, text string, lang string, n int"
LABELS = "doc_id long, quality int, toxic int"


def replay(docs, labels) -> set[tuple]:
    """Run every order of the filters over the documents, one at a time."""
    smallest = {}
    key = lambda d: float("inf") if d["doc_id"] is None else d["doc_id"]
    for d in docs:
        text = d["text"] or ""
        smallest[text] = min(smallest.get(text, key(d)), key(d))
    good = {r["doc_id"] for r in labels if r["quality"] == 1}
    toxic = {r["doc_id"] for r in labels if r["toxic"] == 1}
    failed = []
    for d in docs:
        text = d["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": smallest[text] < key(d),
        }
        failed.append((d["lang"] or "", {f for f in fails if fails[f]}, d["doc_id"] in good, d["doc_id"] in toxic))
    rows, shapley = [], collections.Counter()
    for part in {p for p, *_ in failed}:
        for order in itertools.permutations("ABCDE"):
            left = [f for f in failed if f[0] == part]
            gone = []
            for step, letter in enumerate(order, 1):
                removed = [f for f in left if letter in f[1]]
                left = [f for f in left if letter not in f[1]]
                redundant = sum(letter in f[1] for f in gone)
                gone += removed
                alone = sum(f[0] == part and f[1] == {letter} for f in failed)
                shapley[part, letter] += len(removed)
                counts = len(left), len(removed), redundant, alone, sum(f[2] for f in removed), sum(f[3] for f in removed)
                rows.append((part, "".join(order), step, *counts))
    return {(*r, shapley[r[0], r[1][r[2] - 1]]) for r in rows}


def tuples(frame) -> set[tuple]:
    columns = "part filter_order step kept removed redundant unique_fails good_lost toxic_lost shapley".split()
    return {tuple(r) for r in frame.select(*columns).collect()}


@pytest.fixture(scope="module")
def made_up():
    long = " ".join(f"word{k}" for k in range(120))
    texts = [None, "", "", long, long, long, long + " A" * 60, "SHOUT OUT", "a|b", "same words " * 80, long + " #", "É Ü ö"]
    docs = [(None, 50 - k, t, [None, "", "xx", "yy"][k % 4], k) for k, t in enumerate(texts)]
    docs += [(None, 7, long, "xx", 0), (None, 7, long, "xx", 0), (None, None, long, "yy", 0), (None, None, "no id", "yy", 0)]
    return docs, [(50, 1, 0), (45, 1, 1), (45, 0, 0), (7, 1, 1), (999, 1, 1), (44, None, 1)]


def test_smaller_ids_that_arrive_late(spark, scratch, made_up):
    docs, labels = made_up
    for k, row in enumerate(docs):  # one file and one micro-batch each, largest ids first
        spark.createDataFrame([row], DOCS).coalesce(1).write.mode("append").parquet(f"{scratch}/docs")
    named = [dict(zip(["label", "doc_id", "text", "lang", "n"], d)) for d in docs]
    expected = replay(named, [dict(zip(["doc_id", "quality", "toxic"], r)) for r in labels])
    found = audit_filters(spark, f"{scratch}/docs", spark.createDataFrame(labels, LABELS), batches=100)
    assert tuples(found) == expected


def test_more_rows_than_an_arrow_batch(spark, scratch, made_up):
    docs, labels = made_up
    spark.createDataFrame(docs, DOCS).coalesce(1).write.parquet(f"{scratch}/docs")
    named = [dict(zip(["label", "doc_id", "text", "lang", "n"], d)) for d in docs]
    expected = replay(named, [dict(zip(["doc_id", "quality", "toxic"], r)) for r in labels])
    rows = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        found = tuples(audit_filters(spark, f"{scratch}/docs", spark.createDataFrame(labels, LABELS)))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    assert found == expected


def test_no_documents(spark, scratch):
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch}/docs")
    assert audit_filters(spark, f"{scratch}/docs", spark.createDataFrame([], LABELS)).count() == 0


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_tables(spark, data_root, name):
    folder = os.path.join(data_root, name)
    rows = lambda table: [r.asDict() for r in spark.read.parquet(f"{folder}/{table}.parquet").collect()]
    assert tuples(run_filter_audit(spark, folder)) == replay(rows("documents"), rows("labels"))
