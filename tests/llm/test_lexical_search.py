"""Ranked search against scoring every document for every item; all texts are made up."""

import collections
import math
import os
import random
import re

import pytest

from worklog.llm.lexical_search import rank_documents, run_ranked_search

DOCS = "score int, doc_id long, text string"
ITEMS = "item_id string, text string, doc_id int"


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def exhaustive(docs, items) -> set[tuple]:
    """Score all pairs in Python's whole numbers."""
    counted = [(i, collections.Counter(terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counted]
    n_docs, n_words = sum(s > 0 for s in sizes), sum(sizes)
    holders = collections.Counter(t for _, c in counted for t in c)
    wanted = collections.defaultdict(set)
    for item, text in items:
        wanted[item] |= set(terms(text))
    result = set()
    for item, words in wanted.items():
        scored = []
        for (i, c), n in zip(counted, sizes):
            score = 0
            for t in words & c.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                score += weight * (10**9 * c[t] // (1000 * c[t] + 8 * (10 + 90 * n * n_docs // n_words)))
            if score > 0:
                scored.append((-score, math.inf if i is None else i))
        for rank, (score, i) in enumerate(sorted(scored)[:10], 1):
            result.add((item, rank, None if i == math.inf else i, -score))
    return result


@pytest.mark.parametrize("words_per_pass", [1 << 20, 40])
def test_equals_exhaustive_scores(spark, words_per_pass):
    random.seed(1)
    words = ["".join(random.choices("abcDé1", k=random.randint(1, 4))) for _ in range(400)]
    text = lambda n: " ".join(random.choices(words, k=n))
    copied = text(40)
    docs = [(k, text(random.randint(1, 80))) for k in range(600)] + [(1000 - k, copied) for k in range(200)]
    docs += [(2000, None), (2001, ""), (2002, "-- !"), (2003, text(20_000)), (2004, text(9)), (2004, text(9)), (None, copied)]
    items = [(f"i{k}", text(30)) for k in range(20)] + [("copy", copied), ("i1", text(5)), ("none", None), ("new", "zzzz"), (None, text(7))]
    frame = spark.createDataFrame([(0, *d) for d in docs], DOCS).repartition(3)
    found = rank_documents(frame, spark.createDataFrame([(*i, 0) for i in items], ITEMS), words_per_pass)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == exhaustive(docs, items)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(0, 1, "a")], DOCS), spark.createDataFrame([("i", "a", 0)], ITEMS)
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_tables(spark, data_root, name):
    folder = os.path.join(data_root, name)
    pairs = lambda table, key: [(r[key], r.text) for r in spark.read.parquet(f"{folder}/{table}.parquet").collect()]
    expected = exhaustive(pairs("documents", "doc_id"), pairs("benchmark", "item_id"))
    assert expected and {tuple(r) for r in run_ranked_search(spark, folder).collect()} == expected
