"""The quality model against plain Python, and on damaged text of another script."""

import math
import random
import sys
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from worklog.llm import quality

ORDER = quality.ORDER


def plain_model(texts):
    """Interpolated modified Kneser-Ney over characters, written from its definition."""
    grams = Counter()
    for text in texts:
        led = "\n" * (ORDER - 1) + text
        grams.update(led[i : i + ORDER] for i in range(len(text)))
    counts = {ORDER: grams}
    for order in range(ORDER - 1, 0, -1):
        counts[order] = Counter(g[1:] for g in counts[order + 1])
    discounts, followers = {}, {}
    for order, own in counts.items():
        n = Counter(own.values())
        if n[1] and n[2] and n[3]:
            y = n[1] / (n[1] + 2 * n[2])
            found = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            discounts[order] = [min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1)]
        else:
            discounts[order] = [0.5] * 3
        followers[order] = defaultdict(list)
        for g, times in own.items():
            followers[order][g[:-1]].append(times)

    def chance(gram):
        if not gram:
            return 1 / (sys.maxunicode + 1)
        order, below = len(gram), chance(gram[1:])
        times = followers[order].get(gram[:-1])
        if not times:
            return below
        discount = lambda n: discounts[order][min(n, 3) - 1] if n else 0
        n = counts[order][gram]
        return (n - discount(n) + sum(map(discount, times)) * below) / sum(times)

    return chance


def test_perplexity_equals_a_plain_model(spark, monkeypatch):
    monkeypatch.setattr(quality, "BLOCK_BYTES", 200)
    random.seed(4)
    make = lambda letters, n: "".join(random.choices(letters, k=n))
    trusted = [make("aaab cд日\0", 60) for _ in range(30)]
    texts = [*trusted[:5], *(make("abcxд 日🙂\n", random.randrange(1, 90)) for _ in range(20)), "", None, "a", trusted[0]]
    docs = spark.createDataFrame([(i, "x", t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    counts = quality.count_ngrams(spark.createDataFrame([(t,) for t in [*trusted, None]], "text string"))
    found = {r.doc_id: r for r in quality.score_texts(docs, counts).collect()}
    chance = plain_model(trusted)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        led = "\n" * (ORDER - 1) + (text or "")
        cost = -sum(math.log(chance(led[k : k + ORDER])) for k in range(len(text or "")))
        assert found[i].n == len(text or "")
        assert found[i].cost == pytest.approx(cost, rel=1e-5)


def test_long_texts_are_cut_without_loss():
    texts = ["abcdefghijklmnopq", None, "", "xyz"]
    found = [(row, piece) for rows, pieces in quality.pieces_of(texts, 5) for row, piece in zip(rows, pieces)]
    assert "".join(piece[ORDER - 1 :] for row, piece in found if row == 0) == texts[0]
    assert {row for row, _ in found} == {0, 3}
    assert all(before[1][-(ORDER - 1) :] == after[1][: ORDER - 1] for before, after in zip(found, found[1:]) if after[0] == 0)


def test_damaged_cyrillic_scores_worse(spark):
    """Sentences made up for the test, and the same with their letters in random order."""
    random.seed(5)
    words = "правда и ложь всегда идут рядом потому что люди помнят старые слова города реки дороги книги".split()
    good = [" ".join(random.choices(words, k=60)) for _ in range(80)]
    damaged = ["".join(random.sample(t, len(t))) for t in good[:4]]
    docs = spark.createDataFrame([(i, "ru", t) for i, t in enumerate(good + damaged)], "doc_id long, lang string, text string")
    found = {r.doc_id: r.good for r in quality.score_quality(docs, docs.filter("doc_id < 40")).collect()}
    assert not any(found[i] for i in range(80, 84))
    assert sum(found[i] for i in range(80)) >= 76


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, "text"), (1, None, "text"), (2, "en", None)], "doc_id long, lang string, text string")
    docs = docs.withColumns({"block": F.lit("x"), "gram": F.lit("y")})
    nothing = docs.limit(0)
    found = quality.score_quality(docs, nothing).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_chars, r.good) for r in found] == [(1, 4, True), (1, 4, True), (2, 0, False)]
    assert quality.score_quality(nothing, nothing).count() == 0
