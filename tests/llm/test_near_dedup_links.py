"""Links between two documents that their common leader does not connect; all texts are made up."""

from fractions import Fraction

import pytest

from worklog.llm import near_dedup
from worklog.llm.near_dedup import _links_past_leaders, near_duplicates


def planted(group: int) -> list[list[str]]:
    """A document of 1,000 words with light edits, a longer copy, and a copy that is linked to the longer one alone."""
    base = [f"g{group}w{k}" for k in range(1000)]
    more = [f"g{group}x{k}" for k in range(176)]
    edits = [base[:k] + [f"g{group}e{k}"] + base[k + 1 :] for k in range(100, 900, 100)]
    return [base, *edits, base + more, base[82:] + more[:82]]


def test_links_past_a_leader(spark):
    texts = [" ".join(words) for group in range(40) for words in planted(group)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs, width=1, threshold="0.85").collect()}
    size = len(planted(0))
    assert found == {i: i - i % size for i in range(len(texts))}


def test_linked_and_unlinked_member_of_one_leader_meet(spark):
    """The longer copy is linked to the leader, the other one is not, though it is the nearer of the two."""
    base, *_, longer, other = planted(0)
    codes = {word: k for k, word in enumerate(dict.fromkeys(base + longer + other))}
    sets = [(row, [codes[w] for w in words]) for row, words in enumerate((base, longer, other))]
    sets = spark.createDataFrame(sets, "row long, shingles array<long>")
    candidates = spark.createDataFrame([(row, [0] * 125) for row in range(3)], "row long, signature array<tinyint>")
    pairs = spark.createDataFrame([(1, 0), (2, 0)], "a long, b long")
    found = _links_past_leaders(pairs, pairs.filter("a = 1"), candidates, sets, Fraction("0.85"))
    assert [tuple(r) for r in found.collect()] == [(1, 2)]


@pytest.mark.parametrize("pairs_per_member", [near_dedup.PAIRS_PER_MEMBER, 0], ids=["pairs at once", "leaders first"])
def test_link_that_no_further_leader_shows(spark, monkeypatch, pairs_per_member):
    """Two documents lack the same words; whatever they lack, a document closer to the leader lacks too, but is like neither."""
    monkeypatch.setattr(near_dedup, "PAIRS_PER_MEMBER", pairs_per_member)
    base = list(range(1000))
    closer = [base[100:], base[:100] + base[200:]]
    linked = [base[200:] + list(range(new, new + 70)) for new in (2000, 3000)]
    sets = spark.createDataFrame(list(enumerate([base, *closer, *linked])), "row long, shingles array<long>")
    candidates = spark.createDataFrame([(row, [0] * 125) for row in range(5)], "row long, signature array<tinyint>")
    pairs = spark.createDataFrame([(row, 0) for row in range(1, 5)], "a long, b long")
    found = _links_past_leaders(pairs, pairs.filter("a < 3"), candidates, sets, Fraction("0.85"))
    assert [tuple(r) for r in found.collect()] == [(3, 4)]
