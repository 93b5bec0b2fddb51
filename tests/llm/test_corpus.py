"""Corpus jobs against plain Python on small tables with odd rows; all texts are made up."""

import collections
import os
import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from worklog.llm import decontamination, exact_dedup, fixity, language_id, mixing, near_dedup, passages, preferences
from worklog.llm import quality, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, row string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows():
    random.seed(3)
    vocabulary = ["".join(random.choices("abcdeé", k=random.randint(1, 6))) for _ in range(500)]
    text = lambda n: " ".join(random.choices(vocabulary, k=n))
    passage, base = text(70), text(120)
    texts = [None, None, "", " \n", "one", "one", "One", "two words", text(20_000), base, base]
    for _ in range(12):
        edited = base.split()
        for _ in range(random.randint(1, 6)):
            edited[random.randrange(len(edited))] = random.choice(vocabulary)
        texts.append(" ".join(edited))
    texts += [f"{text(80)} {passage} {text(40)}" for _ in range(5)] + [text(60) for _ in range(30)]
    return [(i, t, random.choice(["xx", "yy", None]), random.choice(["a", "b", None]), "extra") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).persist()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, rows, nothing):
    groups = collections.defaultdict(list)
    for i, text, *_ in rows:
        groups[text or ""].append(i)
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs, fan_in=2).collect()}
    assert found == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert exact_dedup.drop_exact_duplicates(docs.union(docs)).count() == len(groups)
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_near_duplicates(docs, rows, nothing):
    sets = [{tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if (w := words(t)) else set() for _, t, *_ in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    found = near_dedup.near_duplicates(docs, 3, "0.85").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_benchmark_quotes(spark, docs, rows):
    quoted = " ".join(rows[8][1].split()[5000:5012])
    benchmark = spark.createDataFrame([(1, re.sub("[a-z]", lambda m: m[0].upper(), quoted)), (2, "one"), (3, None), (None, "two words")], "item_id long, text string")
    found = decontamination.find_benchmark_items(docs, benchmark, windows_per_pass=2)
    found = {r.doc_id: (r.quotes["items"], [tuple(s) for s in r.quotes.spans]) for r in found.collect()}
    assert "1" in found[8][0]
    assert set(range(5000, 5012)) <= {k for first, last in found[8][1] for k in range(first, last + 1)}
    assert found[4] == found[5] == found[6] == (["2"], [(0, 0)])
    assert found[7] == ([], [(0, 1)]) and found[0] == ([], [])


def test_mix_meets_targets(docs, nothing):
    weights = mixing.rotating_weights(docs)
    found = mixing.words_taken(docs, weights, shards=3).collect()
    assert all(r.taken <= 3 * r.size for r in found) and len(found) == docs.count()
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 5
    pieces = mixing.mix_documents(docs, weights, shards=3)
    assert pieces.filter(mixing.word_count(F.col("text")) != F.col("n_words")).count() == 0
    assert mixing.mix_documents(nothing, weights).count() == 0


def test_repeated_passages(docs, nothing):
    found = passages.repeated_passages(docs).collect()
    sharing = {r.doc_id for r in found} | {r.other_id for r in found}
    assert set(range(23, 28)) <= sharing and not sharing & set(range(28, 58))
    assert passages.repeated_passages(nothing).count() == 0


def test_passages_in_another_order(spark):
    random.seed(5)
    text = lambda n: " ".join(str(random.random()) for _ in range(n))
    texts = []
    for _ in range(5):
        one, two = text(70), text(70)
        texts += [f"{text(60)} {one} {text(3)} {two} {text(60)}", f"{text(60)} {two} {text(3)} {one} {text(60)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id // 2, r.first_word, r.last_word, r.other_first_word) for r in passages.repeated_passages(docs).collect()}
    assert found == {(i, *place) for i in range(5) for place in ((60, 129, 133), (133, 202, 60))}


def test_passages_with_a_changed_word(spark):
    random.seed(6)
    word = lambda: str(random.random())
    text = lambda n: " ".join(word() for _ in range(n))
    texts = []
    for _ in range(400):
        passage = text(50).split()
        changed = [*passage[:20], word(), *passage[21:]]
        texts += [f"{text(40)} {' '.join(p)} {text(40)}" for p in (passage, changed)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id // 2 for r in passages.repeated_passages(docs).collect()}
    assert len(found) >= 396


def test_passages_beyond_a_frequent_line(spark):
    random.seed(7)
    text = lambda n: " ".join(str(random.random()) for _ in range(n))
    line = text(40)
    shared = [f"{text(5)} {line} {text(5)}" for _ in range(20)]
    texts = [f"{text(60)} {line} {text(60)}" for _ in range(60)] + [f"{text(60)} {s} {text(60)}" for s in shared for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.other_id) for r in passages.repeated_passages(docs).collect()}
    assert {frozenset(pair) for pair in found} == {frozenset((k, k + 1)) for k in range(60, 100, 2)}


def test_passage_beside_its_own_lines():
    passage, other = np.arange(56), np.arange(100, 400)
    here = np.concatenate([other[:30], passage, other[30:60]])
    there = np.concatenate([other[60:90], passage, other[90:110], passage[20:30], other[110:140]])
    assert passages.best_match(here, there, 46, Fraction("0.8")) == [(30, 85, 30, 1.0)]
    # Lines of the passage, each often repeated, with little between them.
    lines = np.concatenate([np.append(passage[k : k + 10], 400 + k + 50 * n) for n in range(9) for k in range(0, 50, 10)])
    found = passages.best_match(here, np.concatenate([lines, passage, lines]), 46, Fraction("0.8"))
    assert [part[:2] for part in found] == [(30, 85)]
    assert passages.exact_repeats(here, there, 46) == [(30, 85, 30, 1.0)]


def test_languages(spark, nothing):
    random.seed(1)
    make = lambda letters: " ".join("".join(random.choices(letters, k=5)) for _ in range(80))
    model = language_id.fit_languages(spark.createDataFrame([(make("abcd"), "x"), (make("efgh"), "y"), (None, "z")], "text string, lang string"))
    assert model.languages == ["x", "y"]
    texts = [make("abcd"), make("abcd") + " " + make("efgh") + make("efgh"), None, "12 !"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = [r.language for r in language_id.identify_languages(docs, model).orderBy("doc_id").collect()]
    assert [r.lang for r in found] == ["x", "y", "und", "und"]
    assert len(found[1].languages) == 2 and 0.5 < found[1].score < 0.8
    assert language_id.drop_unidentified(nothing, language_id.fit_on_documents(nothing)).count() == 0


def test_quality(spark, docs, nothing):
    found = {r.doc_id: r for r in quality.score_quality(docs, docs).collect()}
    assert len(found) == docs.count() and not found[0].good and found[8].good
    assert quality.score_quality(nothing, nothing).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_token_counts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    random.seed(2)
    texts = ["", "a" * 3000, "I'll <|endoftext|>", *("".join(random.choices("aab the.'\n é日🙂", k=30)) for _ in range(300))]
    counter = token_counts._Counter(token_counts.read_vocabulary(path))
    expected = [len(x.ids) for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert np.concatenate(list(counter.texts(pa.array(texts)))).tolist() == expected


def test_replica_audit(spark):
    pages = spark.createDataFrame([(i, f"u{i}", "x" * (i * 50)) for i in range(300)] + [(None, None, None)], "page_id long, url string, html string")
    manifest = fixity.warc_manifest(pages, per_file=100).persist()
    broken = manifest.filter("record_id IS NULL OR record_id <> 7").withColumn("sha256", F.when(F.col("record_id") == 250, "0").otherwise(F.col("sha256")))
    found = {(r.record_id, r.state) for r in fixity.audit_replicas(manifest, broken).collect()}
    assert found == {(7, "missing"), (250, "changed")}
    assert fixity.audit_replicas(manifest, manifest).count() == 0


def test_preferences(spark):
    turns = [(1, s, 0, "user", "hi") for s in ("chosen", "rejected")] + [(1, "chosen", 1, "assistant", "yes"), (1, "rejected", 1, "assistant", None)]
    turns += [(2, s, 0, "user", "same") for s in ("chosen", "rejected")]
    found = preferences.format_preferences(spark.createDataFrame(turns, "pair_id long, side string, turn long, role string, text string"))
    one, two = found.orderBy("pair_id").collect()
    assert one.prompt == "<|user|>\nhi<|end|>\n" and one.chosen == "<|assistant|>\nyes<|end|>\n" and one.usable
    span = one.chosen_mask[0]
    assert one.chosen[span.start : span.start + span.length] == "yes<|end|>\n"
    assert two.prompt_turns == 1 and two.chosen == two.rejected == "" and not two.usable


def test_windows_of_one_word_said_over_and_over():
    """Two windows for the run, not one for each of its words, and every part of enough places lies in one of them."""
    hashes = np.array([9, 8] + [3] * 40 + [7, 6], np.uint64)
    windows = list(zip(*passages.compact_windows(hashes, np.array([0]), np.array([len(hashes)]), 10)))
    assert [tuple(map(int, w)) for w in windows] == [(41, 0, 43), (2, 0, 41)]


def test_passage_shared_past_a_common_partner(spark):
    """The second document shares one passage with the first and another with the third; their windows meet at the same lines."""
    words = [f"w{k}" for k in range(1000)]
    line = words[:35]
    before, after = words[100:140], words[200:240]
    texts = [before + line + words[300:340], before + line + after, words[400:440] + line + after]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {frozenset((r.doc_id, r.other_id)) for r in passages.repeated_passages(docs).collect()}
    assert found == {frozenset((0, 1)), frozenset((1, 2))}


def test_runs_of_a_few_words_said_over_and_over(spark):
    """One row for each different run of the stretch, not one for each place."""
    docs = spark.createDataFrame([("one two " * 300 + "end", [300], [300]), ("x", [], [])], "text string, places array<int>, opened array<int>")
    rows = docs.select(F.explode(passages._runs(5, 46)("text", "places", "opened")).alias("r")).select("r.*").collect()
    assert sorted((r["at"], r["until"], r["open"]) for r in rows) == [(255, 299, True), (256, 300, True)]
