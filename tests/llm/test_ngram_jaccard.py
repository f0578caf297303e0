"""Shingle similarity: linked groups against comparing all pairs."""

import random
import re

import pytest

from tidemark.llm import ngram_jaccard
from tidemark.llm.components import components
from tidemark.llm.ngram_jaccard import similar_groups


def shingles(text, k):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} - {()}


def compared(docs, k, percent):
    """Group documents by comparing every pair of sets."""
    sets = [shingles(t, k) for _, t in docs]
    group = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, _), g in zip(docs, group, strict=True):
        least[g] = min(least.get(g, doc_id), doc_id)
    return sorted((d, len(s), least[g]) for (d, _), s, g in zip(docs, sets, group, strict=True))


def made_up_texts(seed):
    """Invented texts of many lengths with copies that differ in more and more words, and a common passage."""
    r = random.Random(seed)
    word = lambda: r.choice("abcdefghij") + r.choice("éxyz")
    passage = [word() for _ in range(60)]
    docs = [None, "", " \n", "a", "A", "a b", "a  b"]
    for n in (5, 12, 30, 80, 200, 400):
        for _ in range(4):
            text = [word() for _ in range(n)] + (passage if r.random() < 0.5 else [])
            docs.append(" ".join(text))
            for _ in range(6):
                text = list(text)
                for _ in range(r.randrange(1 + n // 30)):
                    text[r.randrange(len(text))] = word()
                if r.random() < 0.3:
                    text = text[: -r.randrange(1, 3 + n // 20)]
                docs.append(r.choice([" ", "\n"]).join(text).upper() if r.random() < 0.1 else " ".join(text))
    r.shuffle(docs)
    docs = [(i + 10, t) for i, t in enumerate(docs)]
    return docs + docs[-2:]


@pytest.mark.parametrize(("k", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_a_comparison_of_all_pairs(spark, k, percent):
    docs = made_up_texts(k)
    found = similar_groups(spark.createDataFrame(docs, "doc_id long, text string"), k, percent)
    rows = sorted(map(tuple, found.select("doc_id", "n_shingles", "component_id").collect()))
    assert rows == compared(docs, k, percent)
    assert len({r[2] for r in rows}) < len(rows) - 40


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, node int, signature string")
    assert similar_groups(none).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(20)]
    star = [(100, 100 + i) for i in range(1, 30)] + [(500, 100)]
    found = dict(components(spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")).collect())
    assert found == {i: 0 for i in range(21)} | {100 + i: 100 for i in range(30)} | {500: 100}


def test_near_copies_link_where_one_id_is_null(spark):
    words = [f"w{i}" for i in range(100)]
    text, near = " ".join(words), " ".join([*words[:-1], "other"])
    df = spark.createDataFrame([(None, text), (1, text), (2, near)], "doc_id long, text string")
    assert {r["component_id"] for r in similar_groups(df).collect()} == {1}


def test_texts_just_too_different_to_link_are_hardly_ever_paired(spark, monkeypatch):
    r = random.Random(8)
    docs = []
    for i in range(300):  # each has three words of its own
        text = [f"w{j}" for j in range(200)]
        for at in r.sample(range(200), 3):
            text[at] = f"other{i}"
        docs.append((i, " ".join(text)))
    pairs_formed = []
    compare = ngram_jaccard._may_be_similar

    def counted(pairs, *rest):
        pairs_formed.append(pairs.count())
        return compare(pairs, *rest)

    monkeypatch.setattr(ngram_jaccard, "_may_be_similar", counted)
    found = similar_groups(spark.createDataFrame(docs, "doc_id long, text string"), 3, 90)
    rows = sorted(map(tuple, found.select("doc_id", "n_shingles", "component_id").collect()))
    assert rows == compared(docs, 3, 90)
    assert sum(pairs_formed) < 2 * len(docs)


def test_few_pairs_are_compared_in_a_large_group_of_near_copies(spark, monkeypatch):
    r = random.Random(6)
    base = [f"w{i}" for i in range(200)]
    docs = []
    for i in range(400):  # those with one other word are similar to all, those with two are just too far apart
        text = list(base)
        for at in r.sample(range(200), 1 if r.random() < 0.1 else 2):
            text[at] = f"other{i}"
        docs.append((i, " ".join(text)))
    compared_pairs = []
    compare = ngram_jaccard._may_be_similar

    def counted(pairs, *rest):
        compared_pairs.append(pairs.count())
        return compare(pairs, *rest)

    monkeypatch.setattr(ngram_jaccard, "_may_be_similar", counted)
    found = similar_groups(spark.createDataFrame(docs, "doc_id long, text string"), 3, 90)
    rows = sorted(map(tuple, found.select("doc_id", "n_shingles", "component_id").collect()))
    assert rows == compared(docs, 3, 90)
    assert sum(compared_pairs) < len(docs) ** 2 / 4


@pytest.mark.parametrize("most", [2, None])
def test_sets_with_a_common_shingle_are_shuffled_once(spark, most):
    rows = [(shingle, node, 9, 0, node, [0] * ngram_jaccard.ODD) for shingle in (1, 2) for node in range(shingle, 7)]
    rest = spark.createDataFrame(rows, "shingle long, node long, size int, rank int, group long, odd array<long>")
    pairs = ngram_jaccard._meeting(rest, most, 90)
    found = {tuple(x) for x in pairs.collect()}
    if most is None:
        assert found == {(a, b) for b in range(1, 7) for a in range(1, b)}
    else:
        assert all(a < b for a, b in found) and 9 <= len(found) < 15
    plan = pairs._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(re.findall(r"- Exchange hashpartitioning\(shingle", plan)) == 1
