"""Benchmark passages: winnowed hits against a plain search for every window."""

import hashlib
import random
import re

import pytest

from tidemark.llm import decontaminate

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORDS.findall(lower)


def searched(docs, items, span=13):
    """Mark the words of each document inside any window of any item, one by one."""
    result = []
    for doc_id, text in docs:
        doc, hit, names = words(text), set(), set()
        for item_id, item_text in items:
            item = words(item_text)
            k = min(span, len(item))
            windows = {tuple(item[i : i + k]) for i in range(len(item) - k + 1)} if item else set()
            for i in range(len(doc) - k + 1):
                if tuple(doc[i : i + k]) in windows:
                    hit |= set(range(i, i + k))
                    names |= {str(item_id)} - {"None"}
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        result.append((doc_id, len(doc), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(doc)))
    return sorted(result, key=repr)


def made_up_texts(seed=5):
    """Invented documents with passages of invented items, whole, cut, repeated and in other cases."""
    r = random.Random(seed)
    vocabulary = ["ab", "c", "Dé", "x1", "ÀB", "q", "漢", "zz"]
    text = lambda n: " ".join(r.choice(vocabulary) + r.choice(["", ",", "\n"]) for _ in range(n))
    items = [(i, text(r.choice([1, 4, 12, 13, 14, 40]))) for i in range(4, 16)]
    items += [(99, None), (100, ""), (101, "..."), items[-1], (None, text(20))]
    docs = [(0, None), (1, ""), (2, "- -"), (3, "ab")]
    for i in range(4, 60):
        passage = (r.choice(items)[1] or "").split()
        cut = passage[r.randrange(3) :]
        docs.append((i, text(r.randrange(30)) + " " + " ".join(cut).upper() + " " + text(r.randrange(200))))
    return docs + [docs[-1]], items


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_every_shared_window_is_found(spark, block_bytes):
    docs, items = made_up_texts()
    d = spark.createDataFrame(docs, "doc_id long, text string")
    b = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_passages(d, b, ["doc_id"], block_bytes=block_bytes)
    rows = decontaminate.digests(found).collect()
    assert sorted(map(tuple, rows), key=repr) == searched(docs, items)


def test_empty_tables_and_clashing_columns(spark):
    d = spark.createDataFrame([(1, "a b", 7, "x")], "doc_id long, text string, n_words int, row string")
    none = spark.createDataFrame([], "item_id long, text string")
    found = decontaminate.find_passages(d, none, d.columns).collect()
    assert found[0]["row"].asDict() == {"doc_id": 1, "text": "a b", "n_words": 7, "row": "x"} and found[0]["hits"] is None
    assert decontaminate.find_passages(d.limit(0), none, ["doc_id"]).count() == 0
