"""Texts with the middle last: cuts against a plain word count, and exact round trips."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tidemark.llm import infill

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(doc_id, text, seed=42):
    """n, form, prefix_chars, middle_chars and output, from a list of all words."""
    text, digest = text or "", hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    units = UNIT.findall(text)
    n = len(units)
    if not text or h[2] % 100 >= 50 or any(m in text for m in infill.MARKS):
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    spm = h[3] % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return n, "spm" if spm else "psm", len(prefix), len(middle), output


def made_up_texts(seed=4):
    """Invented texts of all lengths with shared passages, odd white space, marks and wide characters."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdeé漢😀<P") for _ in range(r.randrange(1, 9)))
    text = lambda n: "".join(word() + r.choice([" ", "  ", "\n", "\t \r", " "]) for _ in range(n))
    shared = text(3000)
    docs = [(0, None), (1, ""), (2, " "), (3, "a"), (4, " a"), (5, "a \n"), (None, "x y z"), (7, "a <P> b")]
    docs += [(i, text(r.choice([1, 2, 5, 40, 900]))) for i in range(10, 90)]
    docs += [(i, text(r.randrange(50)) + shared + text(3).strip()) for i in range(100, 120)]
    docs += [(200, "b" * 50_000), (202, " " * 50_000), (204, "c d " * 20_000)]
    return docs + [docs[-1], docs[20]]


def test_cuts_equal_a_plain_word_count_and_texts_are_restored(spark):
    docs = made_up_texts()
    found = infill.rearrange(spark.createDataFrame(docs, "doc_id long, text string").repartition(2), ["doc_id", "text"])
    rows = found.withColumn("restored", infill.restored()).collect()
    got = sorted(((r["row"]["doc_id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in rows), key=repr)
    assert got == sorted(((i, *plainly(i, t)) for i, t in docs), key=repr)
    assert {r["form"] for r in rows} == {"plain", "spm", "psm"}
    assert all(r["restored"] == (r["row"]["text"] or "") for r in rows)


def test_a_text_of_several_megabytes(spark):
    docs = [(i, "wörd  and " * 300_000 + str(i)) for i in range(3)]
    found = infill.rearrange(spark.createDataFrame(docs, "doc_id long, text string"), ["doc_id"], percent=100)
    rows = found.select("row.doc_id", "n", F.sha2(infill.restored(), 256)).collect()
    assert sorted(map(tuple, rows)) == [(i, 600_001, hashlib.sha256(t.encode()).hexdigest()) for i, t in docs]


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 7, "x")], "doc_id long, text string, n int, row string")
    found = infill.rearrange(docs, docs.columns).collect()
    assert found[0]["row"].asDict() == {"doc_id": 1, "text": "a b", "n": 7, "row": "x"} and found[0]["n"] == 2
    assert infill.rearrange(docs.limit(0), ["doc_id"]).count() == 0
