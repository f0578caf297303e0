"""Quality measures against a plain count, and the verdicts on clean and broken texts."""

import random
import re

from tidemark.llm.quality_rules import measured

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    at = {}
    for i in range(len(words) - 2):
        at.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated = {j for places in at.values() if len(places) > 1 for i in places for j in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_a_plain_count(spark):
    r = random.Random(3)
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a a a a", "x\x0by\x0cz\r\nz", "é 漢字 🙂 #|", "a\n\na\n \na"]
    for _ in range(60):
        texts.append("".join(r.choice(["a", "b", "cé", "#", "<x>"]) + r.choice(" \n\t ") for _ in range(r.randrange(80))))
    rows = measured(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), ["id"]).collect()
    found = {r["row"]["id"]: tuple(r[1:6]) for r in rows}
    assert found == {i: counted(t) for i, t in enumerate(texts)}
    for r in rows:
        n, repeated = found[r["row"]["id"]][0], found[r["row"]["id"]][4]
        assert r["base_failed"] == (n < 50 or 100 * repeated > 50 * n)


def test_verdicts(spark):
    r = random.Random(4)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(r.randrange(2, 9)))
    clean = " ".join(r.choice([word(), word(), word(), "the", "of"]) for _ in range(120))
    texts = {
        "clean": clean,
        "short": "the cat of the house",
        "symbols": " ".join(w + "$$$" for w in clean.split()),
        "table": " | ".join(clean.split()),
        "no common words": " ".join(word() + "x" for _ in range(120)),
        "repeats": clean[:60] * 20,
    }
    df = spark.createDataFrame([(k, v, 1, 2) for k, v in texts.items()], "name string, text string, words int, kept int")
    kept = {x["row"]["name"] for x in measured(df, df.columns).where("kept").collect()}
    assert kept == {"clean"}
    assert measured(df.limit(0), ["name"]).count() == 0
