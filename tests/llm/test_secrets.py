"""Secrets: pattern spans against Python's regular expressions, and held-out strings for the models."""

import random
import re
import string

from tidemark.llm.secrets import KINDS, find_secrets, fit

ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)


def searched(text):
    text = text or ""
    assign = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 12]
    access = [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    digits = [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(assign + access + digits)


def made_up_strings(r, n, random_looking):
    """Invented credentials, and invented identifiers made of syllables."""
    if random_looking:
        return ["".join(r.choice(string.ascii_letters + string.digits) for _ in range(r.randrange(24, 40))) for _ in range(n)]
    syllables = ["con", "ver", "ta", "ble", "re", "set", "in", "dex", "lo", "ad"]
    return [r.choice(["_", "", "-"]).join(r.choice(syllables) for _ in range(r.randrange(9, 14))) for _ in range(n)]


def test_spans_equal_plain_searches(spark):
    r = random.Random(8)
    # Invented credentials in pieces, joined in any order.
    pieces = ["token", "PassWord", "api_key", " = ", ":", '"', "'", "a1b2c3d4e5f6", "0123456789abcdef0"]
    pieces += ["AKIA", "ABCDEFGH12345678", "é🙂", " ", "\n", "x."]
    texts = [None, "", "secret=short", 'secret=secret: "abcdefghijklmnop"', "AKIAAKIA" + "A" * 13, "AKIA" + "Z9" * 7]
    texts += ["".join(r.choice(pieces) for _ in range(r.randrange(40))) for _ in range(300)]
    ratios = [-1.0] * 94 * 94
    rows = find_secrets(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), ratios, ["id"]).collect()
    assert {r["row"]["id"]: [tuple(s) for s in r["spans"]] for r in rows} == {i: searched(t) for i, t in enumerate(texts)}


def test_models_tell_random_strings_from_identifiers(spark):
    r = random.Random(9)
    samples = [(t, True) for t in made_up_strings(r, 300, True)] + [(t, False) for t in made_up_strings(r, 300, False)]
    ratios = fit(spark.createDataFrame(samples, "token string, is_random boolean"))
    held_out = [(t, True) for t in made_up_strings(r, 100, True)] + [(t, False) for t in made_up_strings(r, 100, False)]
    df = spark.createDataFrame([(f"see {t} here", label) for t, label in held_out], "text string, known boolean")
    rows = find_secrets(df, ratios, df.columns).collect()
    right = sum(any(KINDS[s["rank"]] == "random" for s in r["spans"]) == r["row"]["known"] for r in rows)
    assert right >= 196
    assert find_secrets(df.limit(0), ratios, ["text"]).count() == 0


def test_models_without_samples(spark):
    assert set(fit(spark.createDataFrame([], "token string, is_random boolean"))) == {0.0}
