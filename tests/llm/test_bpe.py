"""Tokens of the automaton against the tokenizers library, and exact round trips."""

import json
import os
import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tidemark.llm import bpe


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


@pytest.fixture(scope="module")
def own():
    return bpe.read_tokenizer()


def made_up_texts(n, seed=6):
    """Invented strings over small alphabets, where many merges compete."""
    r = random.Random(seed)
    alphabets = ["ab", "aehrnti sto", "-=", "  \n\t", "éß中文😀a", "0123", "XYZ'sdtrevm", " aA.,<|endoftxp>", "՘a ࢏"]
    texts = ["".join(r.choice(a) for _ in range(r.randrange(40))) for _ in range(n) for a in [r.choice(alphabets)]]
    return texts + [f"{t}<|endoftext|>{t}" for t in texts[:50]] + ["a" * 5000, " " * 5000, "the" * 2000]


def test_ids_equal_the_library_and_decode_to_the_text(library, own):
    for text in made_up_texts(3000):
        ids = own.encode(text).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, text
        assert bpe.text_of(ids, own.labels) == text


def test_automata_of_random_vocabularies_follow_the_merges():
    """Merges in any order, also such as can never apply."""
    r = random.Random(8)
    for _ in range(60):
        names, merges = ["a", "b", "c"], []
        for _ in range(12):
            pair = r.choice(names), r.choice(names)
            if "".join(pair) not in names:
                names.append("".join(pair))
                merges.append(pair)
        ids = {name: i for i, name in enumerate(names)}
        automaton = bpe.Automaton({i: name.encode() for name, i in ids.items()}, [(ids[a], ids[b], ids[a + b]) for a, b in merges])
        plain = Tokenizer(models.BPE(ids, merges))
        for _ in range(60):
            word = "".join(r.choice("abc") for _ in range(r.randrange(1, 14)))
            assert list(automaton.encode(word.encode())) == plain.encode(word).ids, (merges, word)


def test_documents(spark, library, own):
    texts = [(1, "Plain words, and <|endoftext|> twice"), (2, None), (3, ""), (3, ""), (None, "漢字 \n"), (5, "long words " * 120_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 AS ids", "'x' AS row")
    encoded = bpe.encode(docs, own, docs.columns)
    rows = bpe.decode(encoded, own).collect()
    for row in rows:
        text = row["row"]["text"] or ""
        assert row["ids"] == library.encode(text, add_special_tokens=False).ids and row["text"] == text
    assert len(rows) == len(texts) and bpe.encode(docs.limit(0), own, ["doc_id"]).count() == 0


def test_other_vocabularies_are_refused():
    lower = Tokenizer(models.BPE({"a": 0}, []))
    lower.pre_tokenizer = pre_tokenizers.Whitespace()
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer(lower.to_str())
    assert json.loads(lower.to_str())["model"]["type"] == "BPE"
