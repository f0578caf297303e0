"""Encode texts with a byte-level BPE vocabulary through a tokenization automaton, and decode them.

The automaton reads tokens.  It starts with one state that every byte leads back to,
so any sequence of bytes is accepted.  Each merge of ``left`` and ``right`` into
``whole`` then changes it by one gadget: after ``left``, the arc ``right`` is cut, and
wherever ``left`` can be read, ``whole`` can be read too and leads to where ``right``
led.  In the end it accepts exactly the token sequences that BPE gives, one for each text.

A state is known by the token read last.  What a gadget cuts holds for all tokens made
from ``left`` or ``right`` later on.  So the automaton keeps a table of cut arcs, and for
each token the ones it ends and begins with, instead of 50,000 arcs for each state.

Every prefix of a word has one accepted sequence.  So each place in a word has one state, and
one that leads nowhere is never tried twice: the time is in proportion to the word's length.
"""

from __future__ import annotations

import gc
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from tidemark.llm.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
# Contractions, then runs of letters, digits or other characters with the space before them, then white space.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
NEVER = 1 << 62
# Encoded words that a task remembers, and the longest of them.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 64


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in a vocabulary file.

    Bytes that print in Latin-1 stand for themselves, the others for the characters from 256 on.
    """
    prints = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}


class Arcs(dict):
    """The transition table: whether (last token, token) is an arc, worked out when first asked for.

    ``cut`` has the arcs that merges cut and when.  ``begins`` and ``ends`` have, for each token,
    those it begins and ends with, and the merge that took them in.
    """

    def __init__(self):
        self.cut: dict[tuple[int, int], int] = {}
        self.begins: dict[int, tuple] = {}
        self.ends: dict[int, tuple] = {}

    def leads(self, last: int, token: int) -> bool:
        """Whether the state after ``last`` has the arc ``token``."""
        cut, begins = self.cut, self.begins[token]
        for end, ends_until in self.ends[last]:
            for begin, begins_until in begins:
                at = cut.get((end, begin))
                if at is not None and at < ends_until and at <= begins_until:
                    return False
        return True

    def __missing__(self, arc: tuple[int, int]) -> bool:
        self[arc] = self.leads(*arc)
        return self[arc]


class Automaton:
    """Token sequences that BPE gives: ``labels`` are the tokens' bytes by id, ``merges`` (left, right, whole) ids in order."""

    def __init__(self, labels: dict[int, bytes], merges: list[tuple[int, int, int]]):
        self.labels = labels
        self.arcs = arcs = Arcs()
        arcs.begins |= {t: ((t, NEVER),) for t, label in labels.items() if len(label) == 1}
        arcs.ends |= arcs.begins
        for step, (left, right, whole) in enumerate(merges):
            if left not in arcs.ends or right not in arcs.begins or not arcs.leads(left, right):
                continue  # earlier merges never leave these two side by side
            if whole in arcs.begins:
                raise ValueError(f"two merges make {labels[whole]!r}")
            arcs.cut[left, right] = step
            arcs.begins[whole] = ((whole, NEVER), *((t, min(until, step)) for t, until in arcs.begins[left]))
            arcs.ends[whole] = ((whole, NEVER), *((t, min(until, step)) for t, until in arcs.ends[right]))
        self.tokens = {labels[t]: t for t in arcs.begins}
        self.longest = max(map(len, self.tokens), default=0)
        # A tree of the tokens' bytes: (place, byte) to the next place, and the token that ends there or None.
        self.next: dict[int, int] = {}
        self.token_at: list[int | None] = [None]
        for label, token in self.tokens.items():
            place = 0
            for byte in label:
                if (place := self.next.setdefault(place << 8 | byte, len(self.token_at))) == len(self.token_at):
                    self.token_at.append(None)
            self.token_at[place] = token
        # For each token, the longest other one that it starts with.
        self.shorter = {t: self._longest(label[:-1], 0) for label, t in self.tokens.items()}

    def _longest(self, word: bytes, at: int) -> int | None:
        """The longest token that ``word`` goes on with."""
        step, token_at, place, found = self.next.get, self.token_at, 0, None
        for byte in word[at : at + self.longest]:
            place = step(place << 8 | byte)
            if place is None:
                break
            if token_at[place] is not None:
                found = token_at[place]
        return found

    def encode(self, word: bytes) -> list[int]:
        """The arcs of the one path that spells ``word``, found by trying the longest arcs first."""
        if word in self.tokens:
            return [self.tokens[word]]
        arcs, shorter, labels, n = self.arcs, self.shorter, self.labels, len(word)
        path, at, dead = [], 0, set()
        token = self._longest(word, 0)
        while True:
            while token is not None and (dead and at + len(labels[token]) in dead or path and not arcs[path[-1], token]):
                token = shorter[token]
            if token is None:
                dead.add(at)
                token = path.pop()
                at -= len(labels[token])
                token = shorter[token]
            else:
                path.append(token)
                at += len(labels[token])
                if at == n:
                    return path
                token = self._longest(word, at)


class _Encoded(dict):
    """Words with their token ids as 32-bit numbers end to end, encoded when first asked for."""

    def __init__(self, automaton: Automaton):
        self.automaton = automaton

    def __missing__(self, word: str) -> bytes:
        path = array("i", self.automaton.encode(word.encode())).tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = path
        return path

    def __reduce__(self):
        return _Encoded, (self.automaton,)


class Tokenizer:
    """A byte-level BPE vocabulary: splits texts into words and encodes these with an automaton."""

    def __init__(self, vocabulary: str):
        """Compile the text of a ``tokenizers`` JSON file with a byte-level BPE model."""
        spec = json.loads(vocabulary)
        model, splitter, special = spec["model"], spec["pre_tokenizer"] or {}, spec["added_tokens"]
        odd = [k for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges") if model.get(k)]
        odd += [k for token in special for k in ("single_word", "lstrip", "rstrip", "normalized") if token[k]]
        plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter["add_prefix_space"]
        if model["type"] != "BPE" or odd or not plain or spec["normalizer"]:
            raise ValueError(f"not a plain byte-level BPE vocabulary: {odd or splitter or model['type']}")
        byte_of, ids = byte_characters(), model["vocab"]
        labels = {i: bytes(byte_of[c] for c in token) for token, i in ids.items() if all(c in byte_of for c in token)}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.automaton = Automaton(labels, [(ids[a], ids[b], ids[a + b]) for a, b in pairs])
        self.special = {token["content"]: token["id"] for token in special}
        self.labels = labels | {i: content.encode() for content, i in self.special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if special else None
        self.known = _Encoded(self.automaton)
        self.characters: set[str] = set()

    def words(self, text: str) -> list[str]:
        """Split a text without special tokens into words.

        The pattern's Unicode tables are newer than those of the ``tokenizers`` library.  A text with
        characters that only they may know is left to the library's own splitter.
        """
        new = set(text) - self.characters
        if new:
            if any(unicodedata.category(c) == "Cn" for c in new):
                return [text[a:b] for _, (a, b) in pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]
            self.characters |= new
        return WORDS.findall(text)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text.  The strings of special tokens become these tokens."""
        if self.specials is None or not self.specials.search(text):
            return self._encode(text)
        parts = self.specials.split(text)
        return np.concatenate([np.array([self.special[p]], np.int32) if p in self.special else self._encode(p) for p in parts])

    def _encode(self, text: str) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        return np.frombuffer(b"".join(map(self.known.__getitem__, self.words(text))), np.int32)


def text_of(ids: list[int], labels: dict[int, bytes]) -> str:
    """The text of token ids: their ``labels`` end to end.  Unknown ids have none."""
    return b"".join(map(labels.get, ids, repeat(b""))).decode("utf-8", "replace")


def read_tokenizer(path: str | None = None) -> Tokenizer:
    """Compile the vocabulary file ``path``; by default the one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return Tokenizer(file.read())


def encode(docs: DataFrame, tokenizer: Tokenizer, keep: list[str]) -> DataFrame:
    """row struct, ids: the token ids of each document's whole text.

    ``row`` has the columns ``keep`` of ``docs``, whatever their names.  A null or empty
    text has no tokens.  Repeated rows are encoded each.  The vocabulary, which doesn't
    grow with the documents, is sent to every task.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col("text").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = cloudpickle.loads(shared.value)
        gc.freeze()  # spares the collector the vocabulary's many small objects
        for batch in batches:
            found = [own.encode(text.as_py() or "") for text in batch["text"]]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*found, np.zeros(0, np.int32)])))
            yield pa.RecordBatch.from_pydict({"row": batch["row"], "ids": ids})

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``encoded`` (row, ids) with ``text``: the text that the ids stand for.  Null ids stand for an empty one."""
    shared = encoded.sparkSession.sparkContext.broadcast(cloudpickle.dumps(tokenizer.labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = cloudpickle.loads(shared.value)
        for batch in batches:
            texts = [text_of(ids.values.to_numpy().tolist() if ids.is_valid else [], labels) for ids in batch["ids"]]
            yield pa.RecordBatch.from_pydict({"row": batch["row"], "ids": batch["ids"], "text": pa.array(texts, pa.string())})

    return encoded.select("row", "ids").mapInArrow(run, f"row {encoded.schema['row'].dataType.simpleString()}, ids array<int>, text string")


def document_tokens(spark: SparkSession, source: str, vocabulary: str | None = None) -> DataFrame:
    """doc_id, n_tokens, ids_sha256, decoded_sha256: each document's token count, and digests of its ids and of the decoded text.

    ``ids_sha256`` digests the comma-joined ids.
    """
    tokenizer = read_tokenizer(vocabulary)
    found = decode(encode(read_table(spark, source, "documents"), tokenizer, ["doc_id"]), tokenizer)
    return found.select(
        "row.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
