"""Repeated passages against counting every window of every text."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from tidemark.llm import repeated_text
from tidemark.llm.repeated_text import without_repeats


def counted(docs, n):
    texts = [(t or "").encode() for _, t in docs]
    windows = Counter(t[i : i + n] for t in texts for i in range(len(t) - n + 1))
    rows = []
    for (doc_id, _), t in zip(docs, texts, strict=True):
        gone = bytearray(len(t))
        for i in range(len(t) - n + 1):
            if windows[t[i : i + n]] > 1:
                gone[i : i + n] = b"\1" * n
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        rows.append((doc_id, len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    return sorted(rows, key=repr)


@pytest.mark.parametrize(("seed", "n"), [(1, 60), (2, 60), (3, 400)])
def test_kept_bytes_equal_a_count_of_all_windows(spark, seed, n):
    r = random.Random(seed)
    text = lambda size: "".join(r.choice("ab \0é漢") for _ in range(size))
    passages = [text(r.choice([n // 2, n - 1, n, n + 5, 3 * n])) for _ in range(12)]
    docs = [(0, None), (1, ""), (2, "a" * (n + 1)), (3, "ab" * n), (4, "x" * n), (5, "y" * n), (5, "y" * n)]
    for i in range(6, 70):
        parts = [text(r.randrange(2 * n)) if r.random() < 0.5 else r.choice(passages) for _ in range(r.randrange(5))]
        whole = "".join(parts)
        cut = r.randrange(len(whole) // 3 + 1)
        docs.append((i, whole[cut:]))
    docs += [(100 + i, t) for i, t in docs[10:14]] + [(None, passages[-1] + "end")]
    found = without_repeats(spark.createDataFrame(docs, "doc_id long, text string"), n)
    rows = sorted([(x["doc_id"], x["n_bytes"], x["n_removed"], x["n_spans"], bytes(x["kept"])) for x in found.collect()], key=repr)
    assert rows == counted(docs, n)
    assert 10 < sum(x[2] > 0 for x in rows) < len(rows) - 5


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string, copy string, kept int")).count() == 0


def test_equal_surroundings_are_compared_once(monkeypatch):
    n, sizes = 60, []
    compare = repeated_text.occurrences

    def counted(suffix, before, shortest):
        sizes.append(len(suffix))
        return compare(suffix, before, shortest)

    monkeypatch.setattr(repeated_text, "occurrences", counted)
    rows = 20_000
    columns = {"doc_id": range(rows), "copy": [1] * rows, "place": pa.array([50] * rows, pa.int32())}
    columns |= {"suffix": [b"s" * n] * rows, "before": [b"b" * (n - repeated_text.ANCHOR)] * rows}
    batches = pa.Table.from_pydict(columns).to_batches(max_chunksize=5_000)
    found = [r for b in repeated_text._repeats(n)(iter(batches)) for r in b.to_pylist()]
    assert {(r["doc_id"], r["start"], r["end"]) for r in found} == {(i, 22, 110) for i in range(rows)}
    assert sum(sizes) == len(batches)
