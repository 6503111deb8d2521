"""Sketched near-duplicate groups against all pairs of small made-up documents."""

from __future__ import annotations

import itertools
import re

import numpy as np

from eventlog.llm import fast_sketches

SCHEMA = "doc_id bigint, text string, label string, bucket int, id string"


def runs(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def expected(docs):
    sets = {doc_id: runs(text) for doc_id, text in docs}
    first = {doc_id: doc_id for doc_id in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]) and first[a] != first[b]:
            low, high = sorted((first[a], first[b]))
            first = {k: low if v == high else v for k, v in first.items()}
    return {(k, len(sets[k]), first[k], first[k] == k) for k in sets}


def near_copies(rng, n, changes):
    base = [f"b{x}" for x in rng.integers(1 << 30, size=120)]
    for _ in range(n):
        copy = list(base)
        for place in rng.integers(120, size=changes):
            copy[place] = f"c{rng.integers(1 << 30)}"
        yield " ".join(copy)


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(fast_sketches, "BLOCK_TEXTS", 16)
    rng = np.random.default_rng(3)
    texts = [*near_copies(rng, 60, 2), *near_copies(rng, 60, 4), *near_copies(rng, 40, 7)]
    # A chain: each differs from the next by a few words, its ends by many.
    chain = [f"k{x}" for x in rng.integers(1 << 30, size=100)]
    for i in range(0, 60, 2):
        chain[i : i + 2] = ["new", f"n{i}"]
        texts.append(" ".join(chain))
    texts += [None, "", " \n", None, "one", "ONE", "one\ttwo", "É É É É É", "É É É É", "a b c d", "a b c d e", texts[0], texts[0].upper(),
              " ".join(f"w{i}" for i in range(50_000))]
    order = rng.permutation(len(texts))
    docs = [(int(i), texts[i]) for i in order]
    table = spark.createDataFrame([(*d, "theirs", 1, "theirs") for d in docs], SCHEMA)
    got = fast_sketches.sketch_duplicate_groups(table).collect()
    assert len(got) == len(docs) and {tuple(r) for r in got} == expected(docs)


def test_odd_rows(spark):
    rows = [(1, "x y z", "", 0, ""), (1, "x y z", "", 0, ""), (None, "x y z", "", 0, ""), (None, None, None, None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, fast_sketches.sketch_duplicate_groups(table).collect()), key=repr)
    assert got == [(1, 1, 1, True), (1, 1, 1, True), (None, 0, None, True), (None, 1, None, True)]
    assert fast_sketches.sketch_duplicate_groups(table.limit(0)).count() == 0


def test_sketches_agree_as_often_as_sets_do():
    rng = np.random.default_rng(4)
    for size, shared in ((2, 1), (10, 8), (400, 320), (3000, 1500)):
        agreed = []
        for _ in range(40):
            pool = rng.integers(1 << 63, size=2 * size - shared, dtype=np.uint64)
            values = np.concatenate([pool[:size], pool[-size:]])
            sketch = fast_sketches.sketch_sets(values, np.repeat([0, 1], size), 2, 120)
            assert (sketch != 2**64 - 1).all()
            agreed.append((sketch[0] == sketch[1]).mean())
        assert abs(np.mean(agreed) - shared / (2 * size - shared)) < 0.03
