"""Ranked search against a plain calculation over small made-up documents."""

from __future__ import annotations

import collections
import math
import re

import numpy as np

from eventlog.llm import ranked_search

SCHEMA = "doc_id bigint, text string, score string, rank int"


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return collections.Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))


def expected(docs, items, k):
    held = [(doc_id, terms(text)) for doc_id, text in docs if doc_id is not None and terms(text)]
    n_docs, total = len(held), sum(c.total() for _, c in held)
    having = collections.Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc_id, counts in held:
            m = 75 + 25 * counts.total() * n_docs // total
            scores.append((-sum(
                repeats * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
                for t, repeats in terms(text).items() if counts[t]), doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1) if score < 0]
    return sorted(out, key=repr)


def test_search_equals_plain_calculation(spark, monkeypatch):
    rng = np.random.default_rng(2)
    words = np.array([f"w{i}" for i in range(300)] + ["É", "the"])
    some = lambda n: " ".join(words[np.minimum(rng.zipf(1.3, size=n), len(words)) - 1])
    docs = [(i, some(int(rng.integers(1, 60)))) for i in range(700)] + [(900, None), (901, ""), (902, "..."), (None, "w1 w2"), (903, some(50_000))]
    docs += [docs[3], docs[3], (904, docs[5][1]), (905, docs[5][1])]
    items = [(i, some(12)) for i in range(25)] + [(90, None), (91, "!"), (92, "unseen"), (93, "W1 w1 w1, É"), (93, "W1 w1 w1, É"), (None, "w2 w7")]
    table = spark.createDataFrame([(*d, "theirs", 7) for d in docs], SCHEMA)
    queries = spark.createDataFrame([(*i, 1) for i in items], "item_id bigint, text string, query int")
    monkeypatch.setattr(ranked_search, "QUERIES", 20)
    got = ranked_search.search_documents(table, queries, 7).collect()
    assert sorted(map(tuple, got), key=repr) == expected(docs, items, 7)
    assert ranked_search.search_documents(table.limit(0), queries, 7).count() == 0
    assert ranked_search.search_documents(table, queries.limit(0), 7).count() == 0


def test_blocks_that_cannot_reach_the_limit_are_skipped(monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", 8)
    # Terms 0 and 1 stand together in the first eight documents only.
    terms = np.array([0, 1] * 8 + [1] * 40)
    bounds = np.array([*range(0, 17, 2), *range(17, 57)])
    queries = ranked_search.Queries([np.array([0, 1])], [np.array([5, 1])], 2)
    shard = {k: np.array(v) for k, v in ranked_search.index_shard(np.arange(48), terms, np.full(56, 10), bounds, queries).items()}
    scored = []
    unique = np.unique
    monkeypatch.setattr(np, "unique", lambda x, **kw: (scored.append(len(x)), unique(x, **kw))[1])
    assert ranked_search.search_shard(shard, queries, np.array([60.0]), 3) == [(0, 0, 60), (0, 1, 60), (0, 2, 60)]
    assert scored[-1] == 8  # the documents of one block of seven
