"""The source audit against a plain calculation over small made-up documents."""

from __future__ import annotations

import collections
import re

import numpy as np
import pytest

from eventlog.llm import source_divergence

SCHEMA = "doc_id bigint, lang string, source string, text string, term string, n int, value string"
LONG_TERM = "ä" * 3000


def documents():
    rng = np.random.default_rng(1)
    words = ["the", "then", "there", "therefore", "thereforeX", "É", "Éa", "z" * 40, "z" * 41, LONG_TERM, LONG_TERM + "b", "rare1", "a"]
    rows = [(i, "en", f"s{i % 4}", " ".join(rng.choice(words, size=int(rng.integers(1, 30))))) for i in range(60)]
    rows += [(100, "en", "empty", ""), (101, "en", "none", None), (102, None, None, "The the"), (103, "de", "x", "ein"), (104, "de", "y", "1 2")]
    rows += [(105, "en", "s1", " ".join(f"w{'abcdefghij'[i % 10]}{'klmnopq'[i % 7]}" for i in range(50_000)))]
    return [(*r, "theirs", 1, "theirs") for r in [*rows, rows[0], rows[0]]]


def expected(rows, min_docs, top):
    counts, docs = collections.defaultdict(collections.Counter), collections.Counter()
    for _, lang, source, text, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        docs.update({(lang or "", t) for t in terms})
    out = set()
    for lang in {lang for lang, _ in counts}:
        kept = [t for (of, t), n in docs.items() if of == lang and n >= min_docs]
        own = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        whole, p = shares(sum(own.values(), collections.Counter())), {s: shares(c) for s, c in own.items()}
        for s in own:
            pairs = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in own if o != s)
            terms = sorted((whole[t] - p[s][t], t.encode()) for t in kept if own[s][t] and p[s][t] > whole[t])[:top]
            for part, found in (("pair", pairs), ("term", terms)):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("min_docs,top", [(3, 4), (1, 50), (1000, 5)])
def test_audit_equals_plain_calculation(spark, min_docs, top, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", 4)
    monkeypatch.setattr(source_divergence, "BLOCK_SOURCES", 2)
    rows = documents()
    got = source_divergence.audit_sources(spark.createDataFrame(rows, SCHEMA), min_docs, top).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == expected(rows, min_docs, top)


def test_audit_of_no_documents(spark):
    assert source_divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
