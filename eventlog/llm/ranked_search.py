"""Ranked lexical search with per-term geometric blocking.

A document's score for a query is the sum, over the query's terms, of the term's
weight times its impact in the document; the best ``k`` documents of each query
are found exactly, without scoring most of the others.

**Index.**  Documents are ordered by similarity (each joins the nearest of a few
sampled leaders) and cut into shards.  In a shard, each term's posting list keeps
that order and is cut into blocks, so a block holds documents that resemble each
other.  Its summary is the coordinatewise maximum of their impact vectors.

**Search.**  A block's summary, weighted by a query, bounds the score of every
document in it.  A first pass scores the most promising blocks only; the ``k``-th
best score it finds is a lower limit for the final one.  The second pass skips
every block whose bound is below that limit and scores the documents of the rest.

Terms are numbered from rare to frequent.  A document is looked for in the list of
its rarest term of the query, so summaries only cover terms at least as frequent.
Only terms that some query holds are indexed, and of a summary only the terms that
some query combines with the block's own.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlog.llm.columns import stored
from eventlog.operators.topk import top_k_per_group

TOP = 20
#: Queries answered together; each set of them has an index of its own.
QUERIES = 1000
#: Documents sampled to order the others by.
LEADERS = 32
SHARD_DOCS = 4096
SHARD_POSTINGS = 1 << 20
BLOCK_DOCS = 64
#: Blocks of each shard that the first pass scores for a query.
PROBES = 2

#: Letters, digits and all non-ASCII bytes make terms; A-Z count as a-z.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def term_counts(text: str | None) -> Counter:
    return Counter((text or "").encode().translate(_FOLD).split())


@dataclass
class Queries:
    """Queries over numbered terms: those of query ``i`` and what each adds to
    a document's score for one unit of impact (weight times repeats)."""

    terms: list[np.ndarray]
    weights: list[np.ndarray]
    n_terms: int

    def __post_init__(self) -> None:
        """For each term, the queries that hold it, the terms from it on that
        they combine it with, and the weights of those in each of them."""
        holders: list[list[int]] = [[] for _ in range(self.n_terms)]
        for query, terms in enumerate(self.terms):
            for term in terms:
                holders[term].append(query)
        self.asked = []
        for term, queries in enumerate(holders):
            parts = [np.searchsorted(self.terms[q], term) for q in queries]
            beside = np.unique(np.concatenate([self.terms[q][a:] for q, a in zip(queries, parts)])) if queries else np.empty(0, np.int64)
            weights = np.zeros((len(beside), len(queries)))
            for column, (q, a) in enumerate(zip(queries, parts)):
                weights[np.searchsorted(beside, self.terms[q][a:]), column] = self.weights[q][a:]
            self.asked.append((np.array(queries, np.int64), beside, weights))


VECTORS = "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>"


def _vectors(number: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                counts = term_counts(text.as_py())
                held = sorted((number[t], counts[t]) for t in counts.keys() & number.keys())
                rows.append((counts.total(), [t for t, _ in held], [n for _, n in held]))
            total, terms, counts = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                pa.array(counts, pa.list_(pa.int32()))], names=["doc_id", "n_terms", "terms", "counts"])

    return run


def impact(count, n_terms, n_docs: int, all_terms: int):
    """A term's impact in a document: it grows with its count, less and less,
    and more slowly in documents longer than the average."""
    length = 100 - 25 + 25 * n_terms * n_docs // all_terms
    return 1_000_000_000 * count // (1000 * count + 12 * length)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the non-empty ranges, and where each range begins among them."""
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    return np.repeat(starts - first, sizes) + np.arange(sizes.sum()), first


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    sizes = column.value_lengths().to_numpy()
    return column.flatten().to_numpy().astype(np.int64), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


ORDERED = "leader int, doc_id bigint, terms array<int>, impacts array<int>"


def _order(renumber: np.ndarray, weights: np.ndarray, leaders: np.ndarray, n_docs: int, all_terms: int):
    """Vectors with final term numbers, impacts and the nearest leader."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, bounds = _flat(batch.column("terms"))
            owner = np.repeat(np.arange(len(batch)), np.diff(bounds))
            impacts = impact(_flat(batch.column("counts"))[0], batch.column("n_terms").to_numpy()[owner], n_docs, all_terms)
            terms = renumber[terms]
            order = np.lexsort((terms, owner))
            terms, impacts = terms[order], impacts[order]
            added = weights[terms] * impacts
            alike = [np.add.reduceat(leader[terms] * added, bounds[:-1]) for leader in leaders]
            offsets = pa.array(bounds.astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.argmax(alike, axis=0).astype(np.int32)), batch.column("doc_id"),
                pa.ListArray.from_arrays(offsets, pa.array(terms.astype(np.int32))),
                pa.ListArray.from_arrays(offsets, pa.array(impacts.astype(np.int32))),
            ], names=["leader", "doc_id", "terms", "impacts"])

    return run


SHARDS = ("doc_ids array<bigint>, bounds array<int>, terms array<int>, impacts array<int>, "
          "block_terms array<int>, block_bounds array<int>, block_docs array<int>, summaries array<int>")


def index_shard(doc_ids: np.ndarray, terms: np.ndarray, impacts: np.ndarray, bounds: np.ndarray, queries: Queries) -> dict:
    """The documents of a shard with the blocks of its posting lists.  The
    summary of a block follows the order of the terms asked for beside its own."""
    postings = np.argsort(terms, kind="stable")
    doc_of = np.repeat(np.arange(len(doc_ids)), np.diff(bounds))
    held, first = np.unique(terms[postings], return_index=True)
    block_terms, block_docs, summaries = [], [], []
    highest = np.zeros(queries.n_terms, np.int64)
    for term, low, high in zip(held, first, [*first[1:], len(postings)]):
        for start in range(low, high, BLOCK_DOCS):
            block = postings[start : min(high, start + BLOCK_DOCS)]
            docs = doc_of[block]
            rest = _ranges(block, bounds[docs + 1])[0]
            highest[:] = 0
            np.maximum.at(highest, terms[rest], impacts[rest])
            block_terms.append(term)
            block_docs.append(docs)
            summaries.append(highest[queries.asked[term][1]])
    return {"doc_ids": doc_ids, "bounds": bounds, "terms": terms, "impacts": impacts, "block_terms": block_terms,
            "block_bounds": np.cumsum([0, *map(len, block_docs)]), "block_docs": np.concatenate(block_docs),
            "summaries": np.concatenate(summaries)}


def _index(queries: Queries):
    schema = pa.schema([(c.split()[0], pa.list_(pa.int64() if "bigint" in c else pa.int32())) for c in SHARDS.split(", ")])

    def shard(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        terms, bounds = _flat(table.column("terms").combine_chunks())
        impacts = _flat(table.column("impacts").combine_chunks())[0]
        built = index_shard(table.column("doc_id").to_numpy(), terms, impacts, bounds, queries)
        return pa.RecordBatch.from_arrays([
            pa.ListArray.from_arrays(pa.array([0, len(built[f.name])], pa.int32()), pa.array(built[f.name], f.type.value_type))
            for f in schema], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, docs, postings = [], 0, 0
        for batch in batches:
            parts.append(batch)
            docs, postings = docs + len(batch), postings + len(batch.column("terms").flatten())
            if docs >= SHARD_DOCS or postings >= SHARD_POSTINGS:
                yield shard(parts)
                parts, docs, postings = [], 0, 0
        if docs:
            yield shard(parts)

    return run


def search_shard(shard: dict, queries: Queries, limits: np.ndarray | None, k: int) -> list[tuple[int, int, int]]:
    """``(query, doc_id, score)`` of the best ``k`` documents of the shard for
    each query, of those in blocks that can reach the query's limit; without
    limits, of those in its most promising blocks."""
    bounds, terms, impacts, block_bounds = (shard[c] for c in ("bounds", "terms", "impacts", "block_bounds"))
    asked_by, blocks, best = [], [], []
    held, first, count = np.unique(shard["block_terms"], return_index=True, return_counts=True)
    at = 0
    for term, low, n in zip(held, first, count):
        who, beside, weights = queries.asked[term]
        summary = shard["summaries"][at : at + n * len(beside)].reshape(n, len(beside))
        at += n * len(beside)
        bound = summary @ weights  # whole numbers far below 2**53: exact
        if limits is None:
            block, column = np.nonzero(bound)
        else:
            block, column = np.nonzero(bound >= limits[who])
        asked_by.append(who[column])
        blocks.append(block + low)
        best.append(bound[block, column])
    query, block, best = (np.concatenate(x) for x in (asked_by, blocks, best))
    order = np.lexsort((-best, query))
    query, block = query[order], block[order]
    found, weight = [], np.zeros(queries.n_terms, np.int64)
    for q, low, high in zip(*(lambda u, f, n: (u, f, f + n))(*np.unique(query, return_index=True, return_counts=True))):
        chosen = block[low:high] if limits is not None else block[low : min(high, low + PROBES)]
        docs = np.unique(shard["block_docs"][_ranges(block_bounds[chosen], block_bounds[chosen + 1])[0]])
        weight[queries.terms[q]] = queries.weights[q]
        entries, starts = _ranges(bounds[docs], bounds[docs + 1])
        scores = np.add.reduceat(weight[terms[entries]] * impacts[entries], starts)
        weight[queries.terms[q]] = 0
        ids = shard["doc_ids"][docs]
        top = [i for i in np.lexsort((ids, -scores))[:k] if scores[i] > 0]
        found += [(int(q), int(ids[i]), int(scores[i])) for i in top]
    return found


def _search(queries: Queries, limits: np.ndarray | None, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                shard = {name: batch.column(name)[row].values.to_numpy().astype(np.int64) for name in batch.schema.names}
                found = search_shard(shard, queries, limits, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in (zip(*found) if found else [[]] * 3)], names=["query", "doc_id", "score"])

    return run


def _answer(docs: DataFrame, asked: list[Counter], k: int) -> DataFrame:
    """``(query, rank, doc_id, score)`` for the queries, numbered as in ``asked``."""
    spark = docs.sparkSession
    number = {term: i for i, term in enumerate(sorted(set().union(*asked)))}
    vectors = stored(docs.select("doc_id", "text").mapInArrow(_vectors(number), VECTORS).where("n_terms > 0"), "term-vectors")
    n_docs, all_terms = vectors.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    holding = np.zeros(len(number), np.int64)  # one for each term of the queries
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    rarest = np.argsort(holding, kind="stable")
    renumber = np.argsort(rarest)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding[rarest].tolist()], np.int64)
    terms = [np.sort(renumber[[number[t] for t in counts]]).astype(np.int64) for counts in asked]
    name = {int(renumber[i]): t for t, i in number.items()}
    queries = Queries(terms, [np.array([weights[t] * counts[name[t]] for t in own.tolist()], np.int64)
                              for own, counts in zip(terms, asked)], len(number))

    having = vectors.where(F.size("terms") > 0)
    leaders = np.zeros((LEADERS, len(number)))
    for row, leader in zip(leaders, having.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEADERS).collect()):
        own = renumber[leader["terms"]]
        row[own] = weights[own] * impact(np.array(leader["counts"], np.int64), leader["n_terms"], n_docs, all_terms)
        row /= np.linalg.norm(row) or 1
    near = having.mapInArrow(_order(renumber, weights, leaders, n_docs, all_terms), ORDERED)
    shards = stored(near.repartitionByRange("leader", "doc_id").sortWithinPartitions("leader", "doc_id").mapInArrow(
        _index(queries), SHARDS), "search-index")

    best = lambda limits: top_k_per_group(
        shards.mapInArrow(_search(queries, limits, k), "query bigint, doc_id bigint, score bigint"),
        ["query"], [F.col("score").desc(), F.col("doc_id")], k)
    limits = np.ones(len(asked))
    for query, score in best(None).where(F.col("rank") == k).select("query", "score").collect():
        limits[query] = score
    return best(limits)


def search_documents(docs: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """The best ``k`` documents for each query: ``item_id``, ``rank`` (from 1),
    ``doc_id`` and ``score``, equal scores by ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``;
    other columns are ignored.  A query's repeated terms count as often as they
    stand there.  Documents that share no term of positive weight with a query
    are not ranked for it, so null and empty texts have no rows on either side.
    Repeated rows are ranked one by one.  Documents without a ``doc_id`` are left out.
    """
    docs = docs.where("doc_id IS NOT NULL").withColumn("doc_id", F.col("doc_id").cast("bigint"))
    spark, item_type = docs.sparkSession, items.schema["item_id"].dataType.simpleString()
    rows = ((r["item_id"], term_counts(r["text"])) for r in items.select("item_id", "text").toLocalIterator())
    rows = (r for r in rows if r[1])
    answers = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id bigint, score bigint")
    while batch := list(islice(rows, QUERIES)):
        ids = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(batch)], f"query bigint, item_id {item_type}")
        found = _answer(docs, [counts for _, counts in batch], k).join(F.broadcast(ids), "query")
        answers = answers.unionByName(found.select("item_id", "rank", "doc_id", "score"))
    return answers
