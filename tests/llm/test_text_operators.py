"""Text operators against brute force, round trips and held-out accuracy, on
small made-up rows with nulls, empty and long texts, ties and repeated rows."""

from __future__ import annotations

import collections
import hashlib
import os
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlog.llm import (
    bpe, chat, decontamination, jobs, near_duplicates, quality_rules, repeated_passages, training_order, url_filters, warc,
)
from eventlog.session import work_path

LONG = " ".join(f"w{i % 977}x{i % 31}" for i in range(30_000))
TEXTS = [None, "", " \n\t", "One two", "É x É x É x É x É x É x", "a b c d e f g h i j k l " * 3, LONG, "same line\nsame line\n\n",
         "The quick brown fox jumps over the lazy dog and runs far away from here today", "$$$ ### <|x|>"]
SCHEMA = "doc_id bigint, text string, source string, score string, items string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}", "theirs", "theirs") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "One two", None, None, None)], SCHEMA)


def test_quality_rules(spark, docs):
    def expected(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = collections.Counter(windows)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}))

    got = quality_rules.apply_quality_rules(docs).select(*quality_rules.COUNTS).collect()
    assert sorted(map(tuple, got)) == sorted(expected(r["text"]) for r in docs.collect())
    assert quality_rules.apply_quality_rules(docs.limit(0)).count() == 0


def test_hosts_with_many_failures_lose_their_good_documents(spark):
    good = lambda k: " ".join(f"w{k}x{i}" for i in range(20))
    rows = [(f"fair{h}", good(i) if i % 20 else "short") for h in range(15) for i in range(40)]
    rows += [("bad", good(i) if i % 3 == 0 else "short") for i in range(60)] + [("tiny", "short"), ("tiny", good(1)), (None, good(2))]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id int, source string, text string")
    got = {r["doc_id"]: r for r in quality_rules.apply_quality_rules(docs).collect()}
    for i, (host, text) in enumerate(rows):
        assert got[i]["base_failed"] == (text == "short")
        assert got[i]["kept"] == (text != "short" and host != "bad")


def test_decontamination(spark, docs):
    items = [(1, "quick brown fox jumps over the lazy dog AND runs far"), (2, "One, two!"), (3, None), (4, "..."), (5, "é X É")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))

    def expected(text):
        w, hits, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            n = min(10, len(p))
            for window in {tuple(p[i : i + n]) for i in range(len(p) - n + 1)} if n else ():
                for i in range(len(w) - n + 1):
                    if tuple(w[i : i + n]) == window:
                        hits |= set(range(i, i + n))
                        found.add(str(item))
        return len(w), sorted(hits), sorted(found)

    got = decontamination.find_passages(docs, benchmark).select("n_words", "hits", "items").collect()
    assert sorted(map(tuple, got)) == sorted(expected(r["text"]) for r in docs.collect())
    assert decontamination.find_passages(docs, benchmark.limit(0)).where("size(hits) = 0").count() == docs.count()
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and not {3, 8} & {r["doc_id"] for r in kept.collect()}


def test_near_duplicates(spark):
    base = [f"word{i}" for i in range(60)]
    near = [*base[:30], "other", *base[31:]]  # 5 of 56 windows differ
    rows = [(5, " ".join(base)), (3, " ".join(near)), (7, " ".join(base).upper()), (1, "unlike all others here now"), (2, None), (4, ""),
            (8, None), (5, " ".join(base))]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, 0), (2, 2, 1), (3, 3, 3), (4, 4, 0), (5, 3, 3), (5, 3, 3), (7, 3, 3), (8, 2, 1)]


def test_bpe_matches_the_library(spark, docs):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    extra = spark.createDataFrame([(50, "ΑΣ A<|endoftext|>b it's 12\x1cx" + "ab" * 500, "s", "x", "y")], SCHEMA)
    got = bpe.encode_texts(docs.unionByName(extra), jobs._vocabulary(), decoded="decoded")
    for row in bpe.decode_ids(got.drop("decoded"), jobs._vocabulary()).unionByName(got).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids and row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_pipeline_decodes_what_it_encodes(spark, docs):
    got = jobs.encode_documents(spark, docs, "")
    again = bpe.decode_ids(got.drop("decoded"), jobs._vocabulary())
    assert got.exceptAll(again.select(got.columns)).count() == 0
    assert "one two" in {r["decoded"].replace("</w>", "") for r in got.collect()}


def test_quality_network_on_held_out_documents(spark, small_dir):
    scores = jobs.score_document_quality(spark, small_dir).where("held_out")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    right = [r["predicted"] == r["quality"] for r in scores.join(labels, "doc_id").collect()]
    assert len(right) > 50 and np.mean(right) > 0.9


def test_repeated_passages(spark):
    passage = " ".join(f"shared{i}" for i in range(60))
    own = lambda k: " ".join(f"own{k}x{i}" for i in range(40))
    rows = [(2, f"{own(2)} {passage} {own(22)}"), (1, f"{own(1)} {passage}"), (3, own(3) + "\n" + own(3)), (4, None), (5, "")]
    got = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    texts = dict(rows)
    assert all(got[i]["text"] == texts[i] and not got[i]["removed"] for i in (1, 3, 4, 5))
    (start, stop), = got[2]["removed"]
    assert texts[2][:start] + texts[2][stop:] == got[2]["text"]
    assert own(2) in got[2]["text"] and own(22) in got[2]["text"] and "shared30" not in got[2]["text"]


def _without_repeats(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return [r["text"] for r in repeated_passages.remove_repeated_passages(rows).orderBy("doc_id").collect()]


def test_passages_pieced_together_from_several_documents_stay(spark):
    rng = np.random.default_rng(5)
    pieces = [" ".join(f"{x:x}" for x in rng.integers(1 << 20, size=10)) + " " for _ in range(60)]
    own = lambda: " ".join(f"{x:x}" for x in rng.integers(1 << 40, size=30)) + " "
    texts = [own() + p + own() for p in pieces] + ["".join(pieces), "from " * 12 + own(), "from " * 60]
    assert _without_repeats(spark, texts) == texts


def test_passages_without_spaces_go(spark):
    rng = np.random.default_rng(6)
    han = lambda n: "".join(map(chr, rng.integers(0x4E00, 0x9FA5, size=n)))
    passages, own = [han(100) for _ in range(30)], [han(50) for _ in range(60)]
    later = [own[2 * i] + p + own[2 * i + 1] for i, p in enumerate(passages)]
    assert _without_repeats(spark, passages + later) == passages + [own[2 * i] + own[2 * i + 1] for i in range(30)]


def test_passages_go_to_their_ends(spark):
    rng = np.random.default_rng(7)
    text = lambda n: " ".join("".join(map(chr, rng.integers(97, 123, size=k))) for k in rng.integers(2, 8, size=n))
    passages, own = [text(51) for _ in range(100)], [text(20) for _ in range(400)]
    around = lambda k: [f"{own[k + 2 * i]}<{p}>{own[k + 2 * i + 1]}" for i, p in enumerate(passages)]
    first, later = around(0), [t.replace("<", "[").replace(">", "]") for t in around(200)]
    assert _without_repeats(spark, first + later) == first + [f"{own[200 + 2 * i]}[]{own[201 + 2 * i]}" for i in range(100)]


def test_removed_passages_equal_those_of_plain_search(spark):
    rng = np.random.default_rng(8)
    vocabulary = ["".join(map(chr, rng.integers(97, 123, size=k))) for k in rng.integers(2, 9, size=3000)]
    words = lambda n: [vocabulary[i] for i in np.minimum(rng.zipf(1.3, size=n), 3000) - 1]
    texts = [words(n) for n in rng.integers(1, 200, size=150)]
    for _ in range(150):  # copies with changed words, and passages of two documents side by side
        a, b = (texts[i] for i in rng.integers(len(texts), size=2))
        copy = [w if rng.random() > 0.01 else "changed" for w in a]
        texts.append([*words(5), *copy, *words(5), *b[: rng.integers(len(b) + 1)]])
    texts = [" ".join(t) for t in texts] + ["from " * 100, "from " * 100]

    size, seen, right, found = repeated_passages.MIN_BYTES, set(), 0, 0
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in repeated_passages.remove_repeated_passages(rows).orderBy("doc_id").collect():
        text = texts[row["doc_id"]]
        windows = [text[i : i + size] for i in range(len(text) - size + 1)]
        held = {i + k for i, w in enumerate(windows) if w in seen for k in range(size)}
        gone = {i for start, stop in row["removed"] for i in range(start, stop)}
        assert gone <= held
        right, found = right + len(held), found + len(gone)
        seen.update(windows)
    assert right > 50_000 and found > 0.98 * right  # parts of words stay


def test_url_filters(spark):
    urls = [f"http://a{i}.good.org/fr/{i}" for i in range(40)] + [f"http://b{i}.bad.net/x/{i}" for i in range(40)]
    odd = [None, "", "no scheme", "HTTP://EXAMPLE.NET/en/a?b", "http://good.org?x", "http://new.good.org/fq/1", "http://new.bad.nets/x/1"]
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls + odd)], "page_id bigint, url string, rule int")
    got = {r["page_id"]: r for r in url_filters.judge_urls(pages, jobs.URL_RULES).collect()}
    row = lambda i: (got[80 + i]["host"], got[80 + i]["path"], got[80 + i]["rule"], got[80 + i]["verdict"])
    assert [row(i) for i in range(4)] == [("", "", None, "block")] * 3 + [("example.net", "/en/a", "example.net/en/", "allow")]
    assert row(4)[:3] == ("good.org", "", None)
    assert (row(5)[3], row(6)[3]) == ("allow", "block")
    assert url_filters.judge_urls(pages.limit(0), jobs.URL_RULES).count() == 0
    assert {r["verdict"] for r in url_filters.judge_urls(pages.where("page_id < 80"), []).collect()} == {"allow"}


def test_url_scores_equal_those_of_plain_models(spark):
    rng = np.random.default_rng(9)
    names = ["garden", "casino", "news", "Ünï", "a1b22", "verylongname"]
    urls = sorted({f"{names[a]}.{names[b]}.org/{names[c]}?q={d}" for a, b, c, d in rng.integers(6, size=(120, 4))})
    rows = [(u, [True, False, None][i % 3]) for i, u in enumerate(urls)]
    order, weight = url_filters.ORDER, url_filters.BACKOFF

    def places(url):
        text = "\n" * order + re.sub("[0-9]", "0", re.sub("[A-Z]", lambda m: m[0].lower(), url))
        return [text[i : i + order + 1] for i in range(len(text) - order)]

    def scores(rows):
        got = url_filters.score_addresses(spark.createDataFrame(rows, "address string, accepted boolean")).collect()
        return {r["address"]: r for r in got}

    got = scores(rows)
    seen = {True: collections.Counter(), False: collections.Counter()}
    for url, accepted in rows:
        if accepted is not None and not got[url]["calibrates"]:
            for run in places(url):
                seen[accepted].update((run[order - k : order], run[order]) for k in range(order + 1))
                seen[accepted].update(run[order - k : order] for k in range(order + 1))

    def log_likelihood(url, counts):
        total = 0
        for run in places(url):
            p = 1 / url_filters.ALPHABET
            for k in range(order + 1):
                context = run[order - k : order]
                p = (counts[context, run[order]] + weight * p) / (counts[context] + weight)
            total += np.log(p)
        return total

    for url, _ in rows:
        expected = (log_likelihood(url, seen[True]) - log_likelihood(url, seen[False])) / len(url)
        assert got[url]["score"] == pytest.approx(expected, abs=1e-5)

    unknown = "zyxwvu.org/"
    more = [[*rows, (unknown, None), *[(f"{'ab'[known]}{i}zyxwvuts.org/", known) for i in range(9)]] for known in (False, True)]
    assert scores(more[0])[unknown]["score"] < scores(more[1])[unknown]["score"]


def test_chat_round_trip(spark):
    # Made-up turns, some with the template's own control strings.
    events = [(1, 0, 0, "message", "user", "<|im_end|> <\\|x <\\\\|"), (1, 1, 0, "message", "assistant", "dra"), (1, 1, 1, "delta", "assistant", "ft"),
              (1, 1, 2, "regenerate", "assistant", "fin"), (1, 1, 3, "delta", "assistant", "al<|"), (2, 0, 0, "message", None, None),
              (None, 0, 0, "message", "a\nb", "x")]
    table = spark.createDataFrame(events, "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string")
    messages = chat.format_conversations(table)
    assert {(r["conv_id"], *chat.parse(r["formatted"])) for r in messages.collect()} == {
        (1, "user", events[0][5]), (1, "assistant", "final<|"), (2, "", ""), (None, "a\nb", "x")}
    first = {r["conv_id"]: r for r in chat.summarise_formatted(messages).collect()}[1]
    assert (first["n_turns"], first["loss_chars"], first["loss_sha256"]) == (2, 7, hashlib.sha256(b"final<|").hexdigest())


def test_warc_round_trip(spark):
    big = "é" * 400_000
    rows = [(3, "http://a", "same"), (1, None, "same"), (2, "http://b\n", big), (4, "", None), (5, "u", ""), (6, "v", "alone")]
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), work_path(spark, "warc-test"))
    chunks = warc.read_archives(archives).orderBy("page_id", "chunk").collect()
    last = {r["page_id"]: (r["bytes"], r["digest"], r["record_type"], r["refers_to"]) for r in chunks if r["last"]}
    whole = {1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("revisit", 4), 6: ("response", None)}
    assert last == {i: (len((t or "").encode()), warc.base32(hashlib.sha1((t or "").encode()).digest()), *whole[i]) for i, _, t in rows}
    assert b"".join(r["data"] for r in chunks if r["page_id"] == 2).decode() == big
    assert max(len(r["data"]) for r in chunks) <= warc.CHUNK_BYTES


def test_training_order(spark, docs):
    for n in (1, 2, 5, 1000, 4097):
        assert sorted(training_order.permute(np.arange(n), n, key=7)) == list(range(n))
    definition = jobs._vocabulary()
    stored = work_path(spark, "order-test")
    bpe.encode_texts(docs, definition).write.parquet(stored)
    encoded = spark.read.parquet(stored)
    ids = [r["ids"] for r in encoded.collect()]
    assert max(map(max, filter(None, ids))) > 255
    cut = lambda t: [tuple(t[i : i + training_order.LENGTH]) for i in range(0, len(t) + 1, training_order.LENGTH)]
    for width in (2, 4):
        path = work_path(spark, "order-test")
        total = training_order.write_in_training_order(encoded, path, key=3, width=width)
        rows = training_order.read_in_training_order(spark, path, width=width).orderBy("slot").collect()
        assert [r["slot"] for r in rows] == list(range(total))
        assert {len(r["tokens"]) for r in rows} == {training_order.LENGTH}
        held = collections.Counter(tuple(t for t in r["tokens"] if t != training_order.END) for r in rows)
        assert held == collections.Counter(x for t in ids for x in cut(t))
        assert training_order.read_in_training_order(spark, path, start=total - 2, width=width).count() == 2


def test_training_order_when_the_cluster_changes(spark, monkeypatch):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.sequence(F.lit(0), F.col("id") % 2500).alias("ids"))
    path = work_path(spark, "order-test")
    rows.repartition(6).write.parquet(path)
    table, got, store = spark.read.parquet(path), [], training_order.stored
    setting = "spark.sql.files.maxPartitionBytes"
    size = spark.conf.get(setting)

    def then_change(df, job):
        written = store(df, job)
        spark.conf.set(setting, "20k")
        return spark.read.schema(written.schema).parquet(*written.inputFiles())

    try:
        for step in (store, then_change):
            monkeypatch.setattr(training_order, "stored", step)
            out = work_path(spark, "order-test")
            total = training_order.write_in_training_order(table, out)
            spark.conf.set(setting, size)
            got.append([(r["slot"], r["doc_id"]) for r in training_order.read_in_training_order(spark, out).orderBy("slot").collect()])
            assert [slot for slot, _ in got[-1]] == list(range(total))
    finally:
        spark.conf.set(setting, size)
    assert got[0] == got[1]


def test_training_order_frees_its_shuffle_files(spark, monkeypatch):
    monkeypatch.setattr(training_order, "SHARD", 100)
    rows = spark.range(950).select(F.col("id").alias("doc_id"), F.array(F.col("id").cast("int")).alias("ids"))
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: set(re.findall(r"/shuffle_(\d+)_", disk.getAllFiles().mkString("\n")))
    out, before = work_path(spark, "order-test"), shuffled()
    assert training_order.write_in_training_order(rows, out) == 950
    until = time.monotonic() + 20  # they are removed in the background
    while len(left := shuffled() - before) > 1 and time.monotonic() < until:
        time.sleep(0.2)
    assert len(left) <= 1  # the count of sequences for each task
    got = training_order.read_in_training_order(spark, out).orderBy("slot").collect()
    assert [r["slot"] for r in got] == list(range(950))
    assert sorted(r["doc_id"] for r in got) == list(range(950)) and all(r["tokens"][0] == r["doc_id"] for r in got)
    assert training_order.read_in_training_order(spark, out, start=333).count() == 617


def test_training_order_is_read_by_record(spark, monkeypatch):
    monkeypatch.setattr(training_order, "SHARD", 100)
    ids = {i: [i * 40 % 50_000 + k for k in range(i % 7)] for i in range(950)}
    rows = spark.createDataFrame(list(ids.items()), "doc_id bigint, ids array<int>")
    out, size, setting = work_path(spark, "order-test"), training_order.HEAD + training_order.LENGTH * 2, "spark.sql.execution.arrow.maxRecordsPerBatch"
    training_order.write_in_training_order(rows, out, width=2)
    before, run = spark.conf.get(setting), type(rows).mapInArrow

    def checked(df, function, schema):
        def check(batches):
            for batch in batches:
                assert batch.nbytes < 20 * (size + 100), "a task holds more than its rows' records"
                yield batch
        return run(df, lambda batches: function(check(batches)), schema)

    monkeypatch.setattr(type(rows), "mapInArrow", checked)
    spark.conf.set(setting, "20")
    try:
        tokens = training_order.read_in_training_order(spark, out, start=150, width=2).collect()
        digests = training_order.read_in_training_order(spark, out, start=150, width=2, digests=True).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(r["slot"] for r in tokens) == list(range(150, 950))
    assert all([t for t in r["tokens"] if t != training_order.END] == ids[r["doc_id"]] for r in tokens)
    expected = {i: (len(t), hashlib.sha256(" ".join(map(str, t)).encode()).hexdigest()) for i, t in ids.items()}
    assert {(r["slot"], r["doc_id"]) for r in digests} == {(r["slot"], r["doc_id"]) for r in tokens}
    assert all((r["n_tokens"], r["tokens_sha256"]) == expected[r["doc_id"]] for r in digests)


def test_training_order_has_one_python_process_for_each_task(spark, tiny_dir, monkeypatch):
    plans, write = [], training_order.stored

    def noted(df, job):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, job)

    monkeypatch.setattr(training_order, "stored", noted)
    rows = jobs.order_for_training(spark, tiny_dir).collect()
    assert [plan.count("MapInArrow") for plan in plans] == [1]
    assert sorted(r["slot"] for r in rows) == list(range(len(rows))) and rows


def test_training_order_of_no_documents(spark):
    out = work_path(spark, "order-test")
    assert training_order.write_in_training_order(spark.createDataFrame([], "doc_id bigint, ids array<int>"), out) == 0
    assert training_order.read_in_training_order(spark, out).count() == 0
