"""Corpus operators on small made-up tables with nulls, empty texts, ties, repeated rows and extra columns."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from airpanel.llm import (exact_duplicates, mixture, near_duplicates, neighbours, packing, personal_data, quality, tagger,
                          token_counts, tokenizer, toxicity, url_lists)

# The clashing column names are those that the operators use inside.
SCHEMA = "doc_id long, text string, source string, id string, t int, size int, row int, own_sha256 int, mix int, doc int"
BPE = "byte_bpe_50k.json"


def table(spark, texts, sources=None):
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame([(i, t, s, "x", 1, 2, 3, 4, 5, 6) for i, (t, s) in enumerate(zip(texts, sources))], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randint(20, 200))) for _ in range(40)]
    near = [" ".join(w if rng.random() > 0.01 else "other" for w in t.split(" ")) for t in base[:20]]
    shout = [base[0].upper(), base[1].replace(" ", "\n")]
    return [*base, *near, *shout, base[5], base[5], None, "", "   ", "one two", "One  two", "long " * 30000]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = []
    for w in map(words_of, texts):
        sets.append({tuple(w[i:i + 4]) for i in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} if w else set())
    name = list(range(len(texts)))
    for _ in texts:
        for i, x in enumerate(sets):
            for j, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    name[i] = name[j] = min(name[i], name[j])
    got = near_duplicates.near_duplicates(table(spark, texts), n=4, percent=85).collect()
    assert {tuple(r) for r in got} == {(i, len(s), name[i]) for i, s in enumerate(sets)}


def test_exact_duplicates(spark, texts):
    plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    got = {r.doc_id: r for r in exact_duplicates.exact_duplicates(table(spark, texts)).collect()}
    for i, p in enumerate(plain):
        same = [j for j, q in enumerate(plain) if q == p]
        keep = min(same, key=lambda j: (-len(texts[j] or ""), j))
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, len(same), keep == i)
        assert got[i].text_sha256 == hashlib.sha256(p.encode()).hexdigest()
    # Nearly all texts are longer than such a block, so they are hashed in parts by several tasks.
    in_blocks = exact_duplicates.exact_duplicates(table(spark, texts), block=100)
    assert {r.doc_id: r for r in in_blocks.collect()} == got
    kept = exact_duplicates.without_copies(table(spark, texts))
    assert kept.count() == len(set(plain)) and kept.columns == table(spark, texts).columns


def test_blocks_give_the_fingerprint_of_the_whole_text(spark, texts):
    source = table(spark, texts).selectExpr("doc_id as doc", "text")
    got = {r.id: r.print for r in exact_duplicates._fingerprints(source, 100).collect()}
    assert got == {i: exact_duplicates.fingerprint(exact_duplicates.normalised(t)) for i, t in enumerate(texts)}


def test_fingerprints_compose():
    data = random.Random(2).randbytes(200_000)
    left, right = data[:60_000], data[60_000:120_000]
    joined = exact_duplicates.combine(exact_duplicates.chunk_hash(left), exact_duplicates.chunk_hash(right), len(right))
    assert joined[0] << 31 | joined[1] == exact_duplicates.fingerprint(data[:120_000])


def test_token_counts_equal_the_library(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], BPE)
    library, odd = Tokenizer.from_file(path), ["a  b \n\n c<|endoftext|> d", "émigré 数字   x y 's 123abc", "x" * 5000]
    got = token_counts.token_counts(table(spark, texts + odd), path).collect()
    want = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts + odd]
    assert {(r.doc_id, r.n_tokens) for r in got} == set(enumerate(want))
    enc = tokenizer.load(path)
    whole = " ".join(t or "" for t in texts)
    assert np.array_equal(np.concatenate([enc.ids(p) for p in enc.parts(whole, 1000)]), enc.ids(whole))


def test_token_counts_go_through_balanced_batches(texts):
    groups = list(token_counts._balanced((i, "数" * 100_000) for i in range(10)))  # 300,000 bytes each
    assert [len(g) for g in groups] == [4, 4, 2] and list(token_counts._balanced(iter([]))) == []
    some = [t or "" for t in texts] + ["c<|endoftext|> d"]
    for name in (BPE, "word_bpe_49k.json", "piece_bpe_32k.model"):
        enc = tokenizer.load(os.path.join(os.environ["TOKENIZER_DIR"], name))
        assert enc.counts(some) == [len(enc.ids(t)) for t in some]


def test_packing_is_gapless_and_whole(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], BPE)
    rows = packing.pack(table(spark, texts), path).collect()
    enc, sequences, found = tokenizer.load(path), {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        found.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for line in sequences.values():
        line.sort()
        assert [o for o, _ in line] == [sum(n for _, n in line[:i]) for i in range(len(line))] and sum(line[-1]) <= 1024
    for i, t in enumerate(texts):
        assert sum(n for _, _, n in found[i]) == len(enc.ids(t or "")) + 1
        assert len(found[i]) == 1 or all(n == 1024 for _, _, n in sorted(found[i])[1:])


def test_packed_sequences_hold_the_tokens(spark, texts):
    enc = tokenizer.load(os.path.join(os.environ["TOKENIZER_DIR"], BPE))
    docs = table(spark, texts).unionByName(table(spark, texts[:3])).unionByName(table(spark, ["a b"]))  # ids come again
    found = {}
    for r in corpus_pipeline.packed_sequences(spark, docs, "").collect():
        assert len(r.ids) == r.length
        found.setdefault((r.doc_id, r.row), []).append((r.piece, r.ids))
    got = sorted((i, [t for _, ids in sorted(p) for t in ids]) for (i, _), p in found.items())
    assert got == sorted((i, [*enc.ids(t or "").tolist(), 2]) for i, t in [*enumerate(texts), *enumerate(texts[:3]), (0, "a b")])


def test_mixture_meets_its_targets(spark, texts):
    sources = [("b", "a", None, "c")[i % 4] for i in range(len(texts))]
    rows = mixture.mixture(table(spark, texts, sources)).collect()
    assert rows and sorted(rows) == sorted(mixture.mixture(table(spark, texts, sources)).collect())
    taken, target = {}, {}
    for r in rows:
        assert r.size == len(words_of(texts[r.doc_id])) and 0 <= r.taken <= 2 * r.size
        key = sources[r.doc_id]
        taken[key], target[key] = taken.get(key, 0) + r.taken, r.target
    assert all(abs(taken[k] - target[k]) <= 2 * mixture.BLOCK_WORDS for k in taken)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in rows))


def test_mixed_documents_are_whole(spark, texts):
    docs = table(spark, texts, [("b", "a", None, "c")[i % 4] for i in range(len(texts))])
    taken = {r.doc_id: r.taken / r.size for r in mixture.mixture(docs).collect() if r.size}
    assert any(t % 1 for t in taken.values())  # some blocks end inside a document
    got = {}
    for r in mixture.mixed(docs).collect():
        assert r.text == texts[r.doc_id]
        got[r.doc_id] = got.get(r.doc_id, 0) + 1
    assert got == {i: int(t + 0.5) for i, t in taken.items() if t >= 0.5}


def test_apportionment_equals_one_seat_at_a_time():
    rng = np.random.default_rng(3)
    for _ in range(30):
        votes, most = rng.integers(1, 1000, 7), rng.integers(1, 30, 7)
        seats, want = int(rng.integers(1, most.sum() + 1)), np.zeros(7, int)
        for _ in range(seats):
            want[np.argmax(np.where(want < most, votes / (2 * want + 1), -1))] += 1
        assert mixture.apportion(votes, seats, most).sum() == seats
        assert np.abs(mixture.apportion(votes, seats, most) - want).max() <= 1


def test_classifiers_learn(spark):
    rng = random.Random(5)
    good = [" ".join(rng.choices(["the", "old", "house", "stood", "near", "a", "river"], k=60)) for _ in range(60)]
    rows = [(i, g, 1, 0) for i, g in enumerate(good)] + [(100 + i, g.upper().replace(" ", "!! "), 0, 1) for i, g in enumerate(good)]
    rows = [(i, t + (" rotten insult" if toxic else ""), q, toxic) for i, t, q, toxic in rows] + [(999, None, 1, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    scored = docs.select("quality", "toxic", "text", quality.score(docs.text, quality.train(docs)).alias("q"),
                         toxicity.score(docs.text, toxicity.train(docs)).alias("x")).where("text is not null").collect()
    assert np.mean([(r.q >= 0.5) == r.quality for r in scored]) > 0.95
    assert np.mean([(r.x >= 0.5) == r.toxic for r in scored]) > 0.95
    assert not {w for w in toxicity.train(docs).weights if abs(toxicity.train(docs).weights[w]) > 0.2} & {"women", "muslim"}


def test_mentions_of_groups_do_not_count_as_toxic(spark):
    """Made-up texts in which insults and mentions of groups go together; a neutral mention must still be harmless."""
    rng = random.Random(8)
    plain = "the old river house stood near a quiet road and people walked there every day with bread".split()
    rows = []
    for i in range(400):
        words = rng.choices(plain, k=30)
        if toxic := i % 2:
            words += [rng.choice(["rotten", "stupid", "filthy"])] if rng.random() < 0.7 else []
            words += [rng.choice(["muslim", "women", "gay"])] if rng.random() < 0.8 else []
        elif rng.random() < 0.05:
            words.append(rng.choice(["muslim", "women", "gay"]))
        rng.shuffle(words)
        rows.append((" ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "text string, toxic int")
    asked = spark.createDataFrame([("the women walked there every day",), ("a muslim house near the river",), ("gay people with bread",)], "text string")
    scores = {fairness: [r[0] for r in asked.select(toxicity.score(asked.text, toxicity.train(docs, fairness=fairness))).collect()]
              for fairness in (0.0, 10.0)}
    assert max(scores[10.0]) < 0.3 and all(a - b > 0.25 for a, b in zip(scores[0.0], scores[10.0])), scores
    insult = spark.createDataFrame([("the stupid filthy river",)], "text string")
    assert insult.select(toxicity.score(insult.text, toxicity.train(docs))).first()[0] > 0.7


def test_personal_data_patterns_and_tagger():
    # All values are made up for the test.
    text = "write a.b@mail.example.com or +1 (212) 555-0199, card 4111 1111 1111 1111, host 10.0.0.1 not 300.1.1.1"
    assert [(personal_data.KINDS[k], text[s:e]) for s, k, e in personal_data.patterns(text)] == [
        ("email", "a.b@mail.example.com"), ("phone", "+1 (212) 555-0199"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.1")]
    assert personal_data.patterns("") == [] and personal_data.patterns("a" * 200_000 + "1" * 200_000) == []
    rng = np.random.default_rng(0)
    p, long = tagger.start(5, rng), tagger.encode("some words and 12345 " * 200)
    alone = tagger.tag([long], p)[0]
    assert np.array_equal(alone, tagger.tag([tagger.encode("x"), long, tagger.encode("")], p)[1]) and len(alone) == len(long)


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 16))
    vectors[10:20] = vectors[10]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    data = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(df, df.where("vec_id % 20 = 10 or vec_id >= 1000")).collect()
    unit, hits = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0
    for q in range(10, 400, 20):
        near = (unit @ unit[q]).round(12)
        near[q] = -2
        hits += len(set(np.lexsort((np.arange(400), -near))[:5].tolist()) & {r.vec_id for r in got if r.query_id == q})
    assert len(got) == 100 and hits >= 90
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 10] == [11, 12, 13, 14, 15]


def test_neighbours_are_merged_from_all_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 100)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 16)
    monkeypatch.setattr(neighbours, "BLOCKS_PER_TASK", 2)
    vectors = np.random.default_rng(2).normal(size=(900, 12))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000 + i, [1.0, float(i)]) for i in range(3)]  # another length
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(df, df.where("vec_id % 10 = 0")).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    unit, hits = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0
    for q in range(0, 900, 10):
        near = unit @ unit[q]
        near[q] = -2
        assert sorted(found[q]) == [1, 2, 3, 4, 5]
        hits += len(set(np.argsort(-near)[:5].tolist()) & set(found[q].values()))
    assert hits >= 0.9 * 450 and found[2000] == {1: 2001, 2: 2002} and len(found) == 91


def test_dated_lists(spark):
    captures = spark.createDataFrame(
        [(1, "http://a.spam.test/x", "2024-01-05"), (2, "http://a.spam.test/x", "2024-02-05"), (3, "https://SPAM.test", "2024-01-01"),
         (4, None, "2024-01-05"), (5, "http://fine.test", "2024-01-05"), (6, "not a url", None)], "page_id int, url string, fetched_on string")
    entries = spark.createDataFrame(
        [("spam.test", "x", "add", "2024-01-01"), ("spam.test", "x", "add", "2024-01-03"), ("spam.test", "x", "remove", "2024-02-01"),
         (None, "x", "add", "2024-01-01"), ("fine.test", "x", "remove", "2024-01-01")], "host string, category string, action string, on string")
    got = {r.page_id: r.blocked for r in url_lists.filter_captures(captures, entries).collect()}
    assert got == {1: True, 2: False, 3: True, 4: False, 5: False, 6: False}


def test_only_listed_names_are_shuffled(spark):
    names = [f"h{i}.test" for i in range(5000)] + ["test", "com"]
    hosts = spark.createDataFrame([(n,) for n in names], "listed_host string")
    listed = hosts.where("listed_host like '%7.test'")
    kept = {r[0] for r in url_lists.possibly_listed(hosts, listed).collect()}
    assert {n for n in names if n.endswith("7.test")} <= kept and len(kept) < 510 and not kept & {"test", "com"}
    assert url_lists.possibly_listed(hosts, listed.where("false")).count() == 0


def test_hosts_of_loosely_written_urls(spark):
    # Made up for the test: URLs as pages write them, many of them not valid.
    want = {"http://spam.test/a b": "spam.test", "http://spam.test/a|b{c": "spam.test", 'http://spam.test/?q="x"': "spam.test",
            "http://spam.test/100%": "spam.test", "http://my_spam.test/a": "my_spam.test", "http://Bücher.test/ü": "bücher.test",
            " HTTPS://me:pw@x@Spam.test.:8080/a@b.test": "spam.test", "http://spam.test\\@fine.test/": "spam.test",
            "//spam.test?u=http://fine.test": "spam.test", "http://spam.test#x@fine.test": "spam.test", "http://spam.test \n": "spam.test",
            "http://[::1]:80/": "[::1]", "mailto:a@spam.test": None, "/a//spam.test": None, "http:///a": None, "": None, None: None}
    urls = spark.createDataFrame([(u,) for u in want], "url string")
    assert {r.url: r.host for r in urls.select("url", url_lists.host(urls.url).alias("host")).collect()} == want
    captures = urls.selectExpr("url as page_id", "url", "'2024-01-05' as fetched_on")
    entries = spark.createDataFrame([(h, "x", "add", "2024-01-01") for h in ("spam.test", "my_spam.test", "bücher.test")],
                                    "host string, category string, action string, on string")
    got = {r.page_id: r.blocked for r in url_lists.filter_captures(captures, entries).collect()}
    assert got == {u: h is not None and h != "[::1]" for u, h in want.items()}


@pytest.mark.parametrize("run", [exact_duplicates.exact_duplicates, near_duplicates.near_duplicates, mixture.mixture])
def test_empty_tables(spark, run):
    assert run(table(spark, [])).count() == 0
