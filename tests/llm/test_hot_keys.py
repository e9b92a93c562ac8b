"""Results stay whole where one text, one family of copies or one node holds half of all rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from airpanel.llm import exact_duplicates, near_duplicates, tables
from airpanel.llm.components import components


def corpus(rng):
    """Made-up texts: 600 exact copies of one, 400 slightly altered ones, 1000 of their own and some without words."""
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(3000)]
    base = rng.choices(words, k=120)
    altered = []
    for i in range(400):
        text = list(base)
        text[rng.randrange(120)] = f"new{i}"
        altered.append(" ".join(text))
    return [" ".join(base)] * 600 + altered + [" ".join(rng.choices(words, k=60)) for _ in range(1000)] + [None, "", " "]


def test_heavy_keys_join_like_others(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("k"), "id")
    side = rows.where("k % 3 = 0").groupBy("k").agg(F.count("*").alias("n"), F.max("id").alias("most"))
    got = tables.joined(rows, side, ["k"], "n", 20_000)
    assert got.columns == ["k", "id", "n", "most"]
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, rows.join(side, "k").collect()))
    assert tables.joined(rows.limit(0), side.limit(0), ["k"], "n", 0).count() == 0


def test_components_with_a_large_star_and_a_chain(spark):
    edges = [(5, i) for i in range(10, 3000)] + [(i, i + 1) for i in range(4000, 4100)] + [(7, 7), (2999, 3), (4100, 9000), (9000, 4100)]
    random.Random(4).shuffle(edges)
    got = {tuple(r) for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {(i, 3) for i in [3, 5, *range(10, 3000)]} | {(i, 4000) for i in [*range(4000, 4101), 9000]}


def test_one_family_with_half_of_all_rows(spark):
    texts = corpus(random.Random(9))
    places = list(range(len(texts)))
    random.Random(10).shuffle(places)
    docs = spark.createDataFrame([(doc_id, texts[i]) for doc_id, i in enumerate(places)], "doc_id long, text string")
    family = min(doc_id for doc_id, i in enumerate(places) if i < 1000)
    near = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert near == {doc_id: family if i < 1000 else doc_id for doc_id, i in enumerate(places)}
    copies = min(doc_id for doc_id, i in enumerate(places) if i < 600)
    empty = next(doc_id for doc_id, i in enumerate(places) if i == 2002)  # " " has the most characters
    exact = {r.doc_id: (r.keep_id, r.group_size) for r in exact_duplicates.exact_duplicates(docs).collect()}
    assert exact == {doc_id: (copies, 600) if i < 600 else (empty, 3) if i >= 2000 else (doc_id, 1) for doc_id, i in enumerate(places)}
