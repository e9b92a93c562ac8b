"""Spelling variants against all pairs of words, on made-up words with accents, ties and very long runs of letters."""

from __future__ import annotations

import random
import re
from collections import Counter

from airpanel.llm import spelling


def one_edit_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def expected(counts, ratio=2):
    rows = {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in counts if one_edit_apart(word, w))
        form = near[0][1] if near and -near[0][0] >= ratio * n else None
        rows[word] = [form, word, n, len(near), counts[form] if form else None]
    for row in rows.values():
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return {word: tuple(row) for word, row in rows.items()}


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Straße STRASSE straße, Éclair éclair", None, "", "café1café café-caféx " * 3, "x" * 300000, " 12 "]
    docs = spark.createDataFrame([(t, "n", 1) for t in texts], "text string, word string, n int")
    found = {r.word: r.n for r in spelling.word_counts(docs, min_length=4, min_count=1).collect()}
    runs = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    assert found == {w: n for w, n in runs.items() if len(w) >= 4}
    assert found["Éclair"] == found["éclair"] == 1


def test_variants_match_all_pairs(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abcé", k=rng.randint(4, 7))) for _ in range(400)} | {"aaaaa", "aaaaaa", "ÿàþðñ", "ÿàþðñò"}
    counts = {w: rng.choice([3, 6, 12, 24, 25, 100, 1000]) for w in words}
    # A word longer than a code has digits, with a near word.
    counts |= {"ab" * 3000: 3, "ab" * 1500 + "c" + "ab" * 1500: 9}
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r[0]: tuple(r[1:]) for r in spelling.spelling_variants(vocabulary).collect()}
    wanted = expected(counts)
    assert found == wanted
    assert any(row[1] != word and row[1] != row[0] for word, row in wanted.items())


def test_empty_vocabulary(spark):
    docs = spark.createDataFrame([], "text string")
    found = spelling.spelling_variants(spelling.word_counts(docs))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"] and found.count() == 0
