"""License notices against every alignment of every notice, with made-up misspellings, case, accents and long texts."""

from __future__ import annotations

import random
import re

from airpanel.llm import licenses

WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def scan(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans int, label string")
    return {r.doc_id: r for r in licenses.license_notices(docs, **options).collect()}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_exact_phrases_at_every_place(spark):
    rng = random.Random(5)
    words = ["mit", "license", "MIT", "License,", "apache", "general", "Public", "é", "-", "x"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(200)]
    texts += [None, "", "mit-license MIT\nLicense mit license", "amit license mit licenses", "ümit license", "MIT LICENSE " * 20000]
    found = scan(spark, texts)
    for i, text in enumerate(texts):
        seen = WORD.findall(lower(text))
        wanted = [(place, notice) for place in range(len(seen)) for _, notice in licenses.PHRASES
                  if seen[place:place + len(notice.split())] == notice.split()]
        spans = [s for s in found[i].spans if s.edits == 0 and (s.label, s.notice) in licenses.PHRASES]
        assert found[i].n_words == len(seen) and sorted((s.first_word, s.notice) for s in spans) == wanted
        assert all(" ".join(WORD.findall(lower(text[s.start:s.end]))) == s.notice for s in spans)


def test_misspelt_notices_are_found_with_their_edits(spark):
    rng = random.Random(6)
    notices = [n for n in licenses.NOTICES if licenses.allowed_edits(n[1])]
    texts = []
    for _, notice in notices * 8:
        letters = list(notice)
        for place in rng.sample([i for i, c in enumerate(notice) if c != " " and 0 < i < len(notice) - 1],
                                licenses.allowed_edits(notice)):
            letters[place] = rng.choice(["", "q", letters[place] + "q"])
        texts.append(f"Some é words, {''.join(letters).title()}. And more.")
    found = scan(spark, texts)
    for i, (label, notice) in enumerate(notices * 8):
        span = next(s for s in found[i].spans if s.notice == notice)
        written = " ".join(WORD.findall(lower(texts[i][span.start:span.end])))
        assert span.label == label and distance(written, notice) == span.edits <= licenses.allowed_edits(notice)
        assert span.first_word == 3


def test_plain_prose_has_no_notices(spark):
    texts = ["The general public has a license to drive.", "permit licenses", "redistribution of public goods", "it license"]
    assert all(not r.spans for r in scan(spark, texts).values())


def test_empty_table(spark):
    assert not scan(spark, [""])[0].spans
    assert licenses.license_notices(spark.createDataFrame([], "doc_id string, text string")).count() == 0
