"""The character tagger: one decoding per text whatever its windows, and what a trained one finds."""

from __future__ import annotations

import random

import numpy as np

from airpanel.llm import personal_data, tagger


def best_path(scores, tie):
    """Viterbi over one whole sequence of (time, tags) scores with tag 0 before and after it."""
    now, came = scores[0] + tie[0], []
    for s in scores[1:]:
        ways = now[:, None] + tie
        came.append(ways.argmax(axis=0))
        now = ways.max(axis=0) + s
    path = [int((now + tie[:, 0]).argmax())]
    for via in reversed(came):
        path.append(int(via[path[-1]]))
    return path[::-1]


def test_stretches_are_decoded_like_the_whole_sequence():
    rng = np.random.default_rng(4)
    decided = tagged = 0
    for _ in range(200):
        steps, tags = int(rng.integers(1, 80)), int(rng.integers(2, 6))
        tie = rng.normal(0, 1, (tags, tags)) + np.eye(tags) * rng.choice([0, 3])
        scores = rng.normal(0, 1.5, (steps, tags))
        scores[:, 0] += rng.choice([0, 2, 5, 9], steps // 10 + 1).repeat(10)[:steps]
        found = tagger.best_tags(scores, tie).tolist()
        assert found == best_path(scores, tie)
        decided += int((~tagger._undecided(scores, tie)).sum())
        tagged += sum(t > 0 for t in found)
    assert decided > 500 and tagged > 500


def test_spans_cross_the_limits_of_windows():
    """With made-up weights that tag digits, a long number is one span wherever windows end."""
    p = tagger.start(2, np.random.default_rng(0))
    p["outf"][:], p["outb"][:], p["tie"][:], p["traits"][:] = 0, 0, [[0, -3], [-3, 1]], 0
    text = "x" * (tagger.CORE - 5) + "1" * 12 + "y" * 50
    scored = tagger.tag_scores
    digits = lambda codes, p: np.stack([np.zeros(codes.shape), np.where(codes == ord("1"), 2.0, -2.0)], axis=1)
    tagger.tag_scores = digits
    try:
        found = tagger.tag([tagger.encode(text), tagger.encode("1" * tagger.CORE), tagger.encode("")], p)
    finally:
        tagger.tag_scores = scored
    assert found[0].tolist() == [int(c == "1") for c in text] and found[1].all() and len(found[2]) == 0


def test_a_trained_tagger_finds_loose_spellings(spark):
    """All numbers and addresses are made up for the test."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9)))
    prose = lambda n: " ".join(word() + rng.choice(["", "", "", ",", ".", f" {rng.randint(1, 2030)}"]) for _ in range(n))
    docs = spark.createDataFrame([(i, prose(150)) for i in range(300)] + [(900, None), (901, "")], "doc_id long, text string")
    model = personal_data.train(docs)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    values = [("phone", f"({digits(3)}) {digits(3)}-{digits(4)}") for _ in range(60)]
    values += [("email", f"{word()}[at]{word()}[dot]{word()}[dot]org") for _ in range(60)]
    texts, wanted = [], []
    for kind, value in values:
        before = prose(80) + " "
        texts.append(f"{before}{value} {prose(60)}")
        wanted.append((kind, len(before), len(before) + len(value)))
    rows = spark.createDataFrame(list(enumerate([*texts, None, ""])), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.personal_data(rows, model).collect()}
    assert found[120].spans == found[121].spans == ""
    hits = {"phone": 0, "email": 0}
    false = 0
    for i, (kind, start, end) in enumerate(wanted):
        assert found[i].n_email == found[i].n_phone == 0  # no pattern describes them
        spans = [s.split(":") for s in found[i].spans.split(",") if s]
        near = [s for s in spans if int(s[1]) < end and int(s[2]) > start]
        hits[kind] += any(s[0] == kind and int(s[2]) - int(s[1]) > (end - start) / 2 for s in near)
        false += len(spans) - len(near)
    assert hits["phone"] >= 54 and hits["email"] >= 45 and false <= 6, (hits, false)
