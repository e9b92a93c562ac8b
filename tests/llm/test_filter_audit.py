"""The filter audit against running the filters one after the other in every order."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import functions as F

from airpanel.llm import filter_audit

WORDY = " ".join(f"w{i}" for i in range(250))
TEXTS = [WORDY, WORDY, WORDY + " #", "A B C", "", None, "same " * 300, "SAME " * 300, WORDY + " é" * 10, "  ", "x" * 200000,
         WORDY + "\v" + "Z " * 40, "$", "$"]


def failing(texts):
    for i, text in enumerate(texts):
        text = text or ""
        words = [w for w in text.translate({c: " " for c in range(9, 14)}).split(" ") if w]
        yield "".join(name for name, bad in zip("ABCDE", [
            len(words) < 200, 100 * len(set(words)) < 50 * len(words),
            100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), any(c in text for c in "#$%&*|"),
            text in [t or "" for t in texts[:i]]]) if bad)


def run_through(rows):
    """Rows of (fails, good) through all orders."""
    out, removals = {}, dict.fromkeys("ABCDE", 0)
    for order in map("".join, permutations("ABCDE")):
        left = list(rows)
        for step, name in enumerate(order, 1):
            gone, left = [r for r in left if name in r[0]], [r for r in left if name not in r[0]]
            removals[name] += len(gone)
            out[order, step] = [len(left), len(gone), sum(name in r[0] for r in rows) - len(gone),
                                sum(r[0] == name for r in rows), sum(r[1] for r in gone)]
    return {key: (*row, removals[key[0][key[1] - 1]]) for key, row in out.items()}


def test_audit_matches_running_every_order(spark):
    rows = [(i, t, [None, "", "a", "b"][i % 4], 7, 8) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, print int, fails int")
    failures = filter_audit.text_failures(docs.repartition(3))
    wanted = list(failing(TEXTS))
    assert {r.id: "".join(c for i, c in enumerate("ABCDE") if r.fails >> i & 1) for r in failures.collect()} == dict(enumerate(wanted))
    found = {}
    for r in filter_audit.interactions(failures, {"even": F.col("id") % 2 == 0}).collect():
        found.setdefault(r.part, {})[r.filter_order, r.step] = tuple(r[3:])
    for part, ids in {"": [0, 1], "a": [2], "b": [3]}.items():
        assert found.pop(part) == run_through([(f, i % 2 == 0) for i, f in enumerate(wanted) if i % 4 in ids])
    assert not found


def test_rows_with_one_id_or_none(spark):
    rows = [(1, "t", "a"), (1, "t", "a"), (2, "t", "a"), (None, "t", "a"), (None, "u", "a"), (3, "v", "a")]
    failures = filter_audit.text_failures(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    repeated = sorted((r.id or 0, r.fails >= filter_audit.REPEATED) for r in failures.collect())
    assert repeated == [(0, False), (0, True), (1, False), (1, False), (2, True), (3, False)]


def test_large_counts_stay_in_their_fields(spark):
    """Made-up counts near 2**62 for a single mask don't reach the next field."""
    total = (1 << 62) * filter_audit.step_outcomes(0b11, 5)
    fields = filter_audit._fields(total, 5)
    assert set(fields.ravel().tolist()) == {0, 1 << 62} and (fields.sum(axis=1) == 1 << 62).all()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.interactions(filter_audit.text_failures(docs), {}).count() == 0
