"""License notices in texts, also where they are misspelt or slightly reworded.

A notice that may differ in k places is cut into k + 1 pieces, of which at least one must stand unchanged. One pass
finds all pieces of all notices; only around them a search with bounded errors decides, and reports the span.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.llm import tables

# Phrases that name a license, with its label.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

# Short notices by which licenses are granted or named, as words in lower case.
NOTICES = PHRASES + (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "licensed under the gnu general public license version"),
    ("lgpl", "gnu lesser general public license"),
    ("agpl", "gnu affero general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose"),
    ("mpl", "subject to the terms of the mozilla public license"),
    ("cc", "licensed under a creative commons attribution"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
)

# A-Z become lower case; of the other ASCII characters only digits and a-z belong to words.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

SPAN = "struct<label:string,notice:string,start:long,end:long,first_word:long,edits:int>"


def allowed_edits(notice: str) -> int:
    """Letters that may be inserted, deleted or replaced: one for every ten, less one."""
    return max(0, len(notice) // 10 - 1)


@functools.lru_cache(maxsize=4)
def _search(notices: tuple[tuple[str, str], ...]):
    """An automaton over the pieces, each with (notice number, place in the notice), and a pattern for each notice."""
    import ahocorasick
    import regex

    pieces, patterns = {}, []
    for i, (_, notice) in enumerate(notices):
        edits = allowed_edits(notice)
        cuts = [len(notice) * j // (edits + 1) for j in range(edits + 2)]
        for a, b in zip(cuts, cuts[1:]):
            pieces.setdefault(notice[a:b], []).append((i, a))
        patterns.append(regex.compile(rf"(?b)(?<= )(?:{regex.escape(notice, literal_spaces=True)}){{e<={edits}}}(?= )"))
    automaton = ahocorasick.Automaton()
    for piece, places in pieces.items():
        automaton.add_word(piece, (len(piece), places))
    automaton.make_automaton()
    return automaton, patterns


def _hits(text: str, notices: tuple[tuple[str, str], ...]) -> Iterator[tuple[int, int, int, int]]:
    """(notice number, start, end, edits) of all notices in ``text``, words parted and surrounded by one space."""
    automaton, patterns = _search(notices)
    found = set()
    for last, (length, places) in automaton.iter(text):
        for i, place in places:
            notice = notices[i][1]
            start, edits = last + 1 - length - place, allowed_edits(notice)
            if start > 0 and text.startswith(f" {notice} ", start - 1):
                found.add((i, start, start + len(notice), 0))
            elif edits:
                left = max(0, start - edits - 1)
                match = patterns[i].search(text[left:start + len(notice) + edits + 1])
                if match:
                    found.add((i, left + match.start(), left + match.end(), sum(match.fuzzy_counts)))
    kept = None
    for hit in sorted(found):
        # Of overlapping finds of one notice the closest stays; exact ones stay in any case.
        if kept and hit[0] == kept[0] and hit[1] < kept[2] and (hit[3] or kept[3]):
            kept = min(kept, hit, key=lambda h: h[3])
            continue
        if kept:
            yield kept
        kept = hit
    if kept:
        yield kept


def _word_places(text: str) -> list[tuple[int, int]]:
    """Start and end of every word in the code points of ``text``."""
    import regex

    return [m.span() for m in regex.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)]


def notice_spans(text: str, notices: tuple[tuple[str, str], ...]) -> tuple[int, list[dict]]:
    """The number of words of a text and its notices by place."""
    words = text.encode().translate(_WORD_BYTES).split()
    plain = f" {b' '.join(words).decode()} "
    hits = sorted(_hits(plain, notices), key=lambda h: h[1:3])
    if not hits:
        return len(words), []
    places, spans, seen, at = _word_places(text), [], -1, 0
    for i, start, end, edits in hits:
        seen, at = seen + plain.count(" ", at, start), start
        last = seen + plain.count(" ", start, end)
        spans.append({"label": notices[i][0], "notice": notices[i][1], "start": places[seen][0], "end": places[last][1],
                      "first_word": seen, "edits": edits})
    return len(words), spans


def license_notices(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_words and spans, the notices found in the whole text by place.

    Words are runs of digits, letters a-z (A-Z count as these) and characters outside ASCII. ``notices`` are (label,
    words in lower case parted by one space). A notice is found at word limits with up to ``allowed_edits``
    changed letters; short ones must stand unchanged. A span tells the label, the notice, start and end in code
    points of the text, the number of its first word (from 0) and the changed letters. A null text counts as
    empty and has no spans; other columns of ``docs`` are not read.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("label", pa.string()), ("notice", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                   ("first_word", pa.int64()), ("edits", pa.int32())]))
        for batch in batches:
            found = [notice_spans(text.as_py() or "", notices) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([n for n, _ in found], pa.int64()),
                                              pa.array([spans for _, spans in found], kind)], ["id", "n_words", "spans"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(scan, f"id {kind}, n_words long, spans array<{SPAN}>").withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document; the exact phrases are also counted and located.

    The score is the share of unchanged letters in the best notice, 0 without one.
    """
    found = license_notices(tables.read(spark, data_dir, "documents"))
    phrases = [notice for _, notice in PHRASES]
    exact = F.filter("spans", lambda s: (s["edits"] == 0) & s["notice"].isin(phrases))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    first_words = F.transform("exact", lambda s: s["first_word"])
    unchanged = F.transform("spans", lambda s: 1 - s["edits"] / F.length(s["notice"]))
    return found.withColumn("exact", exact).select(
        "doc_id", "n_words", F.size("exact").cast("long").alias("n_base"), F.array_min(first_words).alias("first_word"),
        F.array_max(first_words).alias("last_word"), labels(F.col("exact")).alias("base_labels"),
        labels(F.col("spans")).alias("labels"), F.coalesce(F.array_max(unchanged), F.lit(0.0)).alias("score"))
